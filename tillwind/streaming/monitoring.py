"""Monitor the change streams: daily change counts and input metrics for each scheduled run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.functions.dates import utc_date
from tillwind.operators.changes import CHANGE_SIGN_EXPR
from tillwind.operators.frames import materialize
from tillwind.operators.merge import merge_into
from tillwind.sources.datasets import stream_table
from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.tables import Batch, Table, TableSpec, by_month, by_utc_day
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import IS_HEADER, IS_LINE, IS_NEW

TICK_SECONDS = 300

CHANGE_ACTIONS = TableSpec(
    "change_actions",
    """source_table string, ingest_date date, inserts bigint, updates bigint, deletes bigint,
    records bigint, net_rows bigint""",
    partition_by=by_month("ingest_date"),
)

SCHEDULED_RUNS = TableSpec(
    "scheduled_runs",
    """run_at timestamp, header_changes bigint, detail_changes bigint, lines_paired bigint,
    lines_unpaired bigint""",
    partition_by=by_utc_day("run_at"),
)

CHANGES_BY_TICK = TableSpec(
    "ticked_changes",
    "tick timestamp, order_id bigint, is_header boolean, is_new boolean",
    partition_by=by_utc_day("tick"),
)


class ChangeActions(MicroBatchJob):
    """Counts daily changes with a streaming aggregation. State grows by two rows per day."""

    def __init__(self, changes: DataFrame, folder: SharedPath):
        counts = changes.groupBy(
            "source_table", utc_date("ingested_at").alias("ingest_date")
        ).agg(
            F.expr(f"count_if({IS_NEW}) AS inserts"),
            F.expr("count_if(change_action = 'INSERT' AND is_update) AS updates"),
            F.expr("count_if(change_action = 'DELETE' AND NOT is_update) AS deletes"),
            F.expr("count(*) AS records"),
            F.expr(f"sum({CHANGE_SIGN_EXPR}) AS net_rows"),
        )
        super().__init__(counts, folder, output_mode="update")
        self.table = Table(folder, CHANGE_ACTIONS)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        # The rows are running totals, so the merge is idempotent. Do not skip replayed batches:
        # Spark only commits the aggregation state when the rows are evaluated.
        merge_into(self.table, rows, ["source_table", "ingest_date"])

    def result(self) -> DataFrame:
        return self.table.read()


class ScheduledRuns(MicroBatchJob):
    """Logs per-run input metrics for a five-minute schedule simulated in ingestion time.

    A tick triggers a run only if a header change is pending. The run then consumes the pending
    changes of both tables. Each micro-batch recomputes the runs from its earliest change onward.
    """

    def __init__(self, changes: DataFrame, folder: SharedPath):
        next_tick = (
            f"(floor(unix_seconds(ingested_at) / {TICK_SECONDS}) + 1) * {TICK_SECONDS}"
        )
        changes_with_tick = changes.filter(f"{IS_HEADER} OR {IS_LINE}").selectExpr(
            f"timestamp_seconds({next_tick}) AS tick",
            "order_id",
            f"{IS_HEADER} AS is_header",
            f"{IS_NEW} AS is_new",
        )
        super().__init__(changes_with_tick, folder)
        self._changes = Table(folder, CHANGES_BY_TICK)
        self.table = Table(folder, SCHEDULED_RUNS)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        draft = self._changes.draft(rows)
        earliest_tick = self._changes.read_folder(draft).agg(F.min("tick")).scalar()
        unaffected_runs = self.table.read().filter(F.col("run_at") < earliest_tick)
        (cutoff_seconds,) = unaffected_runs.agg(F.unix_seconds(F.max("run_at"))).first()
        self._changes.commit(draft, batch=batch)

        pending = (
            self._changes.read()
            if cutoff_seconds is None
            else self._changes_after(cutoff_seconds)
        )
        changes_with_run = pending.join(
            materialize(_map_ticks_to_runs(pending)), "tick"
        )
        runs = _aggregate_run_metrics(changes_with_run.filter("run_at IS NOT NULL"))
        merge_into(self.table, runs, ["run_at"], batch=batch)

    def _changes_after(self, epoch_seconds: int) -> DataFrame:
        days = [
            day
            for day in self._changes.partitions()
            if int(day) >= epoch_seconds // 86400
        ]
        return self._changes.read(days).filter(
            f"tick > timestamp_seconds({epoch_seconds})"
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _map_ticks_to_runs(changes: DataFrame) -> DataFrame:
    """Map each tick to the first run at or after it.

    The window is unpartitioned, but holds at most 288 rows per pending day.
    """
    lookahead_window = Window.orderBy(F.desc("tick"))
    run_tick = F.when(F.col("runs"), F.col("tick"))
    return (
        changes.groupBy("tick")
        .agg(F.bool_or("is_header").alias("runs"))
        .select("tick", F.min(run_tick).over(lookahead_window).alias("run_at"))
    )


def _aggregate_run_metrics(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy("run_at", "order_id")
        .agg(
            F.expr("count_if(is_header) AS headers"),
            F.expr("count_if(NOT is_header) AS lines"),
            F.expr("count_if(NOT is_header AND is_new) AS new_lines"),
            F.expr(
                "bool_or(is_header AND is_new) AND order_id IS NOT NULL AS is_paired"
            ),
        )
        .groupBy("run_at")
        .agg(
            F.expr("sum(headers) AS header_changes"),
            F.expr("sum(lines) AS detail_changes"),
            F.expr("sum(IF(is_paired, new_lines, 0)) AS lines_paired"),
            F.expr("sum(IF(is_paired, 0, new_lines)) AS lines_unpaired"),
        )
    )


def stream_change_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per stream and UTC day."""
    job = ChangeActions(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()


def stream_refresh_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log of a five-minute schedule that skips ticks without a header change."""
    job = ScheduledRuns(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()
