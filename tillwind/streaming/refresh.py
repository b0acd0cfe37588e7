"""Refresh jobs that consume both order streams and maintain a persistent run log."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.frames import union_by_name
from tillwind.plans.parameters import DAILY_REFRESHES, REFRESHED_AT
from tillwind.sources.datasets import read_table
from tillwind.sources.paths import VersionedPointer, create_scratch_folder
from tillwind.sources.tables import Batch, Table, TableSpec, by_utc_day
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import IS_HEADER, IS_LINE, ChangeFeed
from tillwind.streaming.pairing import PAIRING_COLUMNS, ChangeBuffer

# Replayed changes are available up front, so there is no need to wait for a five-minute trigger.
_FAST_TRIGGER_INTERVAL = "100 milliseconds"
_RUNS_PER_COMPACTION = 100

RUN_LOG = TableSpec(
    "run_log",
    """run_no bigint, state string, started_at timestamp, completed_at timestamp,
    header_changes bigint, detail_changes bigint, last_ingested_at timestamp,
    last_delivery bigint, lines_skipped bigint, error string""",
    partition_by=by_utc_day("started_at"),
    defaults={"lines_skipped": "NULL", "error": "NULL"},
)

NEW_SALES = TableSpec(
    "new_sales",
    "truck_id bigint, order_ts timestamp_ntz, price decimal(38,4), matched_at timestamp",
)


class SalesRefresh(MicroBatchJob):
    """Joins a feed's new headers and lines. State is stored under `name` in the feed's folder."""

    def __init__(self, feed: ChangeFeed, name: str, within_a_day: bool = True):
        folder = feed.folder / name
        changes = feed.stream().select("delivery", "file", *PAIRING_COLUMNS)
        super().__init__(changes, folder)
        self.feed = feed
        self._arrivals = ChangeBuffer(changes, folder, within_a_day)
        self._log = Table(folder, RUN_LOG)
        # Consumer offset: the highest delivery seen, and any unprocessed files up to that delivery.
        self._position = VersionedPointer(folder / "position")

    @abstractmethod
    def consume(self, sales: DataFrame, batch: Batch) -> int:
        """Process one run's sales and return the number of skipped lines."""

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        started_at = datetime.now(timezone.utc)
        with self._arrivals.admitting(rows, batch) as window:
            build_entry = partial(_build_log_entry, window.new, batch, started_at)
            try:
                skipped_count = self.consume(window.sales(), batch)
            except Exception as error:
                self._log.append(build_entry(state="failed", error=str(error)))
                raise
            self._log.append(
                build_entry(state="succeeded", lines_skipped=skipped_count), batch
            )
            self._advance(window.new)
        if (batch.number + 1) % _RUNS_PER_COMPACTION == 0:
            self._log.compact(sorted(self._log.partitions(), key=int)[-2:])

    def _advance(self, processed_df: DataFrame) -> None:
        offset, pending_files = self._position.get() or (0, [])
        new_offset, processed_files = processed_df.agg(
            F.max("delivery"), F.collect_set("file")
        ).first()
        new_offset = max(offset, new_offset or 0)
        self._position.set(
            [
                new_offset,
                sorted(
                    {*pending_files, *self.feed.files(offset, new_offset)}
                    - {*processed_files}
                ),
            ]
        )

    def pending(self) -> DataFrame:
        """Return changes not yet processed by a successful run, without advancing the offset."""
        offset, pending_files = self._position.get() or (0, [])
        return self.feed.read(pending_files + self.feed.files(after=offset))

    def has_pending(self) -> bool:
        return not self.pending().isEmpty()

    def backlog(self) -> DataFrame:
        """Return the number of pending `records` for each `stream_name`."""
        counts = self.pending().selectExpr(
            f"count_if({IS_HEADER}) AS order_header_stream",
            f"count_if({IS_LINE}) AS order_detail_stream",
        )
        return counts.unpivot([], counts.columns, "stream_name", "records")

    def history(
        self, within: timedelta = timedelta(hours=1), limit: int = 5
    ) -> DataFrame:
        """Return up to `limit` runs started `within` the lookback period, newest first.

        Failed runs are included.
        """
        since = datetime.now(timezone.utc) - within
        days = [
            day
            for day in self._log.partitions()
            if int(day) >= since.timestamp() // 86400
        ]
        recent_runs = self._log.read(days).filter(F.col("started_at") >= since)
        return recent_runs.orderBy(F.desc("started_at")).limit(limit)


def has_data(pending: DataFrame) -> DataFrame:
    """Return a `has_data` flag per `stream_name`. Each check stops at the first matching change."""
    stream_filters = {"order_header_stream": IS_HEADER, "order_detail_stream": IS_LINE}
    statuses = [
        (name, not pending.filter(predicate).isEmpty())
        for name, predicate in stream_filters.items()
    ]
    return pending.sparkSession.createDataFrame(
        statuses, "stream_name string, has_data boolean"
    )


def _build_log_entry(
    rows: DataFrame, batch: Batch, started_at: datetime, **facts: object
) -> DataFrame:
    facts |= {"started_at": started_at, "completed_at": datetime.now(timezone.utc)}
    return rows.selectExpr(
        f"{batch.number + 1} AS run_no",
        f"count_if({IS_HEADER}) AS header_changes",
        f"count_if({IS_LINE}) AS detail_changes",
        "max(ingested_at) AS last_ingested_at",
        "max(delivery) AS last_delivery",
    ).withColumns({name: F.lit(value) for name, value in facts.items()})


class NewSalesJob(SalesRefresh):
    """Appends newly matched order lines to the `new_sales` table."""

    def __init__(self, feed: ChangeFeed):
        super().__init__(feed, "new_sales_refresh")
        self.table = Table(self.folder, NEW_SALES)

    def consume(self, sales: DataFrame, batch: Batch) -> int:
        self.table.append(sales, batch)
        return 0


def create_scratch_feed(spark: SparkSession, data_dir: str) -> ChangeFeed:
    """Create a scratch feed with all order changes from `data_dir` pending."""
    feed = ChangeFeed(create_scratch_folder(spark))
    feed.publish(read_table(spark, data_dir, "order_changes"))
    return feed


def refresh_new_sales_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog in a single refresh and return the new sales."""
    job = NewSalesJob(create_scratch_feed(spark, data_dir))
    job.refresh_now()
    return job.table.read()


def run_scheduled_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a background refresh until it catches up, and return its run log.

    Triggers with no new data are not logged.
    """
    job = NewSalesJob(create_scratch_feed(spark, data_dir))
    with job.scheduled(_FAST_TRIGGER_INTERVAL) as query:
        query.processAllAvailable()
    return job.history().select("run_no", "state", "header_changes", "detail_changes")


def check_streams_for_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stream for pending changes to determine whether a refresh is needed."""
    return has_data(read_table(spark, data_dir, "order_changes"))


def stream_backlog(
    spark: SparkSession, data_dir: str, refreshed_at: datetime = REFRESHED_AT
) -> DataFrame:
    """Return the backlog of both streams at five steps around a refresh.

    1. After the feed is created.
    2. After the changes before `refreshed_at` are published.
    3. On a repeated read of the backlog.
    4. After the refresh.
    5. After the remaining changes are published.
    """
    feed = ChangeFeed(create_scratch_folder(spark))
    publish_steps = feed.publish_in_steps(
        read_table(spark, data_dir, "order_changes"), refreshed_at
    )
    job = NewSalesJob(feed)
    backlogs = [job.backlog()]
    next(publish_steps)
    backlogs += [job.backlog(), job.backlog()]
    job.refresh_now()
    backlogs.append(job.backlog())
    next(publish_steps)
    backlogs.append(job.backlog())
    return union_by_name(
        df.selectExpr(f"{step} AS step", "*") for step, df in enumerate(backlogs, 1)
    )


def get_stream_run_history(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[datetime] = DAILY_REFRESHES,
) -> DataFrame:
    """Replay the order changes through a scheduled refresh and return its five latest runs.

    The job runs at each ingestion time in `refresh_times`, then once more for the remaining changes.
    `is_active` confirms that it has been suspended. Wall-clock timestamps are dropped to keep the
    report deterministic; they are available from `SalesRefresh.history`.
    """
    feed = ChangeFeed(create_scratch_folder(spark))
    job = NewSalesJob(feed)
    with job.scheduled(_FAST_TRIGGER_INTERVAL) as query:
        for _ in feed.publish_in_steps(
            read_table(spark, data_dir, "order_changes"), *refresh_times
        ):
            query.processAllAvailable()
    latest_runs = job.history().drop("started_at", "completed_at")
    return latest_runs.withColumn("is_active", F.lit(job.is_active))
