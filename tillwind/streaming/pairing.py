"""Join new order headers to their new lines, which may be ingested up to 24 hours apart.

The join window uses `ingested_at`, not `order_ts`, so orders match regardless of their age.

A Spark stream-stream join would need a watermark and would drop late data. Instead, changes are
buffered in a table partitioned by day, and each micro-batch is joined to the same and adjacent
days. This supports out-of-order changes and lets adaptive query execution handle skewed order ids.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.frames import union_by_name
from tillwind.operators.merge import id_ranges
from tillwind.sources.datasets import stream_table
from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.tables import Batch, Table, TableSpec, by_utc_day, list_partitions
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import (
    IS_HEADER,
    IS_LINE,
    IS_NEW,
    filter_new_headers,
    new_lines,
)

# An INTERVAL literal would vary in length across DST transitions in the session time zone.
MAX_GAP = "make_interval(0, 0, 0, 0, 24)"
BATCHES_PER_COMPACTION = 100

# Columns the join requires, selected up front because Spark cannot prune inside a micro-batch.
PAIRING_COLUMNS = [
    "source_table",
    "change_action",
    "is_update",
    "ingested_at",
    "order_id",
    "truck_id",
    "order_ts",
    "price",
]

PAIRS = TableSpec(
    "order_line_pairs",
    """header_change_id bigint, line_change_id bigint, order_id bigint, truck_id bigint,
    order_ts timestamp_ntz, order_detail_id bigint, menu_item_id bigint, quantity bigint,
    price decimal(38,4), matched_at timestamp""",
)

UNMATCHED = TableSpec(
    "unmatched_changes",
    """change_id bigint, source_table string, ingested_at timestamp, order_id bigint,
    amount decimal(38,4)""",
    partition_by=by_utc_day("ingested_at"),
)

_SAME_ORDER = "header.order_id = line.order_id"
_SAME_ORDER_WITHIN_A_DAY = f"""{_SAME_ORDER}
    AND line.ingested_at >= header.ingested_at - {MAX_GAP}
    AND line.ingested_at <= header.ingested_at + {MAX_GAP}"""


def join_headers_to_lines(
    headers: DataFrame, lines: DataFrame, *extra_exprs: str, within_a_day: bool = True
) -> DataFrame:
    """Join headers to lines, returning each pair's truck, order time, price and `matched_at`.

    `matched_at` is the later of the two ingestion times. `extra_exprs` are additional select
    expressions over the `header` and `line` aliases.
    """
    join_condition = F.expr(_SAME_ORDER_WITHIN_A_DAY if within_a_day else _SAME_ORDER)
    pairs = headers.alias("header").join(lines.alias("line"), join_condition)
    matched_at = "greatest(header.ingested_at, line.ingested_at) AS matched_at"
    return pairs.selectExpr(
        "header.truck_id", "header.order_ts", "line.price", matched_at, *extra_exprs
    )


class BatchWindow(NamedTuple):
    """A micro-batch, join candidates from earlier batches, and the UTC `days` in its join window."""

    new: DataFrame
    earlier: DataFrame
    days: set[str]
    within_a_day: bool

    def sales(self, *extra_exprs: str) -> DataFrame:
        """Return the `join_headers_to_lines` pairs completed by this batch.

        Each pair is emitted in exactly one batch.
        """
        join_inputs = [
            (self.new, self.earlier.union(self.new)),
            (self.earlier, self.new),
        ]
        return union_by_name(
            join_headers_to_lines(
                filter_new_headers(left),
                new_lines(right),
                *extra_exprs,
                within_a_day=self.within_a_day,
            )
            for left, right in join_inputs
        )


class ChangeBuffer:
    """Buffers changes for joining with later batches. The stream must include `PAIRING_COLUMNS`.

    If `within_a_day` is false, headers and lines match regardless of ingestion time, and earlier
    rows are looked up by order id range instead of by day.
    """

    def __init__(
        self, changes: DataFrame, folder: SharedPath, within_a_day: bool = True
    ):
        ddl = ", ".join(map(" ".join, [*changes.dtypes, ("batch_no", "bigint")]))
        self._table = Table(
            folder, TableSpec("arrivals", ddl, None, by_utc_day("ingested_at"))
        )
        self._within_a_day = within_a_day

    @contextmanager
    def admitting(self, rows: DataFrame, batch: Batch) -> Iterator[BatchWindow]:
        """Stage a batch in one scan, yield it with its join candidates, and commit on success."""
        table = self._table
        table.recover()
        draft = table.draft(rows.withColumn("batch_no", F.lit(batch.number)))
        staged_df = table.read_folder(draft)
        days = {
            str(int(day) + offset)
            for day in list_partitions(draft)
            for offset in (-1, 0, 1)
        }
        if self._within_a_day:
            candidates = table.read(days)
        else:
            _, in_range = id_ranges(staged_df, "order_id")
            candidates = table.read().filter(in_range)
        yield BatchWindow(
            staged_df,
            candidates.filter(f"batch_no < {batch.number}"),
            days,
            self._within_a_day,
        )
        table.commit(draft, batch=batch)
        if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact(days)


class OrderLinePairs(MicroBatchJob):
    """Joins the header stream to the line stream and appends the pairs to a table."""

    def __init__(self, changes: DataFrame, folder: SharedPath):
        columns = [
            "change_id",
            *PAIRING_COLUMNS,
            "order_detail_id",
            "menu_item_id",
            "quantity",
        ]
        inserts = filter_new_headers(changes).union(new_lines(changes)).select(columns)
        super().__init__(inserts, folder)
        self._arrivals = ChangeBuffer(inserts, folder)
        self.table = Table(folder, PAIRS)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with self._arrivals.admitting(rows, batch) as window:
            pairs = window.sales(
                "header.change_id AS header_change_id",
                "line.change_id AS line_change_id",
                *(
                    f"line.{c}"
                    for c in ("order_id", "order_detail_id", "menu_item_id", "quantity")
                ),
            )
            self.table.append(pairs, batch)

    def result(self) -> DataFrame:
        return self.table.read()


class UnmatchedChanges(MicroBatchJob):
    """Quarantines unmatched new headers and lines, and releases them when a match arrives."""

    def __init__(self, changes: DataFrame, folder: SharedPath):
        inserts = changes.filter(f"{IS_NEW} AND ({IS_HEADER} OR {IS_LINE})").selectExpr(
            "change_id",
            *PAIRING_COLUMNS,
            f"IF({IS_HEADER}, order_total, price) AS amount",
        )
        super().__init__(inserts, folder)
        self._arrivals = ChangeBuffer(inserts, folder)
        self.table = Table(folder, UNMATCHED)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with self._arrivals.admitting(rows, batch) as window:
            pending = union_by_name([self.table.read(window.days), window.new])
            unmatched = _filter_unmatched(pending, window.earlier.union(window.new))
            self.table.overwrite_partitions(unmatched, window.days, batch)

    def result(self) -> DataFrame:
        return self.table.read()


def _filter_unmatched(pending: DataFrame, candidates: DataFrame) -> DataFrame:
    # Join windows of rows ingested on the same day overlap, so min and max give their exact union.
    # This reduces even a heavily skewed order to one row per source table and day.
    match_intervals = candidates.groupBy(
        "order_id", "source_table", F.expr(by_utc_day("ingested_at"))
    ).agg(
        F.expr(f"min(ingested_at) - {MAX_GAP} AS opens"),
        F.expr(f"max(ingested_at) + {MAX_GAP} AS closes"),
    )
    join_condition = F.expr(
        """waiting.order_id = other.order_id AND waiting.source_table <> other.source_table
        AND ingested_at BETWEEN opens AND closes"""
    )
    return pending.alias("waiting").join(
        match_intervals.alias("other"), join_condition, "left_anti"
    )


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new headers to new lines of the same order ingested within 24 hours of them."""
    job = OrderLinePairs(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()


def stream_unmatched_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new headers and lines with no match within 24 hours. These never count as sales."""
    job = UnmatchedChanges(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and sales per order from the joined header and line streams."""
    return (
        stream_order_line_join(spark, data_dir)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("price").alias("sales"),
            F.max("matched_at").alias("completed_at"),
        )
    )
