"""Streaming sales metrics per truck.

Orders must be counted however late they arrive, so a watermark cannot be used. Both jobs instead
upsert each micro-batch's totals into a table, where late orders are added to the existing row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.operators.merge import additive_merge_rules, merge_into
from tillwind.sources.datasets import stream_table
from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.tables import Batch, Table, TableSpec, by_month
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import filter_new_headers

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
SESSION_GAP = "30 minutes"

SLIDING_SALES = TableSpec(
    "sliding_sales",
    "truck_id bigint, window_start timestamp_ntz, orders bigint, sales decimal(38,4)",
    partition_by=by_month("window_start"),
)

SELLING_SLOTS = TableSpec(
    "selling_slots",
    """truck_id bigint, slot timestamp_ntz, first_order_ts timestamp_ntz,
    last_order_ts timestamp_ntz, orders bigint, sales decimal(38,4)""",
    partition_by=by_month("slot"),
)


def _get_truck_orders(changes: DataFrame) -> DataFrame:
    orders = filter_new_headers(changes).select("truck_id", "order_ts", "order_total")
    return orders.filter("truck_id IS NOT NULL AND order_ts IS NOT NULL")


def _aggregate_tumbling_windows(orders: DataFrame, window_duration: str) -> DataFrame:
    """Aggregate orders by truck and tumbling window."""
    window_start = F.window("order_ts", window_duration)["start"]
    return orders.groupBy("truck_id", window_start.alias("slot")).agg(
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count("*").alias("orders"),
        total("order_total").alias("sales"),
    )


class SlidingSales(MicroBatchJob):
    """Aggregates orders and sales per truck over one-hour windows that slide every 15 minutes."""

    def __init__(self, changes: DataFrame, folder: SharedPath):
        super().__init__(_get_truck_orders(changes), folder)
        self.table = Table(folder, SLIDING_SALES)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # Pre-aggregate so that 15-minute totals, not individual orders, expand into four windows.
        window_start = F.window("slot", WINDOW_LENGTH, WINDOW_SLIDE)["start"]
        window_totals = (
            _aggregate_tumbling_windows(batch_df, WINDOW_SLIDE)
            .groupBy("truck_id", window_start.alias("window_start"))
            .agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
        )
        keys = ["truck_id", "window_start"]
        merge_into(
            self.table,
            window_totals,
            keys,
            additive_merge_rules("orders", "sales"),
            batch,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class SellingSessions(MicroBatchJob):
    """Groups each truck's orders into sessions, splitting on gaps longer than `SESSION_GAP`.

    Orders in one tumbling window of that duration always share a session. The job stores one row
    per window, at most 48 per truck per day, and `result` merges adjacent windows into sessions.
    """

    def __init__(self, changes: DataFrame, folder: SharedPath):
        super().__init__(_get_truck_orders(changes), folder)
        self.table = Table(folder, SELLING_SLOTS)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        merge_rules = {
            "first_order_ts": "least(target.first_order_ts, source.first_order_ts)",
            "last_order_ts": "greatest(target.last_order_ts, source.last_order_ts)",
            **additive_merge_rules("orders", "sales"),
        }
        merge_into(
            self.table,
            _aggregate_tumbling_windows(batch_df, SESSION_GAP),
            ["truck_id", "slot"],
            merge_rules,
            batch,
        )

    def result(self) -> DataFrame:
        truck_window = Window.partitionBy("truck_id").orderBy("slot")
        gap = F.col("first_order_ts") - F.lag("last_order_ts").over(truck_window)
        return (
            self.table.read()
            .withColumn("starts_anew", gap > F.expr(f"INTERVAL {SESSION_GAP}"))
            .withColumn("session", F.count_if("starts_anew").over(truck_window))
            .groupBy("truck_id", "session")
            .agg(
                F.min("first_order_ts").alias("first_order_ts"),
                F.max("last_order_ts").alias("last_order_ts"),
                F.sum("orders").alias("orders"),
                F.sum("sales").alias("sales"),
            )
            .drop("session")
        )


def stream_truck_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and sales per truck in one-hour windows that slide every 15 minutes."""
    job = SlidingSales(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()


def stream_truck_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's selling sessions, including those still open."""
    job = SellingSessions(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()
