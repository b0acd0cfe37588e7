"""Incrementally update loyalty member metrics from new orders without rescanning history."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import collect_sorted_set
from tillwind.operators.frames import cached, materialize
from tillwind.operators.merge import additive_merge_rules, id_ranges, merge, upsert_into
from tillwind.sources.datasets import read_table, stream_table
from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.tables import Batch, Table, TableSpec, by_id_block
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import filter_new_headers

MEMBER_METRICS = TableSpec(
    "member_metrics",
    """customer_id bigint, orders bigint, total_sales decimal(38,4), last_order_ts timestamp_ntz,
    visited_location_ids_array array<double>""",
    partition_by=by_id_block("customer_id"),
)

_MERGE_EXPRS = {
    **additive_merge_rules("orders", "total_sales"),
    "last_order_ts": "greatest(target.last_order_ts, source.last_order_ts)",
    "visited_location_ids_array": """sort_array(
        array_union(target.visited_location_ids_array, source.visited_location_ids_array))""",
}


class MemberMetrics(MicroBatchJob):
    """Upserts member metrics from each micro-batch. `read_members` reads the loyalty table."""

    def __init__(
        self,
        changes: DataFrame,
        read_members: Callable[[], DataFrame],
        folder: SharedPath,
    ):
        columns = ["customer_id", "order_ts", "order_total", "location_id"]
        super().__init__(filter_new_headers(changes).select(columns), folder)
        self._cards = read_members
        self.table = Table(folder, MEMBER_METRICS)

    def backfill(self, headers: DataFrame) -> None:
        self.table.overwrite(_aggregate_member_metrics(headers, self._cards()))

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            _, in_range = id_ranges(rows, "customer_id")
            batch_metrics = materialize(
                _aggregate_member_metrics(rows, self._cards().filter(in_range))
            )
        merge_fn = partial(
            merge, source=batch_metrics, keys=["customer_id"], on_match=_MERGE_EXPRS
        )
        upsert_into(self.table, batch_metrics, "customer_id", merge_fn, batch)

    def result(self) -> DataFrame:
        return self.table.read()


def _aggregate_member_metrics(headers: DataFrame, members: DataFrame) -> DataFrame:
    return (
        headers.groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("order_total").alias("total_sales"),
            F.max("order_ts").alias("last_order_ts"),
            collect_sorted_set("location_id").alias("visited_location_ids_array"),
        )
        .join(members.select("customer_id").distinct(), "customer_id")
    )


def stream_loyalty_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, sales and visited locations per member, from stored and streamed orders."""
    read_members = partial(read_table, spark, data_dir, "customer_loyalty")
    changes = stream_table(spark, data_dir, "order_changes")
    job = MemberMetrics(changes, read_members, create_scratch_folder(spark))
    job.backfill(read_table(spark, data_dir, "order_header"))
    job.refresh_now()
    return job.result()
