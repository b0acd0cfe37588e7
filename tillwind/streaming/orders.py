"""Streaming jobs that write orders and order lines to dedicated tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.frames import cached, materialize
from tillwind.operators.merge import id_ranges, upsert_into
from tillwind.operators.skew import first_per_key, last_per_key
from tillwind.plans.parameters import SUSPENDED_AT
from tillwind.sources.datasets import read_table, stream_table
from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from tillwind.sources.tables import Batch, Table, TableSpec, by_id_block
from tillwind.streaming.consumers import ParquetSink, MicroBatchJob
from tillwind.streaming.feed import (
    IS_HEADER,
    IS_LINE,
    ChangeFeed,
    filter_new_headers,
    new_lines,
)

FIRST_ARRIVALS = TableSpec(
    "first_arrivals",
    """order_id bigint, change_id bigint, ingested_at timestamp, truck_id bigint,
    order_ts timestamp_ntz, order_total decimal(38,4)""",
    partition_by=by_id_block("order_id"),
)

# Deleted lines are kept as tombstones so that an older, late-arriving change cannot restore them.
LINE_REPLICA = TableSpec(
    "order_line_replica",
    f"{ORDER_DETAIL.ddl}, last_change_id bigint, is_deleted boolean",
    partition_by=by_id_block("order_detail_id"),
    defaults={"last_change_id": "NULL", "is_deleted": "false"},
)


class NewOrders(ParquetSink):
    """Appends new order headers to a landing table, ignoring updates and deletes."""

    def __init__(self, changes: DataFrame, folder: SharedPath):
        columns = ["change_id", "ingested_at", *ORDER_HEADER.columns]
        super().__init__(filter_new_headers(changes).select(columns), folder)


class NewOrderLinesSink(ParquetSink):
    """Appends new order lines to a landing table, ignoring updates and deletes."""

    def __init__(self, changes: DataFrame, folder: SharedPath):
        columns = ["change_id", "ingested_at", *ORDER_DETAIL.columns]
        super().__init__(new_lines(changes).select(columns), folder)


class FirstArrivals(MicroBatchJob):
    """Deduplicates orders resent by POS terminals, keeping the earliest record of each.

    Duplicates can arrive at any time, so each batch is checked against the target table; streaming
    state would have to grow unbounded or expire keys. Writes are append-only unless a duplicate is
    delivered before its original, in which case the original replaces it.
    """

    def __init__(self, changes: DataFrame, folder: SharedPath):
        orders = filter_new_headers(changes).filter("order_id IS NOT NULL")
        super().__init__(orders.select(FIRST_ARRIVALS.columns), folder)
        self.table = Table(folder, FIRST_ARRIVALS)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        is_duplicate = F.expr(
            """seen.order_id = new.order_id
            AND (seen.ingested_at, seen.change_id) <= (new.ingested_at, new.change_id)"""
        )
        with cached(
            first_per_key(rows, "order_id", ["ingested_at", "change_id"])
        ) as deduped_df:
            partitions, in_range = id_ranges(deduped_df, "order_id")
            existing_df = self.table.read(partitions).filter(in_range).alias("seen")
            upserts_df = materialize(
                deduped_df.alias("new").join(existing_df, is_duplicate, "left_anti")
            )
        upsert_into(self.table, upserts_df, "order_id", batch=batch)

    def result(self) -> DataFrame:
        return self.table.read()


class LineReplica(MicroBatchJob):
    """Replicates order lines, keeping the version of each with the highest `change_id`."""

    def __init__(self, changes: DataFrame, folder: SharedPath):
        versions = changes.filter(
            f"{IS_LINE} AND order_detail_id IS NOT NULL"
        ).selectExpr(
            *ORDER_DETAIL.columns,
            "change_id AS last_change_id",
            "change_action = 'DELETE' AS is_deleted",
        )
        super().__init__(versions, folder)
        self.table = Table(folder, LINE_REPLICA)

    def backfill(self, lines: DataFrame) -> None:
        self.table.overwrite(lines)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        changes = materialize(rows)

        def merge_latest_versions(existing_df: DataFrame) -> DataFrame:
            return last_per_key(
                existing_df.unionByName(changes), "order_detail_id", ["last_change_id"]
            )

        upsert_into(
            self.table, changes, "order_detail_id", merge_latest_versions, batch
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("NOT is_deleted").drop("is_deleted")


def stream_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write newly inserted orders to a landing table exactly once, and return the table."""
    job = NewOrders(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()


def stream_new_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write newly inserted order lines to a landing table exactly once, and return the table."""
    job = NewOrderLinesSink(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest ingested record for each new order."""
    job = FirstArrivals(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.refresh_now()
    return job.result()


def stream_upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines after applying all streamed inserts, updates and deletes."""
    job = LineReplica(
        stream_table(spark, data_dir, "order_changes"), create_scratch_folder(spark)
    )
    job.backfill(read_table(spark, data_dir, "order_detail"))
    job.refresh_now()
    return job.result()


def stream_named_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new order lines with item names from the menu snapshot taken at stream start."""
    lines = new_lines(stream_table(spark, data_dir, "order_changes"))
    enriched_lines = lines.join(read_table(spark, data_dir, "menu"), "menu_item_id")
    job = ParquetSink(
        enriched_lines.select("change_id", "menu_item_name", "quantity"),
        create_scratch_folder(spark),
    )
    job.refresh_now()
    return job.result()


def stream_cancellations(
    spark: SparkSession, data_dir: str, suspended_at: datetime = SUSPENDED_AT
) -> DataFrame:
    """Return deleted orders, written by a job that stops at `suspended_at` and then restarts."""
    feed = ChangeFeed(create_scratch_folder(spark))
    cancelled_orders = (
        feed.stream()
        .filter(f"{IS_HEADER} AND change_action = 'DELETE' AND NOT is_update")
        .select("change_id", "ingested_at", "order_id", "order_total")
    )
    for _ in feed.publish_in_steps(
        read_table(spark, data_dir, "order_changes"), suspended_at
    ):
        job = ParquetSink(cancelled_orders, feed.folder / "cancellations")
        job.refresh_now()
    return job.result()
