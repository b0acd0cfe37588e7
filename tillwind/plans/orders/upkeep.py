"""Copy orders with offset ids to test the refresh on real data, and purge the copies."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.dates import timestamp_ntz_or_now
from tillwind.operators.frames import materialize, union_by_name
from tillwind.operators.merge import delete_where
from tillwind.plans.orders.writer import Orders, OrderWriter
from tillwind.plans.parameters import BACKFILL_CLOCK
from tillwind.plans.summary.stored import SUMMARY
from tillwind.session import run_concurrently
from tillwind.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from tillwind.sources.tables import TableSpec
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.feed import OrderStreams

log = logging.getLogger(__name__)

# Copied ids start at this offset, so it must be greater than every real id.
COPY_OFFSET = 1_000_000_000

_ID_COLUMNS = {ORDER_HEADER.name: "order_id", ORDER_DETAIL.name: "order_detail_id"}


class CopyResult(NamedTuple):
    status: str
    appended: Orders


def copy_orders(
    warehouse: Warehouse, num_orders: int, offset: int, clock: datetime | None = None
) -> CopyResult:
    """Append copies of the first `num_orders` uncopied orders by id, with all their lines.

    Each copy has `offset` added to its ids and `order_ts` set to `clock` (default: current time).
    """
    writer = OrderWriter(warehouse)
    writer.recover()
    headers = writer.headers.read()
    lines = writer.lines.read()
    source_ids = materialize(select_orders_to_copy(headers, num_orders, offset))
    offset_ids = {name: F.col(name) + offset for name in _ID_COLUMNS.values()}
    header_overrides = {
        "order_id": offset_ids["order_id"],
        "order_ts": timestamp_ntz_or_now(clock),
    }
    copies = Orders(
        headers.join(source_ids, "order_id", "left_semi").withColumns(header_overrides),
        lines.join(source_ids, "order_id", "left_semi").withColumns(offset_ids),
    )
    return CopyResult(
        f"Copied {source_ids.count()} orders with their lines", writer.insert(copies)
    )


def select_orders_to_copy(
    headers: DataFrame, num_orders: int, offset: int
) -> DataFrame:
    """Return the lowest order ids below `offset` for which `order_id + offset` is unused."""
    ids = headers.select("order_id")
    min_id = ids.agg(F.min("order_id")).scalar()
    copied_ids = ids.select(F.try_subtract("order_id", F.lit(offset)).alias("order_id"))
    return (
        ids.filter(F.col("order_id") < offset)
        .distinct()
        .join(copied_ids.filter(F.col("order_id") >= min_id), "order_id", "left_anti")
        .orderBy("order_id")
        .limit(num_orders)
    )


def purge_from(warehouse: Warehouse, threshold: int) -> DataFrame:
    """Stop the refresh, drop its streams and summary, and delete rows with id >= `threshold`.

    Lines are deleted by `order_detail_id`, not `order_id`. Returns audit counts read back from both
    tables after the delete.
    """
    OrderStreams(warehouse).drop()
    OrderWriter(warehouse).recover()
    warehouse.table(SUMMARY).drop()

    def purge_table(spec: TableSpec) -> DataFrame:
        table = warehouse.raw_table(spec)
        in_range = F.col(_ID_COLUMNS[spec.name]) >= threshold
        rows_before = table.read().count()
        delete_where(table, in_range)
        return table.read().agg(
            F.lit(spec.name).alias("table_name"),
            F.count_if(in_range).alias("simulated_records_remaining"),
            F.count("*").alias("rows_kept"),
            (rows_before - F.count("*")).alias("rows_deleted"),
        )

    return union_by_name(
        run_concurrently(warehouse.spark, purge_table, (ORDER_HEADER, ORDER_DETAIL))
    )


def copy_related_orders(
    spark: SparkSession,
    data_dir: str,
    num_orders: int = 100,
    offset: int = COPY_OFFSET,
    clock: datetime | None = BACKFILL_CLOCK,
) -> DataFrame:
    """Copy orders within scratch copies of the order tables and return the appended rows."""
    warehouse = Warehouse.scratch(spark).copy_in(
        data_dir, "order_header", "order_detail"
    )
    OrderStreams(warehouse).open()
    status, (headers, lines) = copy_orders(warehouse, num_orders, offset, clock)
    log.info(status)
    appended = [
        headers.selectExpr(
            "*", "'order_header' AS table_name", "order_total AS amount"
        ),
        lines.selectExpr("*", "'order_detail' AS table_name", "price AS amount"),
    ]
    return union_by_name(appended).select(
        "table_name", "order_id", "order_detail_id", "order_ts", "amount"
    )


def purge_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge leftover copied orders from scratch order tables and return audit counts."""
    warehouse = Warehouse.scratch(spark).copy_in(
        data_dir, "order_header", "order_detail"
    )
    return purge_from(warehouse, threshold=COPY_OFFSET)


def copied_order_changes(
    spark: SparkSession, data_dir: str, num_orders: int = 100
) -> DataFrame:
    """Copy orders and return the change records captured by the two order streams."""
    warehouse = Warehouse.scratch(spark).copy_in(
        data_dir, "order_header", "order_detail"
    )
    feed = OrderStreams(warehouse).open()
    copy_orders(warehouse, num_orders, COPY_OFFSET)
    return feed.read().select(
        "source_table", "change_action", "is_update", *_ID_COLUMNS.values()
    )
