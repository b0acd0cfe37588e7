"""Daily sales per city, updated incrementally from the change streams.

Jobs take a callable that loads the truck table and call it on each refresh to pick up new trucks.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwind.operators.changes import CHANGE_SIGN_EXPR
from tillwind.operators.merge import additive_merge_rules, merge_into
from tillwind.plans.parameters import SUSPENDED_AT
from tillwind.plans.summary.city_days import (
    CITY_DAY_KEYS,
    IS_KNOWN_CITY_DAY,
    sum_by_city_day,
)
from tillwind.sources.datasets import read_table, stream_table
from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.tables import Batch, Table, TableSpec, by_month
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import IS_HEADER, ChangeFeed
from tillwind.streaming.pairing import PAIRING_COLUMNS, ChangeBuffer

CITY_SALES = TableSpec(
    "city_sales",
    "date date, city_name string, country_desc string, lines bigint, daily_sales decimal(38,4)",
    partition_by=by_month("date"),
)

NET_CITY_SALES = TableSpec(
    "net_city_sales",
    "date date, city_name string, country_desc string, orders bigint, daily_sales decimal(38,4)",
    partition_by=by_month("date"),
)


class CitySales(MicroBatchJob):
    """Aggregates the line items of new orders by city and day.

    There is no lateness cutoff: a late-arriving order is added to its original order date.
    """

    def __init__(
        self, changes: DataFrame, trucks: Callable[[], DataFrame], folder: SharedPath
    ):
        changes = changes.select(PAIRING_COLUMNS)
        super().__init__(changes, folder)
        self._trucks = trucks
        self._arrivals = ChangeBuffer(changes, folder)
        self.table = Table(folder, CITY_SALES)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with self._arrivals.admitting(rows, batch) as buffered:
            delta_df = sum_by_city_day(
                buffered.sales(), self._trucks(), lines="1", daily_sales="price"
            )
            rules = additive_merge_rules("lines", "daily_sales")
            merge_into(
                self.table,
                delta_df.filter(IS_KNOWN_CITY_DAY),
                CITY_DAY_KEYS,
                rules,
                batch,
            )

    def result(self) -> DataFrame:
        return self.table.read()


class NetCitySales(MicroBatchJob):
    """Adds inserted order headers and retracts deleted ones, so corrections move sales across days."""

    def __init__(
        self, changes: DataFrame, trucks: Callable[[], DataFrame], folder: SharedPath
    ):
        headers_df = changes.filter(IS_HEADER)
        weighted_df = headers_df.selectExpr(
            "truck_id", "order_ts", "order_total", f"{CHANGE_SIGN_EXPR} AS weight"
        )
        super().__init__(weighted_df, folder)
        self._trucks = trucks
        self.table = Table(folder, NET_CITY_SALES)

    def backfill(self, headers_df: DataFrame) -> None:
        self.table.overwrite(self._totals(headers_df.selectExpr("*", "1 AS weight")))

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        merge_into(
            self.table,
            self._totals(rows),
            CITY_DAY_KEYS,
            additive_merge_rules("orders", "daily_sales"),
            batch,
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("orders <> 0 OR daily_sales <> 0")

    def _totals(self, weighted_df: DataFrame) -> DataFrame:
        measures = {"orders": "weight", "daily_sales": "weight * order_total"}
        return sum_by_city_day(weighted_df, self._trucks(), **measures).filter(
            IS_KNOWN_CITY_DAY
        )


def stream_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per city from the new orders in the change stream."""
    load_trucks = partial(read_table, spark, data_dir, "truck")
    job = CitySales(
        stream_table(spark, data_dir, "order_changes"),
        load_trucks,
        create_scratch_folder(spark),
    )
    job.refresh_now()
    return job.result()


def stream_city_sales_resume(
    spark: SparkSession, data_dir: str, suspended_at: datetime = SUSPENDED_AT
) -> DataFrame:
    """Like `stream_city_sales`, but stop at `suspended_at` and restart from the checkpoint."""
    feed = ChangeFeed(create_scratch_folder(spark))
    load_trucks = partial(read_table, spark, data_dir, "truck")
    for _ in feed.publish_in_steps(
        read_table(spark, data_dir, "order_changes"), suspended_at
    ):
        job = CitySales(feed.stream(), load_trucks, feed.folder / "city_sales")
        job.refresh_now()
    return job.result()


def stream_net_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and sales per city and day, net of corrections and cancellations."""
    load_trucks = partial(read_table, spark, data_dir, "truck")
    changes = stream_table(spark, data_dir, "order_changes")
    job = NetCitySales(changes, load_trucks, create_scratch_folder(spark))
    job.backfill(read_table(spark, data_dir, "order_header"))
    job.refresh_now()
    return job.result()
