"""Sales by city and country, from the order-line model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import date_spine, month_label, month_start
from tillwind.operators.frames import materialize, union_by_name
from tillwind.operators.skew import repeated_keys
from tillwind.plans.orders.views import (
    LINE_SALES,
    ORDER_SALES,
    ORDER_SOURCES,
    order_period_predicate,
    publish_order_sales,
)
from tillwind.plans.parameters import FOCUS, Focus
from tillwind.sources.warehouse import Warehouse

_HIERARCHY = ["country", "primary_city", "month"]


def city_sales_by_day(
    warehouse: Warehouse, country: str, city: str, start: date, days: int
) -> DataFrame:
    """Return a city's daily sales for `days` days from `start`, zero-filled and sorted by date."""
    period_filter = order_period_predicate(start, start + timedelta(days))
    sales = (
        warehouse.sql(f"SELECT * FROM {LINE_SALES} WHERE {period_filter}")
        .filter((F.col("country") == country) & (F.col("primary_city") == city))
        .groupBy(F.to_date("order_ts").alias("date"))
        .agg(F.sum("price").alias("sales"))
    )
    return (
        date_spine(warehouse.spark, start, days)
        .join(sales, "date", "left")
        .select("date", F.zeroifnull("sales").alias("daily_sales"))
        .orderBy("date")
    )


def roll_up(order_sales: DataFrame) -> DataFrame:
    """Roll up totals by city and month (level 3), city (2), country (1) and overall (0).

    Distinct order and member counts are exact at each level. A plain rollup would expand every row
    twelve times to compute them. Instead, rows are pre-aggregated per member and each counts as one
    order, with a correction computed only from the few duplicate order ids.
    """
    orders = materialize(
        order_sales.withColumn("month", month_start("order_ts")).select(
            *_HIERARCHY, "order_id", "customer_id", "lines", "sales"
        )
    )
    level = (len(_HIERARCHY) - F.bit_count(F.grouping_id())).alias("level")
    sums = [F.sum(name).alias(name) for name in ("lines", "orders", "sales")]
    by_member = (
        orders.withColumn("orders", F.lit(1))
        .groupBy(*_HIERARCHY, "customer_id")
        .agg(*sums)
    )
    duplicates = orders.join(
        repeated_keys(orders, ["order_id"]), "order_id", "left_semi"
    )
    member_count = F.count_distinct("customer_id").alias("members")
    correction = (F.count_distinct("order_id") - F.count("*")).alias("orders")
    rollups = [
        by_member.rollup(_HIERARCHY).agg(level, *sums, member_count),
        duplicates.rollup(_HIERARCHY).agg(level, correction),
    ]
    return (
        union_by_name(rollups)
        .groupBy(
            "level", "country", "primary_city", month_label("month").alias("yyyy_mm")
        )
        .agg(
            *(
                total(name).alias(name)
                for name in ("lines", "orders", "members", "sales")
            )
        )
    )


def daily_sales_gap_filled(
    spark: SparkSession, data_dir: str, focus: Focus = FOCUS
) -> DataFrame:
    """Return one city's daily sales for a month, with 0 for days without sales."""
    country, city, month = focus
    days = (month.end - month.start).days
    warehouse = Warehouse.scratch(spark).link(data_dir, *ORDER_SOURCES)
    return city_sales_by_day(warehouse, country, city, month.start, days)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and orders by country, city and month, with subtotals and a grand total."""
    warehouse = Warehouse.scratch(spark).link(data_dir, *ORDER_SOURCES)
    publish_order_sales(warehouse)
    return roll_up(warehouse.read(ORDER_SALES))
