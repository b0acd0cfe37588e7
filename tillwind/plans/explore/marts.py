"""Small data mart tables and views in the analytics zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.units import register_conversions
from tillwind.operators.merge import additive_merge_rules, delete_where, merge_into
from tillwind.plans.orders.views import (
    create_order_warehouse,
    publish_dated_order_lines,
)
from tillwind.sources.datasets import read_table, read_tables
from tillwind.sources.schemas import ORDER_DETAIL
from tillwind.sources.tables import TableSpec
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.feed import filter_new_headers

LEDGER = TableSpec(
    "ledger", "order_id bigint, booked_on date, amount decimal(38,2)", "analytics"
)

REFUND_CASES = TableSpec(
    "refund_cases",
    "order_id bigint, order_total decimal(38,4), status string, opened_at timestamp_ntz",
    "analytics",
    defaults={"status": "'open'", "opened_at": "localtimestamp()"},
)

TRUCK_TOTALS = TableSpec(
    "truck_totals", "truck_id bigint, orders bigint, sales decimal(38,4)", "analytics"
)


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert existing and new orders into a ledger, casting to dates and two-decimal amounts."""
    headers, changes = read_tables(spark, data_dir, "order_header", "order_changes")
    ledger = Warehouse.scratch(spark).table(LEDGER)
    ledger.create()
    for orders in (headers, filter_new_headers(changes)):
        orders.select("order_id", "order_ts", "order_total").write.insertInto(
            ledger.catalog_name
        )
    return spark.table(ledger.catalog_name)


def refund_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a case per refund. Column defaults supply the open status and current timestamp."""
    cases = Warehouse.scratch(spark).table(REFUND_CASES)
    cases.create()
    refunds = read_table(spark, data_dir, "order_header").filter("order_total < 0")
    cases.insert(refunds.select("order_id", "order_total"))
    is_overdue = F.expr("opened_at < localtimestamp() - INTERVAL 7 DAYS")
    return (
        spark.table(cases.catalog_name)
        .withColumn("is_overdue", is_overdue)
        .drop("opened_at")
    )


def truck_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and sales per truck, then merge in new orders from the change feed."""

    def aggregate_by_truck(orders: DataFrame) -> DataFrame:
        by_truck = orders.filter("truck_id IS NOT NULL").groupBy("truck_id")
        return by_truck.agg(
            F.count("*").alias("orders"), total("order_total").alias("sales")
        )

    headers, changes = read_tables(spark, data_dir, "order_header", "order_changes")
    table = Warehouse.scratch(spark).table(TRUCK_TOTALS)
    table.overwrite(aggregate_by_truck(headers))
    merge_into(
        table,
        aggregate_by_truck(filter_new_headers(changes)),
        ["truck_id"],
        additive_merge_rules("orders", "sales"),
    )
    return table.read()


def lines_without_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete refunds from a working copy of the order lines, keeping lines with a null price."""
    lines = (
        Warehouse.scratch(spark)
        .copy_in(data_dir, "order_detail")
        .raw_table(ORDER_DETAIL)
    )
    delete_where(lines, F.col("price") < 0)
    return spark.table(lines.catalog_name)


def brand_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read a view of daily sales per truck brand, built on the two order-line views."""
    warehouse = create_order_warehouse(spark, data_dir)
    publish_dated_order_lines(warehouse)
    query = """
        SELECT date, truck_brand_name, sum(price) AS sales
        FROM {analytics}.orders_v
        GROUP BY ALL"""
    warehouse.publish_view(
        "analytics.brand_sales_v", "Daily sales of each truck brand", query
    )
    return warehouse.read("analytics.brand_sales_v")


def metric_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read a view of minimum temperature and maximum precipitation by country and day.

    The view converts to metric units with the registered SQL functions.
    """
    warehouse = Warehouse.scratch(spark).link(data_dir, "history_day")
    register_conversions(warehouse)
    query = """
        SELECT country, date_valid_std,
               min({analytics}.fahrenheit_to_celsius(avg_temperature_air_2m_f)) AS coldest_celsius,
               max({analytics}.inch_to_millimeter(tot_precipitation_in)) AS wettest_millimeters
        FROM {weather}.history_day
        GROUP BY country, date_valid_std"""
    warehouse.publish_view(
        "analytics.extremes_v", "Daily extremes in metric units", query
    )
    return warehouse.read("analytics.extremes_v")
