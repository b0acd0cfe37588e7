"""Joins and lookups across tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import mean, total
from tillwind.operators.frames import union_by_name
from tillwind.plans.explore.listings import largest_orders
from tillwind.plans.impact.city_series import (
    CITY_KEYS,
    aggregate_city_weather,
    get_truck_cities,
    aggregate_truck_daily_sales,
)
from tillwind.sources.datasets import read_table, read_tables


def member_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyalty members' orders with each member's home city."""
    headers, members = read_tables(spark, data_dir, "order_header", "customer_loyalty")
    orders = headers.join(members, "customer_id")
    return orders.select("order_id", "order_total", "customer_id", "city")


def receipt_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with the member's preferred language, or null for guest orders."""
    headers, members = read_tables(spark, data_dir, "order_header", "customer_loyalty")
    # Guest orders bypass the join to avoid shuffle skew on the null join key.
    enriched = headers.filter("customer_id IS NOT NULL").join(
        members, "customer_id", "left"
    )
    orders = union_by_name([enriched, headers.filter("customer_id IS NULL")])
    return orders.select("order_id", "preferred_language")


def franchisee_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by franchisee, location name and item category."""
    lines, headers, menu = read_tables(
        spark, data_dir, "order_detail", "order_header", "menu"
    )
    trucks, franchisees, locations = read_tables(
        spark, data_dir, "truck", "franchise", "truck_location"
    )
    return (
        headers.join(trucks, "truck_id")
        .join(franchisees, "franchise_id")
        .join(locations, "location_id")
        .join(lines.join(menu, "menu_item_id"), "order_id")
        .groupBy("franchise_id", "last_name", "location", "item_category")
        .agg(total("price").alias("sales"))
    )


def mismatched_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes whose city differs between the history and the vendor's lookup table."""
    history, postal_codes = read_tables(spark, data_dir, "history_day", "postal_codes")
    return (
        history.groupBy("country", "postal_code", "city_name")
        .agg(F.count("*").alias("readings"))
        .join(
            postal_codes.withColumnRenamed("city_name", "listed_city"),
            ["country", "postal_code"],
        )
        .filter("city_name IS DISTINCT FROM listed_city")
    )


def channel_uptake(
    spark: SparkSession, data_dir: str, channel: str = "App"
) -> DataFrame:
    """Count each truck's orders in `channel`. Filtering before the join keeps trucks with none."""
    trucks, headers = read_tables(spark, data_dir, "truck", "order_header")
    order_counts = (
        headers.filter(F.col("order_channel") == channel).groupBy("truck_id").count()
    )
    return trucks.join(order_counts, "truck_id", "left").selectExpr(
        "truck_id", "primary_city", "zeroifnull(count) AS orders"
    )


def orders_per_weather_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak wind speed and order count for each city-day with weather data."""
    headers, trucks, history = read_tables(
        spark, data_dir, "order_header", "truck", "history_day"
    )
    daily_orders = aggregate_truck_daily_sales(headers).join(
        get_truck_cities(trucks), "truck_id"
    )
    return (
        aggregate_city_weather(history)
        .join(daily_orders, [*CITY_KEYS, "date"], "left")
        .groupBy(*CITY_KEYS, "date", "wind")
        .agg(total("orders").alias("orders"))
    )


def orders_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per known location. IDs are joined as doubles, so 1001.5 does not match 1001."""
    headers, locations = read_tables(spark, data_dir, "order_header", "truck_location")
    counts = headers.groupBy(F.col("location_id").alias("spot")).agg(
        F.count("*").alias("orders")
    )
    matched = counts.join(locations, F.expr("spot = double(location_id)"))
    return matched.select("location_id", "location", "orders")


def lines_of_largest_orders(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the order lines of the top `limit` orders by total."""
    lines = read_table(spark, data_dir, "order_detail")
    top_orders = largest_orders(spark, data_dir, limit)
    return lines.join(top_orders, "order_id", "left_semi").select(lines.columns)


def rush_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a truck's order count exceeded twice its average over days with orders."""
    daily_orders = aggregate_truck_daily_sales(
        read_table(spark, data_dir, "order_header")
    ).drop("daily_sales")
    avg_orders = daily_orders.groupBy("truck_id").agg(
        mean("orders").alias("usual_orders")
    )
    return daily_orders.join(avg_orders, "truck_id").filter("orders > 2 * usual_orders")
