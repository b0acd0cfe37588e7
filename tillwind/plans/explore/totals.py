"""Single-table aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import collect_sorted_set, mean, total
from tillwind.functions.dates import explode_date_range, month_label
from tillwind.functions.units import fahrenheit_to_celsius, inch_to_millimeter
from tillwind.sources.datasets import read_table


def order_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines, returning one row even if the table is empty."""
    return read_table(spark, data_dir, "order_detail").agg(F.count("*").alias("lines"))


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by truck, channel and currency."""
    return (
        read_table(spark, data_dir, "order_header")
        .groupBy("truck_id", "order_channel", "order_currency")
        .agg(F.sum("order_total").alias("takings"))
    )


def refunds_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum refunds per truck, returning 0 rather than null for a truck without refunds."""
    refund_amount = F.expr("IF(order_total < 0, -order_total, NULL)")
    headers = read_table(spark, data_dir, "order_header")
    return headers.groupBy("truck_id").agg(total(refund_amount).alias("refunded"))


def locations_by_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each truck's distinct order locations. The location count bounds the array size."""
    headers = read_table(spark, data_dir, "order_header")
    return headers.groupBy("truck_id").agg(
        collect_sorted_set("location_id").alias("location_ids")
    )


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by order date."""
    headers = read_table(spark, data_dir, "order_header")
    return headers.groupBy(F.to_date("order_ts").alias("date")).agg(
        F.count("*").alias("orders")
    )


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month, with month labels such as `2022-02`."""
    daily = orders_per_day(spark, data_dir)
    return daily.groupBy(month_label("date").alias("yyyy_mm")).agg(
        F.sum("orders").alias("orders")
    )


def sign_ups_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loyalty sign-ups by year and month."""
    return (
        read_table(spark, data_dir, "customer_loyalty")
        .groupBy(
            F.year("sign_up_date").alias("year"), F.month("sign_up_date").alias("month")
        )
        .agg(F.count("*").alias("cards"))
    )


def truck_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine from each truck's first order to its last, for joining sparse data."""
    return (
        read_table(spark, data_dir, "order_header")
        .groupBy("truck_id")
        .agg(
            F.expr("to_date(min(order_ts)) AS first"),
            F.expr("to_date(max(order_ts)) AS last"),
        )
        .select("truck_id", explode_date_range("first", "last").alias("date"))
    )


def mean_city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's all-time mean temperature in Fahrenheit, including unserved cities."""
    return (
        read_table(spark, data_dir, "history_day")
        .groupBy("country", "city_name")
        .agg(mean("avg_temperature_air_2m_f").alias("mean_temperature_f"))
    )


def wind_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest wind speed ever reported for each postal code."""
    return (
        read_table(spark, data_dir, "history_day")
        .groupBy("country", "postal_code")
        .agg(F.max("max_wind_speed_100m_mph").alias("peak_wind_mph"))
    )


def city_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and summary statistics of each city's weather in a single pass."""
    return (
        read_table(spark, data_dir, "history_day")
        .groupBy("country", "city_name")
        .agg(
            F.count("*").alias("readings"),
            F.min("date_valid_std").alias("first_date"),
            F.max("date_valid_std").alias("last_date"),
            F.min(fahrenheit_to_celsius("avg_temperature_air_2m_f")).alias(
                "coldest_celsius"
            ),
            F.max(inch_to_millimeter("tot_precipitation_in")).alias(
                "wettest_millimeters"
            ),
            mean("max_wind_speed_100m_mph").alias("mean_wind_mph"),
        )
    )


def count_invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders, future-dated orders and orders with a null timestamp."""
    return read_table(spark, data_dir, "order_header").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("order_ts") > F.localtimestamp()).alias("dated_ahead"),
        F.count_if(F.isnull("order_ts")).alias("undated"),
    )
