"""Row-level derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.units import fahrenheit_to_celsius, inch_to_millimeter
from tillwind.sources.datasets import read_table

_READING_KEY = ["country", "postal_code", "date_valid_std"]


def celsius_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each temperature in the weather history to degrees Celsius."""
    celsius = fahrenheit_to_celsius("avg_temperature_air_2m_f")
    return read_table(spark, data_dir, "history_day").select(
        *_READING_KEY, celsius.alias("celsius")
    )


def rainfall_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each precipitation reading in the weather history to millimeters."""
    rain_mm = inch_to_millimeter("tot_precipitation_in")
    return read_table(spark, data_dir, "history_day").select(
        *_READING_KEY, rain_mm.alias("millimeters")
    )


def business_days(spark: SparkSession, data_dir: str, start_hour: int = 4) -> DataFrame:
    """Return each order's business day, starting at `start_hour`, and the date a week earlier."""
    day = F.to_date(F.col("order_ts") - F.make_dt_interval(hours=F.lit(start_hour)))
    return read_table(spark, data_dir, "order_header").select(
        "order_id",
        "order_ts",
        day.alias("business_day"),
        F.date_add(day, -7).alias("week_before"),
    )


def order_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's surcharge (tax minus discount) and its percentage of `order_amount`."""
    return read_table(spark, data_dir, "order_header").selectExpr(
        "order_id",
        "order_total - order_amount AS surcharge",
        "try_divide(double(surcharge) * 100, double(order_amount)) AS surcharge_percent",
    )


def prices_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each order line's price to two decimals, half away from zero, as on a receipt."""
    lines = read_table(spark, data_dir, "order_detail")
    return lines.select(
        "order_detail_id", "price", F.round("price", 2).alias("printed_price")
    )


def kitchen_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order line as kitchen ticket text, or null if any input field is null."""
    ticket_expr = (
        "concat('Order ', order_id, ': ', quantity, ' x ', menu_item_id) AS ticket"
    )
    return read_table(spark, data_dir, "order_detail").selectExpr(
        "order_detail_id", ticket_expr
    )


def household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `children_count` as an integer: "4+" becomes 4 and unparseable text becomes null."""
    digits = F.regexp_extract("children_count", r"\A([0-9]+)[+]?\z", 1)
    members = read_table(spark, data_dir, "customer_loyalty")
    return members.select("customer_id", digits.try_cast("int").alias("children"))
