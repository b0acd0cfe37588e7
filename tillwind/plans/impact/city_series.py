"""Gap-filled daily time series of orders, sales and weather for each city.

A city is keyed by a truck's `iso_country_code` and `primary_city`, which match the weather vendor's
country code and city name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import mean, total
from tillwind.operators.series import forward_fill
from tillwind.sources.datasets import read_tables

CITY_KEYS = ["iso_country_code", "primary_city"]
WEATHER_MEASURES = ["temperature", "precipitation", "wind"]


def get_truck_cities(trucks: DataFrame) -> DataFrame:
    """Return each truck's ID and city keys, dropping rows where any of them is null."""
    return trucks.select("truck_id", *CITY_KEYS).dropna()


def aggregate_truck_daily_sales(headers: DataFrame) -> DataFrame:
    """Aggregate `orders` and `daily_sales` by `truck_id` and `date`, for dates with orders."""
    return (
        headers.filter("order_ts IS NOT NULL")
        .groupBy("truck_id", F.to_date("order_ts").alias("date"))
        .agg(F.count("*").alias("orders"), total("order_total").alias("daily_sales"))
    )


def aggregate_city_weather(history: DataFrame) -> DataFrame:
    """Compute mean temperature, mean precipitation and peak wind speed by city and `date`."""
    return history.groupBy(
        F.col("country").alias("iso_country_code"),
        F.col("city_name").alias("primary_city"),
        F.col("date_valid_std").alias("date"),
    ).agg(
        mean("avg_temperature_air_2m_f").alias("temperature"),
        mean("tot_precipitation_in").alias("precipitation"),
        F.max("max_wind_speed_100m_mph").alias("wind"),
    )


def build_city_series(
    headers: DataFrame, trucks: DataFrame, history: DataFrame
) -> DataFrame:
    """Build one row per city and day, from the city's first order to its last.

    `is_idle` flags days without orders, which have sales of 0. `has_weather` flags days that have
    a row in the weather history.
    """
    city_sales = (
        aggregate_truck_daily_sales(headers)
        .join(get_truck_cities(trucks), "truck_id")
        .groupBy(*CITY_KEYS, "date")
        .agg(F.sum("daily_sales").alias("daily_sales"))
    )
    gap_filled = forward_fill(city_sales, CITY_KEYS).selectExpr(
        *CITY_KEYS,
        "date",
        "is_filled AS is_idle",
        "IF(is_filled, 0, daily_sales) AS daily_sales"
    )
    weather = aggregate_city_weather(history).withColumn("has_weather", F.lit(True))
    return gap_filled.join(weather, [*CITY_KEYS, "date"], "left")


def city_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily sales and weather, from its first order to its last."""
    return build_city_series(
        *read_tables(spark, data_dir, "order_header", "truck", "history_day")
    )
