"""Idle streaks, sales drops and storm losses per city. Inputs come from `build_city_series`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.operators.series import consecutive_runs, date_ordered_window
from tillwind.plans.impact.city_series import CITY_KEYS, city_daily_series
from tillwind.plans.parameters import STORM_WIND_MPH

BASELINE_DAYS = 28


def find_idle_streaks(series: DataFrame) -> DataFrame:
    """Find each run of consecutive days without orders, with its peak wind speed."""
    return consecutive_runs(
        series.filter("is_idle"),
        CITY_KEYS,
        F.count("*").cast("int").alias("days"),
        F.max("wind").alias("peak_wind_mph"),
    )


def detect_sales_drops(
    series: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Find days with sales below half the trailing mean, using exact decimal comparison."""
    trailing_window = date_ordered_window(CITY_KEYS).rowsBetween(-baseline_days, -1)
    return (
        series.withColumn("days_before", F.count("*").over(trailing_window))
        .withColumn("sales_before", F.sum("daily_sales").over(trailing_window))
        .filter(f"days_before = {baseline_days} AND sales_before > 0")
        .filter("daily_sales * 2 * days_before < sales_before")
        .selectExpr(
            *CITY_KEYS,
            "date",
            "daily_sales",
            "double(sales_before) / days_before AS baseline_sales",
            "wind AS peak_wind_mph",
            "precipitation AS avg_precipitation_in",
        )
    )


def estimate_storm_losses(
    series: DataFrame, storm_wind_mph: int = STORM_WIND_MPH
) -> DataFrame:
    """Estimate lost sales for each run of storm days, relative to the city's calm-day average."""
    calm_sales = F.expr(f"IF(wind < {storm_wind_mph}, double(daily_sales), NULL)")
    with_baseline = series.withColumn(
        "calm_day", F.avg(calm_sales).over(Window.partitionBy(CITY_KEYS))
    )
    return consecutive_runs(
        with_baseline.filter(f"wind >= {storm_wind_mph}"),
        CITY_KEYS,
        F.max("wind").alias("peak_wind_mph"),
        F.sum("daily_sales").alias("storm_sales"),
        F.expr("count(*) * max(calm_day) AS expected_sales"),
    ).selectExpr("*", "expected_sales - storm_sales AS lost_sales")


def zero_sales_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's streaks of days without orders, with their peak wind speeds."""
    return find_idle_streaks(city_daily_series(spark, data_dir))


def sales_drop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a city's sales fell below half their trailing mean, with weather data."""
    return detect_sales_drops(city_daily_series(spark, data_dir))


def storm_sales_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost sales per city and storm."""
    return estimate_storm_losses(city_daily_series(spark, data_dir))
