"""Gap filling and outlier detection for weather time series by postal code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import mean
from tillwind.functions.dates import month_start
from tillwind.operators.series import forward_fill, date_ordered_window
from tillwind.operators.skew import skew_join
from tillwind.sources.datasets import read_table

OUTLIER_Z_SCORE = 2.5

_POSTAL_CODE_KEYS = ["country", "postal_code"]
_KEYS_NOT_NULL = (
    "country IS NOT NULL AND postal_code IS NOT NULL AND date_valid_std IS NOT NULL"
)
_MEASURES = {
    "temperature": "avg_temperature_air_2m_f",
    "wind": "max_wind_speed_100m_mph",
}


def forward_fill_temperatures(history: DataFrame) -> DataFrame:
    """Forward-fill daily temperatures for each postal code, from its first date to its last."""
    running_window = date_ordered_window(_POSTAL_CODE_KEYS)
    last_measured_date = F.max(
        F.when(F.col("measured").isNotNull(), F.col("date"))
    ).over(running_window)
    daily_temperatures = (
        history.filter(_KEYS_NOT_NULL)
        .groupBy(*_POSTAL_CODE_KEYS, F.col("date_valid_std").alias("date"))
        .agg(mean("avg_temperature_air_2m_f").alias("measured"))
        .withColumn(
            "temperature_f", F.last("measured", ignorenulls=True).over(running_window)
        )
        .withColumn("measured_on", last_measured_date)
    )
    return forward_fill(daily_temperatures, _POSTAL_CODE_KEYS).select(
        *_POSTAL_CODE_KEYS,
        "date",
        "temperature_f",
        F.datediff("date", "measured_on").alias("days_stale"),
    )


def find_monthly_outliers(
    history: DataFrame, z_threshold: float = OUTLIER_Z_SCORE
) -> DataFrame:
    """Return values over `z_threshold` standard deviations from their postal code's monthly mean.

    Values are summed as whole tenths so that rounding errors cannot push one over the threshold.
    """
    readings = history.filter(_KEYS_NOT_NULL).withColumn(
        "month", month_start("date_valid_std")
    )
    monthly_stats = readings.groupBy(*_POSTAL_CODE_KEYS, "month").agg(
        *(
            F.expr(f"{_moments_sql(column)} AS {name}")
            for name, column in _MEASURES.items()
        )
    )
    stack_args = ", ".join(
        f"'{name}', {column}, {name}" for name, column in _MEASURES.items()
    )
    return (
        skew_join(readings, monthly_stats, [*_POSTAL_CODE_KEYS, "month"])
        .selectExpr(
            *_POSTAL_CODE_KEYS,
            "date_valid_std",
            f"stack(2, {stack_args}) AS (measure, value, peers)",
        )
        .withColumn(
            "distance", F.expr(f"peers.n * {_to_tenths_sql('value')} - peers.total")
        )
        .filter(f"peers.differ AND pow(distance, 2) > {z_threshold**2}D * peers.spread")
        .selectExpr(
            *_POSTAL_CODE_KEYS,
            "date_valid_std",
            "measure",
            "value",
            "peers.total / peers.n / 10 AS month_mean",
            "distance / sqrt(peers.spread) AS z_score",
        )
    )


def _to_tenths_sql(column: str) -> str:
    return f"rint(double({column}) * 10)"


def _moments_sql(column: str) -> str:
    """Build SQL for a column's summary statistics, in tenths. `spread` is variance * count^2."""
    x = _to_tenths_sql(column)
    return f"""struct(count({x}) AS n, sum({x}) AS total, min({x}) < max({x}) AS differ,
                      count({x}) * sum({x} * {x}) - sum({x}) * sum({x}) AS spread)"""


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily temperature series for every postal code."""
    return forward_fill_temperatures(read_table(spark, data_dir, "history_day"))


def weather_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and wind speed outliers across the full weather history."""
    return find_monthly_outliers(read_table(spark, data_dir, "history_day"))
