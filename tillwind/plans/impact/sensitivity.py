"""Sensitivity of each city's sales to the weather. Inputs come from `build_city_series`.

Both the correlations and the regressions are derived from covariances, so each needs a single
aggregation regardless of the number of cities.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.plans.impact.city_series import (
    CITY_KEYS,
    WEATHER_MEASURES,
    city_daily_series,
)

MIN_REGRESSION_DAYS = 10

# A correlation matrix determinant below this is rounding error, meaning the measures are collinear.
_SINGULARITY_TOLERANCE = 1e-12


def _correlation_sql(x: str, y: str) -> str:
    """Build SQL for Pearson's r that yields null for a constant column, where `corr` would fail."""
    return f"""IF(min({x}) < max({x}) AND min({y}) < max({y}),
                  covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})), NULL)"""


def compute_correlations(series: DataFrame) -> DataFrame:
    """Correlate each city's sales with each weather measure, over the days where it is non-null."""
    return (
        series.unpivot(
            [*CITY_KEYS, "daily_sales"], WEATHER_MEASURES, "measure", "value"
        )
        .withColumn("sales", F.expr("IF(value IS NULL, NULL, daily_sales)"))
        .groupBy(*CITY_KEYS, "measure")
        .agg(
            F.count("value").alias("days"),
            F.expr(_correlation_sql("value", "sales")).alias("correlation"),
        )
    )


def fit_regressions(
    series: DataFrame, min_days: int = MIN_REGRESSION_DAYS
) -> DataFrame:
    """Fit a per-city OLS regression of sales (s) on temperature (t), precipitation (p), wind (w).

    The normal equations are solved by Cramer's rule on standardized variables, so their terms are
    correlations. The coefficients are null where the solution is not unique.
    """
    observations = series.selectExpr(
        *CITY_KEYS,
        "temperature AS t",
        "precipitation AS p",
        "double(wind) AS w",
        "double(daily_sales) AS s",
    ).dropna()
    moments = observations.groupBy(CITY_KEYS).agg(
        F.count("*").alias("days"),
        *(F.expr(f"avg({x}) AS mean_{x}") for x in "tpws"),
        *(F.expr(f"stddev_pop({x}) AS sd_{x}") for x in "tpws"),
        *(
            F.expr(f"{_correlation_sql(x, y)} AS {x}{y}")
            for x, y in combinations("tpw", 2)
        ),
        *(F.expr(f"coalesce({_correlation_sql(x, 's')}, 0) AS {x}s") for x in "tpw"),
        F.expr("min(s) < max(s) AS sales_vary"),
    )
    determinant = "1 + 2 * tp * tw * pw - tp * tp - tw * tw - pw * pw"
    return (
        moments.filter(f"days >= {min_days}")
        .selectExpr(
            "*",
            f"IF({determinant} > {_SINGULARITY_TOLERANCE}, {determinant}, NULL) AS det",
        )
        .selectExpr(
            "*",
            "(ts * (1 - pw * pw) + ps * (tw * pw - tp) + ws * (tp * pw - tw)) / det AS beta_t",
            "(ts * (tw * pw - tp) + ps * (1 - tw * tw) + ws * (tp * tw - pw)) / det AS beta_p",
            "(ts * (tp * pw - tw) + ps * (tp * tw - pw) + ws * (1 - tp * tp)) / det AS beta_w",
        )
        .selectExpr(
            "*", *(f"beta_{x} * try_divide(sd_s, sd_{x}) AS slope_{x}" for x in "tpw")
        )
        .selectExpr(
            *CITY_KEYS,
            "days",
            "mean_s - slope_t * mean_t - slope_p * mean_p - slope_w * mean_w AS intercept",
            "slope_t AS per_degree_f",
            "slope_p AS per_inch",
            "slope_w AS per_mph",
            "IF(sales_vary, beta_t * ts + beta_p * ps + beta_w * ws, NULL) AS r_squared",
        )
    )


def weather_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's daily sales with temperature, precipitation and wind speed."""
    return compute_correlations(city_daily_series(spark, data_dir))


def weather_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each city's daily sales per degree F, inch of rain and mph of wind."""
    return fit_regressions(city_daily_series(spark, data_dir))
