"""Forecast city sales and truck idle days from weather and calendar features.

Each model is pooled across all cities or trucks, since a single one has too few storms to train
on. Each city or truck has its own baseline, which is scaled by the weather and weekday effects.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.operators.frames import materialize
from tillwind.operators.learning import glm_predictions
from tillwind.operators.series import forward_fill
from tillwind.plans.impact.city_series import (
    CITY_KEYS,
    WEATHER_MEASURES,
    city_daily_series,
    aggregate_city_weather,
    get_truck_cities,
    aggregate_truck_daily_sales,
)
from tillwind.plans.parameters import STORM_WIND_MPH, TRAINING_END
from tillwind.sources.datasets import read_tables

# Null measures are treated as normal weather. Values are clipped to guard against faulty readings.
DAY_FEATURES = [
    "least(greatest(wind - 20, 0), 30) / 10",
    f"IF(wind >= {STORM_WIND_MPH}, 1, 0)",
    "least(greatest(precipitation, 0), 0.6)",
    "least(greatest(coalesce(temperature - usual_temperature, 0), -40), 40) / 10",
    *(f"IF(weekday(date) = {weekday}, 1, 0)" for weekday in range(1, 7)),
]


def _training_window_agg(agg_func: str, value_expr: str, keys: list[str]) -> Column:
    """Aggregate over each key's training days. The number of dates bounds the window size."""
    return F.expr(f"{agg_func}(IF(is_past, {value_expr}, NULL))").over(
        Window.partitionBy(keys)
    )


def forecast_sales(series: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Return predicted and actual sales for days with weather data from `training_end` onward.

    `series` is the output of `build_city_series`.
    """
    model_input = materialize(
        series.filter("has_weather")
        .withColumn("is_past", F.col("date") < training_end)
        .withColumn(
            "baseline_sales",
            _training_window_agg("avg", "double(daily_sales)", CITY_KEYS),
        )
        .withColumn(
            "usual_temperature", _training_window_agg("avg", "temperature", CITY_KEYS)
        )
        .filter("baseline_sales IS NOT NULL")
    )
    training = model_input.filter("is_past AND baseline_sales > 0").selectExpr(
        "*", "greatest(daily_sales, 0) / baseline_sales AS label"
    )
    scored = glm_predictions(
        training,
        model_input,
        DAY_FEATURES,
        family="poisson",
        weightCol="baseline_sales",
    )
    # Normalize by the mean training prediction to correct baselines lowered by stormy weather.
    return (
        scored.withColumn(
            "past_factor", _training_window_agg("avg", "prediction", CITY_KEYS)
        )
        .filter("NOT is_past")
        .selectExpr(
            *CITY_KEYS,
            "date",
            "daily_sales AS actual_sales",
            "baseline_sales",
            "greatest(baseline_sales * try_divide(prediction, past_factor), 0) AS predicted_sales",
        )
    )


def forecast_idle_days(
    headers: DataFrame,
    trucks: DataFrame,
    history: DataFrame,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict each truck's idle probability for days with weather data from `training_end` onward.

    If orders follow a Poisson process, a day has no orders with probability `exp(-rate)`. The
    complementary log-log link models exactly that, with weather scaling the truck's observed rate.
    """
    weather = (
        get_truck_cities(trucks)
        .distinct()
        .join(aggregate_city_weather(history), CITY_KEYS)
        .groupBy("truck_id", "date")
        .agg(*(F.avg(measure).alias(measure) for measure in WEATHER_MEASURES))
    )
    truck_keys = ["truck_id"]
    idle_share = (
        F.zeroifnull(_training_window_agg("sum", "int(is_filled)", truck_keys)) + 0.5
    ) / (_training_window_agg("count", "1", truck_keys) + 1)
    model_input = materialize(
        forward_fill(
            aggregate_truck_daily_sales(headers).select("truck_id", "date"), truck_keys
        )
        .join(weather, ["truck_id", "date"])
        .withColumn("is_past", F.col("date") < training_end)
        .withColumn("idle_share", idle_share)
        .withColumn(
            "usual_temperature", _training_window_agg("avg", "temperature", truck_keys)
        )
    )
    scored = glm_predictions(
        model_input.filter("is_past").selectExpr("*", "IF(is_filled, 0, 1) AS label"),
        model_input.filter("NOT is_past"),
        ["ln(-ln(idle_share))", *DAY_FEATURES],
        family="binomial",
        link="cloglog",
    )
    return scored.selectExpr(
        "truck_id", "date", "is_filled AS idle", "1 - prediction AS idle_probability"
    )


def city_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's predicted and actual daily sales after the training period."""
    return forecast_sales(city_daily_series(spark, data_dir))


def truck_idle_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's daily probability of having no orders after the training period."""
    return forecast_idle_days(
        *read_tables(spark, data_dir, "order_header", "truck", "history_day")
    )
