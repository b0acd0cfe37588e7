"""Daily time series operations.

Inputs have one row per key and `date`, so window partition sizes are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwind.functions.dates import explode_date_range


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def forward_fill(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill missing dates between each key's rows; `is_filled` flags the generated rows."""
    last_day = F.coalesce(
        F.date_sub(F.lead("date").over(date_ordered_window(keys)), 1), "date"
    )
    return (
        df.withColumn("last_day", last_day)
        .withColumn("day", explode_date_range("date", "last_day"))
        .withColumns({"is_filled": F.expr("day > date"), "date": F.col("day")})
        .drop("day", "last_day")
    )


def consecutive_runs(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Return the keys, `start_date`, `end_date` and `aggs` for each run of consecutive dates."""
    run_id = F.date_sub("date", F.row_number().over(date_ordered_window(keys)))
    return (
        df.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), *aggs)
        .drop("run")
    )
