"""Ranking operations that avoid a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

_VALUE_TYPE = "decimal(38,4)"
# Monotonic log-scale buckets, each about 0.1% wide: at most 160,000 for `_VALUE_TYPE`.
_BUCKET_EXPR = "floor(sign(value) * log1p(abs(double(value))) * 1000)"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column
) -> DataFrame:
    """Return each group's top `n` rows, ranked in `position`. Rows are pruned before shuffling."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a score from 1 to `levels` for each entry in `measures` (column name to SQL expression).

    Each score is exactly `ceil(levels * cume_dist)`. Only the score thresholds are needed, so
    `df` is never sorted. It is read twice and should be materialized.
    """
    value_exprs = {
        name: f"CAST({measure} AS {_VALUE_TYPE})" for name, measure in measures.items()
    }
    thresholds = _compute_score_thresholds(
        df.selectExpr(*value_exprs.values()).toDF(*value_exprs), levels
    )

    def build_score_expr(name: str) -> str:
        cases = (
            f"WHEN {value_exprs[name]} >= {threshold.value:f} THEN {threshold.score}"
            for threshold in thresholds
            if threshold.measure == name
        )
        return f"CASE WHEN {value_exprs[name]} IS NULL THEN int(NULL) {' '.join(cases)} END AS {name}"

    return df.selectExpr("*", *map(build_score_expr, measures))


def _compute_score_thresholds(df: DataFrame, levels: int) -> list[Row]:
    """Return the minimum value for each measure and score, in descending score order.

    A value's rank is the row count of all lower buckets plus the running count in its own bucket.
    """
    counts = (
        df.unpivot([], df.columns, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .count()
        .withColumn("band", F.expr(_BUCKET_EXPR))
    )
    measure_window = Window.partitionBy("measure")
    buckets = (
        counts.groupBy("measure", "band")
        .agg(F.sum("count").alias("size"))
        .select(
            "measure",
            "band",
            (F.sum("size").over(measure_window.orderBy("band")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(measure_window).alias("total"),
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy("measure", "band").orderBy("value")
    )
    thresholds = (
        counts.withColumn("within_band", running_count)
        .join(buckets, ["measure", "band"])
        .withColumn(
            "score", F.expr(f"({levels} * (below + within_band) + total - 1) div total")
        )
        .groupBy("measure", "score")
        .agg(F.min("value").alias("value"))
    )
    return sorted(thresholds.collect(), key=lambda row: -row.score)
