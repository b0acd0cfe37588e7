"""Customer transitions between locations, and each location's effect on order value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import epoch_hours
from tillwind.operators.frames import materialize, union_by_name
from tillwind.operators.pagerank import pagerank
from tillwind.operators.skew import with_previous
from tillwind.sources.datasets import read_table, read_tables

BACKFIT_ITERATIONS = 10

# Cast a header's floating-point `location_id` to bigint; null if it is fractional or out of range.
_LOCATION_ID_EXPR = """IF(location_id = rint(location_id) AND location_id < pow(2, 63),
              try_cast(location_id AS bigint), NULL)"""


def count_location_transitions(headers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count consecutive customer visits from `source` to a different `target` as edge `weight`."""
    visits = (
        headers.selectExpr("customer_id", "order_ts", f"{_LOCATION_ID_EXPR} AS node")
        .filter("customer_id IS NOT NULL AND order_ts IS NOT NULL")
        .join(nodes, "node", "left_semi")
        .distinct()
    )
    return (
        with_previous(
            visits, ["customer_id"], ["order_ts", "node"], epoch_hours("order_ts")
        )
        .filter("previous.node <> node")
        .groupBy(F.col("previous.node").alias("source"), F.col("node").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def rank_locations(headers: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each location's weighted in- and out-degree and PageRank in the transition graph."""
    nodes = materialize(locations.selectExpr("location_id AS node").dropna().distinct())
    edges = materialize(count_location_transitions(headers, nodes))
    node_metrics = [
        pagerank(nodes, edges),
        edges.selectExpr("target AS node", "weight AS moves_in"),
        edges.selectExpr("source AS node", "weight AS moves_out"),
    ]
    return (
        union_by_name(node_metrics)
        .groupBy(F.col("node").alias("location_id"))
        .agg(*(total(name).alias(name) for name in ("moves_in", "moves_out", "score")))
    )


def fit_truck_location_effects(
    headers: DataFrame, n_iter: int = BACKFIT_ITERATIONS
) -> DataFrame:
    """Decompose order values into a global mean, a truck effect and a location effect.

    Each backfitting iteration refits the truck effects with location effects held fixed, then the
    reverse. Orders are scanned once; the iterations use totals per truck and location.
    """
    pair_totals = materialize(
        headers.selectExpr(
            "truck_id AS truck", f"{_LOCATION_ID_EXPR} AS location", "order_total"
        )
        .dropna()
        .groupBy("truck", "location")
        .agg(
            F.count("*").alias("orders"),
            F.sum("order_total").cast("double").alias("sales"),
        )
    )
    global_mean = F.lit(pair_totals.selectExpr("sum(sales) / sum(orders)").first()[0])

    def fit_effects(factor: str, df: DataFrame) -> DataFrame:
        return df.groupBy(factor).agg(
            (F.expr("sum(sales - orders * effect) / sum(orders)") - global_mean).alias(
                "effect"
            ),
            F.expr("sum(orders) AS all_orders"),
            F.expr("sum(sales) / sum(orders) AS raw_mean"),
        )

    truck_effects = fit_effects("truck", pair_totals.withColumn("effect", F.lit(0.0)))
    for _ in range(n_iter - 1):
        location_effects = fit_effects(
            "location", pair_totals.join(truck_effects, "truck")
        )
        truck_effects = fit_effects(
            "truck", pair_totals.join(location_effects, "location")
        )
    truck_effects = materialize(truck_effects)
    location_effects = fit_effects("location", pair_totals.join(truck_effects, "truck"))
    return union_by_name(
        effects.select(
            F.lit(factor).alias("kind"),
            F.col(factor).alias("entity_id"),
            F.col("all_orders").alias("orders"),
            "raw_mean",
            (global_mean + F.col("effect")).alias("adjusted_mean"),
        )
        for factor, effects in {
            "truck": truck_effects,
            "location": location_effects,
        }.items()
    )


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by customer transitions between consecutive orders."""
    return rank_locations(
        *read_tables(spark, data_dir, "order_header", "truck_location")
    )


def truck_location_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each truck and each location on order value."""
    return fit_truck_location_effects(read_table(spark, data_dir, "order_header"))
