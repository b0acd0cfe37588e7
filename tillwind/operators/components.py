"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, long paths shrink geometrically, and no step collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.frames import materialize
from tillwind.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the minimum node in its component.

    Root nodes are omitted from the output.
    """
    oriented_edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        skew_join(edges, _min_neighbours(edges), ["high"])
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    unconverged = F.expr("count(*) > 1 AND bool_or(is_high)")
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
