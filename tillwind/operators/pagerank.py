"""Weighted PageRank implemented with DataFrame joins.

Iterates `mass = 1 + damping * incoming_mass`, then normalizes the masses to sum to 1. This is
equivalent to redistributing the score of dangling nodes uniformly across all nodes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.frames import materialize, union_by_name
from tillwind.operators.skew import skew_join

STEPS_PER_CYCLE = 8


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute a `score` per `node` from edges (`source`, `target`, `weight`) between those nodes.

    Iterations run in cycles, materialized after each, until the L1 error bound is at most
    `tolerance`. Each cycle starts from an extrapolation of the previous cycle's iterates, which
    greatly speeds up convergence. Both inputs should be materialized.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = skew_join(edges, out_weights, ["source"]).selectExpr(
        "source AS node", "target", f"{damping}D * weight / outgoing AS share"
    )
    # Self-loops with a null share preserve each node's previous masses through the join.
    links = materialize(
        union_by_name([transitions, nodes.selectExpr("node", "node AS target")])
    )

    masses = nodes.selectExpr("node", f"{1 / (1 - damping)}D AS m0")
    residual_bound = np.inf
    while True:
        for step in range(1, STEPS_PER_CYCLE + 1):
            masses = _run_iteration(links, masses, step)
        masses = materialize(masses)
        total_mass, residual, gram = _convergence_stats(masses)
        if 2 * residual * damping / (1 - damping) <= tolerance * total_mass:
            return masses.select(
                "node", (F.col(f"m{STEPS_PER_CYCLE}") / total_mass).alias("score")
            )
        # Skip extrapolation when it converges more slowly than power iteration is guaranteed to.
        weights = (
            _extrapolation_weights(gram)
            if residual <= residual_bound
            else np.eye(len(gram))[-1]
        )
        residual_bound = min(residual, residual_bound) * damping**STEPS_PER_CYCLE
        masses = masses.selectExpr("node", f"{_extrapolation_expr(weights)} AS m0")


def _run_iteration(links: DataFrame, masses: DataFrame, step: int) -> DataFrame:
    """Run one iteration, adding column `m<step>` alongside the previous iterates."""
    previous = (
        F.expr(f"max(m{n}) FILTER (WHERE share IS NULL) AS m{n}") for n in range(step)
    )
    new_mass = F.expr(f"1 + ifnull(sum(share * m{step - 1}), 0) AS m{step}")
    return (
        links.join(masses, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(*previous, new_mass)
    )


def _convergence_stats(masses: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the total mass, the last step's L1 residual and the Gram matrix of the step deltas."""
    deltas = [f"(m{n + 1} - m{n})" for n in range(STEPS_PER_CYCLE)]
    products = [f"{left} * {right}" for left in deltas for right in deltas]
    terms = [f"m{STEPS_PER_CYCLE}", f"abs({deltas[-1]})", *products]
    sums = masses.selectExpr(*(f"ifnull(sum({term}), 0)" for term in terms)).first()
    return sums[0], sums[1], np.reshape(sums[2:], (len(deltas), len(deltas)))


def _extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return reduced-rank extrapolation weights, which sum to 1 and minimize the combined delta."""
    scale = 1 / np.sqrt(np.diag(gram))
    regularized = gram * np.outer(scale, scale) + 1e-14 * np.eye(len(gram))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()


def _extrapolation_expr(weights: Sequence[float]) -> str:
    """Build the SQL expression for the weighted sum of iterates.

    It is written as a correction to the last iterate, since large weights amplify rounding error.
    """
    last = f"m{len(weights)}"
    return " + ".join(
        [last, *(f"{w}D * (m{n} - {last})" for n, w in enumerate(weights[:-1], 1))]
    )
