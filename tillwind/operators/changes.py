"""Change data capture (CDC) utilities for row-level INSERT and DELETE changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.frames import union_by_name
from tillwind.operators.skew import skew_join

# Row count delta for each change action.
CHANGE_SIGN_EXPR = (
    "IF(change_action = 'INSERT', 1, IF(change_action = 'DELETE', -1, 0))"
)


def net_changes(changes: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Compute net changes by cancelling out inserts and deletes of identical rows.

    Each output row has a `change_action`, a row count in `copies`, and `is_update`, which is true
    if its key is both deleted and inserted.
    """
    net = (
        changes.groupBy(*columns)
        .agg(F.expr(f"sum({CHANGE_SIGN_EXPR}) AS net"))
        .filter("net <> 0")
    )
    updated_keys = (
        net.groupBy(key)
        .agg(F.expr("min(net) < 0 AND max(net) > 0 AS is_update"))
        .filter("is_update")
    )
    return skew_join(net, updated_keys, [key], "left").selectExpr(
        *columns,
        "IF(net > 0, 'INSERT', 'DELETE') AS change_action",
        "coalesce(is_update, false) AS is_update",
        "abs(net) AS copies",
    )


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the `net_changes` between two snapshots of a table."""
    changes = [
        before.withColumn("change_action", F.lit("DELETE")),
        after.withColumn("change_action", F.lit("INSERT")),
    ]
    return net_changes(union_by_name(changes), before.columns, key)
