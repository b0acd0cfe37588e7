"""Skew-resistant per-key operations that stay parallel in the presence of hot keys.

A window partitioned by the key would send all of a hot key's rows to a single task. These
operations use partial aggregation or split the key across partitions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.operators.frames import materialize, union_by_name


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate or key list so that Spark can split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Grouping by the same keys
    before or after the join prevents this, so a hash of the keys is added as an extra join key to
    give the join its own partitioning. A small side is still broadcast.
    """
    key_hash = F.xxhash64(*keys)
    return (
        df.withColumn("key_hash", key_hash)
        .join(lookup_df.withColumn("key_hash", key_hash), [*keys, "key_hash"], how)
        .drop("key_hash")
    )


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return duplicate non-null keys, materialized so that Spark can broadcast a small result."""
    counts = df.select(keys).dropna().groupBy(keys).count()
    return materialize(counts.filter("count > 1").select(keys))


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns."""
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(key).agg(first_row.alias("row")).select("row.*")


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    last_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(key).agg(last_row.alias("row")).select("row.*")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column
) -> DataFrame:
    """Add `previous`: the `order_by` columns of the key's preceding row, or null for its first row.

    Equivalent to `lag`, but with each key's rows partitioned into chunks. `chunk` must be
    non-decreasing in the sort order, e.g. a timestamp truncated to the hour. Each chunk's last row
    is copied into the key's next chunk as a boundary row, so the per-key sort only handles one row
    per chunk.
    """
    sort_key = F.struct(*order_by)
    chunked = df.withColumn("chunk", chunk)
    boundary_rows = (
        chunked.groupBy(*keys, "chunk")
        .agg(F.max(sort_key).alias("last"))
        .withColumn(
            "chunk", F.lead("chunk").over(Window.partitionBy(*keys).orderBy("chunk"))
        )
        .filter("chunk IS NOT NULL")
        .selectExpr(*keys, "chunk", "last.*", "true AS stand_in")
    )
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(*order_by)
    return (
        union_by_name([chunked, boundary_rows])
        .withColumn("previous", F.lag(sort_key).over(chunk_window))
        .filter("stand_in IS NULL")
        .drop("chunk", "stand_in")
    )
