"""Helpers to union, repartition, materialize and cache DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from tillwind.session import default_settings
from tillwind.sources.paths import create_scratch_folder

# Let AQE coalesce cached plans; otherwise even a tiny aggregate keeps every shuffle partition.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, since Spark would size partitions by the smaller input."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back.

    This truncates lineage and survives executor loss. Unlike `checkpoint()`, the result has
    accurate size statistics and supports column pruning, so Spark broadcasts it when it is small.
    """
    path = str(create_scratch_folder(rows.sparkSession))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
