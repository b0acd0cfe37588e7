"""Join-based merge, upsert and delete that rewrite only the affected partitions or files.

For merges and upserts, the table's partition value must be a function of its key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.operators.frames import cached
from tillwind.sources.tables import SOURCE_FILE_EXPR, Batch, Table, by_id_block


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in the source would make a merge nondeterministic."""


def additive_merge_rules(*columns: str) -> dict[str, str]:
    """Build merge rules that add the source value to the target, ignoring nulls like `sum`."""
    return {
        c: f"coalesce(target.{c} + source.{c}, target.{c}, source.{c})" for c in columns
    }


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, str],
) -> DataFrame:
    """Merge `source` into `target`, keeping unmatched rows from both. Null keys never match.

    Matched rows take the source values, unless `on_match` maps the column to a SQL expression
    over the `target` and `source` aliases.
    """
    joined = (
        target.selectExpr("*", "true AS in_target")
        .alias("target")
        .join(
            source.selectExpr("*", "true AS in_source").alias("source"),
            F.expr(" AND ".join(f"target.{key} = source.{key}" for key in keys)),
            "full",
        )
    )
    return joined.selectExpr(
        *(
            f"""CASE WHEN in_source IS NULL THEN target.{c} WHEN in_target IS NULL THEN source.{c}
                ELSE {on_match.get(c, f"source.{c}")} END AS {c}"""
            for c in target.columns
        )
    )


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, str] | None = None,
    batch: Batch | None = None,
) -> None:
    """Apply `merge` to a stored table, unless `batch` has already been applied."""
    if table.has_applied(batch):
        return
    with cached(table.spec.conform(source)) as updates:
        if partitions := _find_affected_partitions(table, updates, keys):
            merged = merge(table.read(partitions), updates, keys, on_match or {})
            table.overwrite_partitions(merged, partitions, batch)


def _find_affected_partitions(
    table: Table, source: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Find the partitions affected by `source`, checking for duplicate keys in the same pass."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    partitions = (
        source.groupBy(*keys)
        .count()
        .groupBy(F.expr(table.spec.partition).alias("name"))
        .agg(F.expr(f"bool_or(count > 1 AND {keys_not_null})").alias("has_repeats"))
        .collect()
    )
    if any(partition.has_repeats for partition in partitions):
        raise DuplicateKeyError(
            f"the rows for {table.spec.name} repeat a key ({', '.join(keys)})"
        )
    return [partition.name for partition in partitions]


def id_ranges(df: DataFrame, key: str) -> tuple[list[str], str]:
    """Return the id blocks containing the keys of `df`, and a predicate for each block's key range.

    The predicate is pushed down to the Parquet scan. An outlier id widens only its block's range.
    """
    blocks = df.filter(f"{key} IS NOT NULL").groupBy(F.expr(by_id_block(key)))
    ranges = blocks.agg(F.min(key), F.max(key)).collect()
    predicate = " OR ".join(
        f"({key} >= {low} AND {key} <= {high})" for _, low, high in ranges
    )
    return [str(block) for block, _, _ in ranges], predicate or "false"


def upsert_into(
    table: Table,
    source: DataFrame,
    key: str,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
    batch: Batch | None = None,
) -> None:
    """Upsert `source` into the table by `key`, unless `batch` has already been applied.

    All matching rows are replaced by `source`, or by the result of applying `resolve` to them. The
    table must be partitioned by the key's id block. Only files containing a matching key are
    rewritten. `source` is read several times, so it should be materialized.
    """
    if table.has_applied(batch):
        return
    blocks, in_range = id_ranges(source, key)
    keys = source.select(key)
    candidates = (
        table.read(blocks)
        .filter(in_range)
        .selectExpr(key, f"{SOURCE_FILE_EXPR} AS file")
    )
    files = _distinct_files(candidates.join(keys, key, "left_semi"))
    existing = table.read_files(files)
    updates = resolve(existing.join(keys, key, "left_semi")) if resolve else source
    merged = table.spec.conform(updates).unionByName(
        existing.join(keys, key, "left_anti")
    )
    table.commit(table.draft(merged), files, batch)


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows where `condition` is true. Rows where it evaluates to null are kept."""
    table.recover()
    if files := _distinct_files(
        table.read().filter(condition).selectExpr(f"{SOURCE_FILE_EXPR} AS file")
    ):
        table.commit(
            table.draft(table.read_files(files).filter(~condition.eqNullSafe(True))),
            files,
        )


def _distinct_files(df: DataFrame) -> list[str]:
    return [row.file for row in df.select("file").distinct().collect()]
