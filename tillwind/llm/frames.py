"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwind.llm.arrays import flatten_bytes
from tillwind.operators.frames import materialize
from tillwind.session import default_settings
from tillwind.sources.paths import unique_name

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_MATERIALIZE_CONF = {
    # Each task holds several off-heap copies of a batch while sending it to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark clean up its shuffle files."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Identical rows share a key.

    The text hash is 64-bit because a 32-bit hash would collide among 100,000 rows with null ids.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<id long, version long>"
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str,
    step_bytes: int = 1 << 20,
) -> Column:
    """Apply `func` as an Arrow UDF to the `text` column and any `extra_cols`.

    To bound memory use, each call receives about `step_bytes` of text. Texts are never split.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = flatten_bytes(batch.field(0))[1]
            start = 0
            while start < len(batch):
                end = np.searchsorted(offsets, offsets[start] + step_bytes)
                yield func(*batch[start:end].flatten())
                start = end

    # The UDF is deterministic, but marking it otherwise stops Spark from rerunning it in a filter.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return udf(F.struct(F.make_valid_utf8(text_or_empty()), *extra_cols))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = f"record_{unique_name()}"
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join a (key, value) lookup table on `key` and add the matched value as `output_col`."""
    key_col = f"key_{unique_name()}"
    value_col = f"value_{unique_name()}"
    lookup_key = F.col(key_col)
    # Adding the hash keeps the join's shuffle separate from any groupBy on the key, so AQE can
    # split skewed keys.
    condition = (F.xxhash64(key) == F.xxhash64(lookup_key)) & (key == lookup_key)
    joined = df.join(lookup.toDF(key_col, value_col), condition, how)
    return joined.withColumn(output_col, F.col(value_col)).drop(key_col, value_col)


def exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(running_window) - value


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value: Column,
    key: str,
    chunk: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add the sum of `value` over preceding rows with the same key. Null is a regular key.

    Rows are ordered by `chunk`, then `order_by`. Chunks are summed independently and only their
    totals are combined in one task, so heavily skewed keys are safe. `df` is read twice, so pass a
    materialized DataFrame.
    """
    chunk_key = F.struct(F.col(key).alias("key"), chunk.alias("chunk"))
    chunk_totals = df.groupBy(chunk_key.alias("place")).agg(F.sum(value).alias("total"))
    key_window = Window.partitionBy("place.key").orderBy("place.chunk")
    chunk_offsets = chunk_totals.select(
        "place", exclusive_cumsum(F.col("total"), key_window)
    )
    local_cumsum = exclusive_cumsum(
        value, Window.partitionBy(key, chunk).orderBy(*order_by)
    )
    joined = join_lookup(
        df.withColumn(output_col, local_cumsum), chunk_key, chunk_offsets, "chunk_start"
    )
    return joined.withColumn(output_col, F.col(output_col) + F.col("chunk_start")).drop(
        "chunk_start"
    )
