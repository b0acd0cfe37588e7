"""Remove boilerplate lines that appear in many documents, such as menus and licence notices.

Common lines are detected from hashes alone. The result is a small bitmap per document, which can be
stored and applied to the texts separately. Uses only built-in Spark SQL functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.llm.arrays import WHITE_SPACE
from tillwind.llm.frames import join_lookup, row_key, store, text_or_empty
from tillwind.operators.skew import skew_join
from tillwind.sources.paths import unique_name

_HASH_COLUMNS = ["hash", "check"]


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove common lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing
    A-Z, then compared by 128-bit hash. A normalized line is common if it has at least `min_chars`
    code points and appears in at least `min_documents` documents. Every occurrence is removed,
    except the first by document id and position if `keep_first` is set.

    Null or empty text counts as one empty line and is returned empty, as is text with all its lines
    removed. Rows with the same id, including null, count as one document but are filtered
    individually.
    """
    return apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, min_chars, keep_first)
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return the `key` and `bitmap` of each document that `drop_common_lines` removes lines from.

    Line `n` is kept if bit `n % 64` of `bitmap[n div 64]` is set. All-ones words are omitted.
    """
    lines = store(
        docs.select(row_key().alias("key"), _lines().alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("position", "line"))
        .select("key", "position", F.btrim("line", F.lit(WHITE_SPACE)).alias("line"))
        .filter(F.length(F.left("line", F.lit(min_chars))) >= min_chars)
        .withColumn("line", F.translate("line", ascii_uppercase, ascii_lowercase))
        .selectExpr(
            "xxhash64(line) AS hash", "xxhash64(1, line) AS check", "key.*", "position"
        )
    )
    # Range partition by hash and document id to avoid skew, even if a line is in every document.
    doc_window = Window.partitionBy(*_HASH_COLUMNS, "id").orderBy("position", "version")
    first_in_document = (
        lines.repartitionByRange(*_HASH_COLUMNS, "id")
        .withColumn("previous", F.lag("position").over(doc_window))
        .filter("previous IS NULL")
    )
    occurrence = F.struct("id", "position", "version")
    common_lines = store(
        first_in_document.groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("documents"), F.min(occurrence).alias("first"))
        .filter(F.col("documents") >= min_documents)
    )
    dropped_lines = skew_join(lines, common_lines, _HASH_COLUMNS)
    if keep_first:
        dropped_lines = dropped_lines.filter(occurrence != F.col("first"))
    return store(
        dropped_lines.selectExpr(
            "struct(id, version) AS key", "int(position div 64) AS word", "position"
        )
        .groupBy("key", "word")
        .agg(F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy("key")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS bitmap"
            )
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of `text` by its bitmap. Text with a missing or stale bitmap is kept."""
    bitmap_col = f"bitmap_{unique_name()}"
    words = f"transform(sequence(0, array_max(map_keys({bitmap_col}))), n -> try_element_at({bitmap_col}, n))"
    flags = f"flatten(transform({words}, word -> transform(sequence(0, 63), n -> getbit(word, n))))"
    kept_lines = F.zip_with(
        _lines(), F.expr(flags), lambda line, flag: F.when(~flag.eqNullSafe(0), line)
    )
    n_dropped = f"aggregate(map_values({bitmap_col}), 0L, (total, bits) -> total + bit_count(~bits))"
    # Never broadcast the bitmaps: they grow with the corpus and are far larger in memory than on disk.
    return (
        join_lookup(docs, row_key(), bitmaps.hint("merge"), bitmap_col)
        .withColumns(
            {
                "n_lines": F.size(_lines()).cast("long"),
                "n_dropped": F.expr(f"ifnull({n_dropped}, 0L)"),
                "text": F.when(F.isnull(bitmap_col), text_or_empty()).otherwise(
                    F.array_join(kept_lines, "\n")
                ),
            }
        )
        .drop(bitmap_col)
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")
