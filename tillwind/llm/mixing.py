"""Mix corpus sources to target weights, producing shards of fixed-length word blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample how many slots each source gets in each shard.
3. Number each source's slots across shards and map them through a permutation of its block numbers,
   using a new permutation for each epoch.
4. Join slots to blocks on source and block number.

Planning uses only word counts; text is not shuffled until the plan is applied. All randomness comes
from seeded hashes, so reruns are deterministic. Uses only built-in Spark SQL functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.llm.frames import (
    SPACE,
    WORD,
    join_lookup,
    store,
    exclusive_cumsum,
    text_or_empty,
    with_exclusive_cumsum,
)
from tillwind.operators.frames import spread
from tillwind.sources.paths import unique_name

_SHUFFLE_ROUNDS = 48
_DRAW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MixPlan:
    """Assignment of word spans to slots. `document` is a struct of `id`, `version` and `source`."""

    sizes: DataFrame
    """`document`, `source` and `size` in words."""
    targets: DataFrame
    """`source`, `source_size` and `target` in words."""
    spans: DataFrame
    """Maps `length` words from `start` of a `document` to `offset` in a `slot` of a `shard`.
    `epoch` is the document's repetition index. All indices are zero-based."""


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, allocated to each `source` by weight.

    `weight` is an expression over `source`, `source_size` and `source_rank` (zero-based, in code
    point order, nulls last). Null and negative weights count as zero. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to other sources by weight.
    Each source contributes its target rounded to a whole word, with its last block truncated to fit.

    Null is a regular source, and null text has no words. Rows with the same id, text and source are
    deduplicated; rows that share only an id, including null, are separate documents.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError("sizes must be positive, and share must not be negative")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    sizes = store(
        docs.select(_document_key().alias("document"), "source", word_count).distinct()
    )
    targets = store(_compute_source_targets(sizes, weight, share, max_epochs))
    blocks = _build_blocks(sizes, block_words, seed)
    slots = _assign_slots(targets, block_words, shard_blocks, seed)
    spans = (
        slots.join(blocks, "block")
        .filter("offset < words")
        .withColumn("length", F.expr("least(length, words - offset)"))
        .select("shard", "slot", "offset", "document", "epoch", "start", "length")
    )
    return MixPlan(sizes, targets, spans)


def weights_by_name(weights: Mapping[str, float]) -> Column:
    """Build a `weight` expression for `plan_mix` that excludes unlisted and null sources."""
    entries = (
        F.lit(x) for source, weight in weights.items() for x in (source, float(weight))
    )
    return F.try_element_at(
        F.create_map(*entries).cast("map<string, double>"), F.col("source")
    )


def get_word_allocations(plan: MixPlan) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per document."""
    source_totals = plan.targets.selectExpr(
        "struct(source)", "struct(source_size, target)"
    )
    allocated_words = plan.spans.groupBy("document").agg(F.sum("length"))
    with_totals = join_lookup(plan.sizes, F.struct("source"), source_totals, "totals")
    return join_lookup(
        with_totals, F.col("document"), allocated_words, "taken"
    ).selectExpr(
        "document.id AS doc_id",
        "size",
        "totals.*",
        "ifnull(taken, 0L) AS taken",
        "source",
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row of `docs` per sampled document and epoch, with only the sampled words.

    Fully sampled documents keep their text unchanged, and unsampled documents are dropped.
    """
    doc_uses = (
        plan.spans.groupBy("document", "epoch")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"))
        .join(plan.sizes, "document")
        .withColumn(
            "whole", F.expr("size = aggregate(spans, 0L, (n, span) -> n + span.length)")
        )
    )
    use_col = f"use_{unique_name()}"
    joined = _join_document_uses(
        docs, doc_uses.select("document", F.struct("whole", "spans").alias(use_col))
    )
    partial_text = F.array_join(_extract_span_texts(F.col(use_col).spans), "")
    return joined.withColumn(
        "text", F.when(F.col(use_col).whole, F.col("text")).otherwise(partial_text)
    ).drop(use_col)


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per block with `shard`, `slot` and `texts`, its document spans in order."""
    span = F.struct("shard", "slot", "offset", "start", "length")
    doc_uses = plan.spans.groupBy("document").agg(F.collect_list(span).alias("spans"))
    return (
        _join_document_uses(docs.select("doc_id", "text", "source"), doc_uses)
        .select(
            F.inline(F.arrays_zip("spans", _extract_span_texts(F.col("spans")))).alias(
                "span", "text"
            )
        )
        .groupBy("span.shard", "span.slot")
        .agg(
            F.sort_array(F.collect_list(F.struct("span.offset", "text")))["text"].alias(
                "texts"
            )
        )
    )


def permute_index(index: Column, size: Column, *key: Column | str) -> Column:
    """Map `index` through a pseudorandom permutation of `0 .. size - 1` determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no table or sort.
    """

    def swap_or_not(position: Column, round_index: Column) -> Column:
        round_key = F.xxhash64(round_index, *key)
        partner = F.pmod(F.pmod(round_key, size) - position, size)
        should_swap = F.xxhash64(round_key, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _document_key() -> Column:
    key = F.struct("doc_id", F.xxhash64(text_or_empty()), "source")
    return key.cast("struct<id long, version long, source string>")


def _compute_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling, up to its cap.

    Each source yields a candidate level (words per unit of weight) by assuming that exactly the
    sources before it are capped. A wrong assumption underestimates the level, so the true level is
    the maximum. The unpartitioned windows only process one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", rank)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.expr(f"IF(weight > 0, {max_epochs} * source_size, 0)"))
    )
    global_window = Window.partitionBy()
    cap_level = F.try_divide("cap", "weight")
    cap_window = Window.orderBy(cap_level, "source_rank")
    remaining_words = share * F.sum("source_size").over(
        global_window
    ) - exclusive_cumsum(F.col("cap"), cap_window)
    # Sum in reverse order because Spark recomputes an unbounded-following frame for every row.
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(cap_level.desc(), F.desc("source_rank"))
    )
    target = F.least("cap", F.col("weight") * F.max("level").over(global_window))
    return sources.withColumn(
        "level", F.try_divide(remaining_words, uncapped_weight)
    ).select("source", "source_size", target.alias("target"))


def _build_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans in each `block`, a struct of source and block number."""
    sort_hash = F.xxhash64(F.lit(seed), "document")
    chunk = F.shiftright(sort_hash, 54)
    order_by = [sort_hash, F.col("document")]
    doc_offsets = with_exclusive_cumsum(
        sizes.filter("size > 0"), "first", F.col("size"), "source", chunk, order_by
    )
    block_numbers = (
        f"sequence(first div {block_words}, (first + size - 1) div {block_words})"
    )
    return (
        doc_offsets.withColumn("number", F.explode(F.expr(block_numbers)))
        .withColumn("begin", F.expr(f"greatest(first, number * {block_words})"))
        .selectExpr(
            "struct(source, number) AS block",
            f"begin % {block_words} AS offset",
            "document",
            "begin - first AS start",
            f"least(first + size, (number + 1) * {block_words}) - begin AS length",
        )
    )


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the `count` of slots each source gets in each `shard`.

    Shards sample without replacement from a pool with one entry per block of each source's quota.
    This is a multinomial draw per shard, conditioned on the totals matching the targets.
    """
    ranges = quotas.select(
        "quota",
        "draws",
        exclusive_cumsum(F.col("draws"), Window.orderBy("quota.source")).alias("first"),
        F.sum("draws").over(Window.partitionBy()).alias("total"),
    ).withColumn("last", F.expr("first + draws - 1"))
    batch_starts = F.expr(f"explode(sequence(first, last, {_DRAW_BATCH_SIZE}))")
    draw_indices = F.expr(
        f"explode(sequence(low, least(last, low + {_DRAW_BATCH_SIZE - 1})))"
    )
    return (
        spread(ranges.withColumn("low", batch_starts), "low")
        .withColumn("ticket", draw_indices)
        .withColumn(
            "place", permute_index(F.col("ticket"), F.col("total"), F.lit(seed))
        )
        .groupBy("quota", F.expr(f"place div {shard_blocks}").alias("shard"))
        .count()
    )


def _assign_slots(
    targets: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each (`shard`, `slot`) a `block`, its `epoch` and the `words` left in the quota.

    A source's only partial block comes last in every epoch, so the draw index determines how many
    words have been consumed.
    """

    def block_count_sql(words: str) -> str:
        return f"(({words} + {block_words - 1}) div {block_words})"

    epoch_blocks = block_count_sql("quota.size")
    draws = f"quota.words div quota.size * {epoch_blocks} + {block_count_sql('quota.words % quota.size')}"
    quota = (
        "struct(source, source_size AS size, bigint(round(target)) AS words) AS quota"
    )
    quotas = (
        targets.selectExpr(quota)
        .filter("quota.words > 0")
        .withColumn("draws", F.expr(draws))
    )

    count = F.col("count")
    shard_window = Window.partitionBy("shard")
    seed_col = F.lit(seed)
    slots = (
        store(_sample_shard_counts(quotas, shard_blocks, seed))
        .withColumn(
            "first_draw",
            exclusive_cumsum(count, Window.partitionBy("quota").orderBy("shard")),
        )
        .transform(spread, "shard")
        .withColumn(
            "first_slot", exclusive_cumsum(count, shard_window.orderBy("quota"))
        )
        .withColumn("slots", F.sum(count).over(shard_window))
        .withColumn("nth", F.expr("explode(sequence(0L, count - 1))"))
        .withColumn("epoch", F.expr(f"(first_draw + nth) div {epoch_blocks}"))
        .withColumn("turn", F.expr(f"(first_draw + nth) % {epoch_blocks}"))
    )
    index_in_epoch = F.col("turn")
    full_blocks = F.expr(f"quota.size div {block_words}")
    permuted_index = permute_index(
        index_in_epoch, full_blocks, seed_col, "quota.source", "epoch"
    )
    block_number = (
        F.when(index_in_epoch < full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("number")
    )
    return slots.select(
        "shard",
        permute_index(
            F.expr("first_slot + nth"), F.col("slots"), seed_col, "shard"
        ).alias("slot"),
        F.struct("quota.source", block_number).alias("block"),
        "epoch",
        F.expr(f"quota.words - epoch * quota.size - turn * {block_words}").alias(
            "words"
        ),
    )


def _join_document_uses(docs: DataFrame, doc_uses: DataFrame) -> DataFrame:
    """Deduplicate `docs` and join them to `doc_uses` on its `document` key."""
    key_col = f"document_{unique_name()}"
    unique_docs = docs.withColumn(key_col, _document_key()).dropDuplicates([key_col])
    return unique_docs.join(
        doc_uses.withColumnRenamed("document", key_col), key_col
    ).drop(key_col)


def _extract_span_texts(spans: Column) -> Column:
    """Return the text of each span, preserving each word's trailing whitespace."""

    def extract_span(words: Column, span: Column) -> Column:
        span_words = F.slice(
            words, (span.start + 1).cast("int"), span.length.cast("int")
        )
        return F.array_join(span_words, "")

    # Wrap the words in a one-element array so the text is split once, not once per span.
    wrapped_words = F.array(F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0))
    return F.transform(
        wrapped_words,
        lambda words: F.transform(spans, lambda s: extract_span(words, s)),
    )[0]
