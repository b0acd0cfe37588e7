"""Format logged conversations as training text, dropping those that are prefixes of longer ones.

A chat service that logs each request stores a snapshot of the conversation at every turn. Training
on every snapshot would repeat early turns many times, so only maximal conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.llm.frames import join_lookup, store, text_or_empty, with_exclusive_cumsum

# Tie-break order for turns with the same turn number; other roles sort last.
ROLE_ORDER = ("system", "user", "assistant")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for each turn's role and text, and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def text(self, turns: Column) -> Column:
        rendered = F.transform(
            turns, lambda turn: F.concat(self._head(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def trained_spans(self, turns: Column) -> Column:
        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.end + F.length(self._head(turn))
            end = (start + F.length(self._body(turn))).alias("end")
            appended = F.array_append(acc.spans, F.struct(start.alias("start"), end))
            spans = F.when(turn.role == self.trained_role, appended).otherwise(
                acc.spans
            )
            return F.struct(end, spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start int, end int>>").alias("spans")
        return F.aggregate(
            turns, F.struct(F.lit(0).alias("end"), empty_spans), accumulate_spans
        ).spans

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn.role, F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn.text, F.lit(self.after_text))


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1000
) -> DataFrame:
    """Render maximal conversations as `conv_id`, `part`, `n_turns`, `text` and `trained_spans`.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. A
    conversation is dropped if its roles and texts are a prefix of a longer conversation, or
    duplicate one with a smaller id. Each trained span holds the `start` and `end` code point
    offsets (zero-based, end exclusive) of a trained turn's text and closing delimiter.

    Conversations are split into parts of `part_turns` turns, regardless of turn numbering, so no
    row or task holds an unbounded conversation. Duplicate rows count once. Null turn numbers sort
    first, and ties are broken by `ROLE_ORDER`, then by hash. A null role becomes "unknown", null
    text becomes empty, and all turns with a null `conv_id` form one conversation.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    hashed_turns = _hash_turns(turns)
    terms = _rolling_hash_terms(hashed_turns, part_turns)
    # The lookup table only holds turns after the first part, and most logs have few or none.
    turn_key = F.struct("conv_id", "place")
    part_lookup = store(
        terms.filter("number > 0").select(turn_key.alias("turn"), "number")
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("place", "role", "text")))
    # Aggregate before the semi join so each task deduplicates its rows before the shuffle.
    return (
        join_lookup(hashed_turns, turn_key, part_lookup, "number")
        .groupBy(F.expr("struct(conv_id, ifnull(number, 0L) AS number) AS part"))
        .agg(sorted_turns.alias("turns"))
        .join(_maximal_parts(terms), "part", "semi")
        .select(
            "part.conv_id",
            F.col("part.number").alias("part"),
            F.size("turns").alias("n_turns"),
            template.text(F.col("turns")).alias("text"),
            template.trained_spans(F.col("turns")).alias("trained_spans"),
        )
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, `role`, `text` and `place`, a sort key ending in two hashes."""
    role_rank = F.array_position(F.lit(list(reversed(ROLE_ORDER))), F.col("role"))
    filled = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    sort_key = F.struct(
        "turn",
        (-role_rank).alias("role_rank"),
        F.xxhash64("role", "text").alias("hash"),
        F.xxhash64(F.lit(1), "role", "text").alias("check"),
    )
    return filled.select("conv_id", sort_key.alias("place"), "role", "text")


def _rolling_hash_terms(hashed_turns: DataFrame, part_turns: int) -> DataFrame:
    """Return each distinct turn's part `number` and `term` (96-bit hash of position, role, text)."""
    # Range partition on the full sort key to split a conversation even if all its turn numbers tie.
    partitioned = store(
        hashed_turns.select("conv_id", "place")
        .distinct()
        .repartitionByRange("conv_id", "place")
        .withColumn("range", F.spark_partition_id())
    )
    window_args = ("conv_id", F.col("range"), [F.col("place")])
    high_bits = "CAST(xxhash64(position, place.hash) AS decimal(20)) * 4294967296"
    return store(
        with_exclusive_cumsum(
            partitioned, "position", F.lit(1), *window_args
        ).selectExpr(
            "conv_id",
            "place",
            f"position div {part_turns} AS number",
            f"{high_bits} + hash(position, place.check) AS term",
        )
    )


def _maximal_parts(terms: DataFrame) -> DataFrame:
    """Return parts of conversations whose rolling hash (sum of terms) matches no proper prefix."""
    window_args = ("conv_id", F.col("number"), [F.col("place")])
    proper_prefixes = with_exclusive_cumsum(
        terms, "rolled", F.col("term"), *window_args
    ).select("rolled")
    first_by_id = "min_by(struct(conv_id, last_part), struct(conv_id IS NULL, conv_id))"
    return store(
        terms.groupBy("conv_id")
        .agg(F.sum("term").alias("rolled"), F.max("number").alias("last_part"))
        .groupBy("rolled")
        .agg(F.expr(first_by_id).alias("first"))
        .join(proper_prefixes.distinct(), "rolled", "anti")
        .selectExpr("first.conv_id", "explode(sequence(0L, first.last_part)) AS number")
        .selectExpr("struct(conv_id, number) AS part")
    )
