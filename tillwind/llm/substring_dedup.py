"""Deduplicate long word sequences across documents using level-wise probe doubling.

Every full-length window starts as a candidate and is represented by a probe, initially its
minimizer (the short n-gram with the smallest hash). Identical windows have identical probes, and
adjacent windows usually share one, so few probes are shuffled. A window is pruned if its probe
occurs in no other document. The remaining probes double in length at each level until every
candidate is either pruned or confirmed by a probe that spans the whole window.

After the first level, only passages that still contain candidates are processed, and exact
duplicates among them are confirmed immediately. Repeats longer than a window need no extra level
because they consist of confirmed windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.arrays import (
    Words,
    count_per_text,
    range_mask,
    flatten_bytes,
    to_list_array,
    records,
    split_words,
    window_start_mask,
    window_hashes,
)
from tillwind.llm.frames import (
    join_lookup,
    apply_text_udf,
    row_key,
    store,
    text_or_empty,
    expand_struct,
)
from tillwind.operators.frames import spread, union_by_name
from tillwind.operators.skew import skew_join
from tillwind.sources.paths import unique_name

_PROBES_SCHEMA = "array<struct<start int, hash long, check int>>"
_PASSAGES_SCHEMA = "array<struct<start int, n_words int, text string>>"
_BATCH_BYTES = 2 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, probe_size: int = 13
) -> DataFrame:
    """Remove from `text` every `window`-word sequence also found in a document with a smaller id.

    Adds `n_words` (the count before removal) and `n_removed`. Words are split on ASCII whitespace
    and removed along with their trailing whitespace. Windows are matched on the original input
    using 96-bit hashes. `probe_size` is the initial probe length and only affects performance.

    Null texts become empty strings. Repeats within a text or among rows with the same id are
    preserved. Rows with a null id are excluded from matching on both sides.
    """
    spans = (
        _find_repeated_passages(docs, window, probe_size)
        .groupBy("key")
        .agg(F.collect_set(F.struct("first_word", "n_words")))
    )
    spans_col = f"spans_{unique_name()}"
    schema = "n_words long, n_removed long, text string"
    cleaned = apply_text_udf(_remove_spans, schema, spans_col, step_bytes=_BATCH_BYTES)
    return expand_struct(join_lookup(docs, row_key(), spans, spans_col), cleaned).drop(
        spans_col
    )


def find_repeated_passages(
    docs: DataFrame, window: int = 50, probe_size: int = 13
) -> DataFrame:
    """Return the passages that `remove_repeated_passages` would remove.

    The columns are `doc_id`, `first_word` (zero-based), `n_words` and `text`.
    """
    passages = _find_repeated_passages(docs, window, probe_size)
    return passages.selectExpr("key.id AS doc_id", "first_word", "n_words", "text")


def _find_repeated_passages(
    docs: DataFrame, window: int, first_level: int
) -> DataFrame:
    if min(window, first_level) < 1:
        raise ValueError("window and first_level must be positive")
    passages = docs.filter("doc_id IS NOT NULL").select(
        row_key().alias("key"),
        F.lit(0).alias("first_word"),
        text_or_empty().alias("text"),
    )
    lengths = (min(first_level, window),)
    duplicates = []
    while True:
        level = _SearchLevel(window, lengths)
        passages = store(_surviving_passages(passages, level))
        if level.is_last or passages.isEmpty():
            return union_by_name([*duplicates, passages])
        if not duplicates:
            flagged = _flag_duplicates(passages)
            duplicates = [flagged.filter("is_copy")]
            passages = flagged.filter("NOT is_copy")
        passages = spread(passages)
        lengths += (min(2 * lengths[-1], window),)


def _flag_duplicates(passages: DataFrame) -> DataFrame:
    """Add `is_copy`, which is true if a document with a smaller id has an identical passage."""
    min_ids = passages.groupBy(F.md5("text")).agg(F.min("key.id"))
    joined = join_lookup(
        passages.withColumn("md5", F.md5("text")), F.col("md5"), min_ids, "earliest"
    )
    return store(joined.selectExpr(*passages.columns, "key.id > earliest AS is_copy"))


@dataclass(frozen=True)
class _SearchLevel:
    """One search level. `lengths` holds the probe lengths so far, ending with the current one."""

    window: int
    lengths: tuple[int, ...]

    @property
    def is_last(self) -> bool:
        return self.lengths[-1] == self.window

    def probes(self, texts: pa.Array) -> pa.Array:
        """Return each text's probes.

        Hash collisions are harmless before the last level, so 64 bits suffice until then.
        """
        words = split_words(texts)
        hashes = words.hashes()
        starts = np.flatnonzero(
            np.bincount(self._probe_of_each_window(words, hashes)[1])
        )
        checksums = np.zeros(len(starts), np.int32)
        if self.is_last:
            checksums = window_hashes(words.hashes(seed=1), self.window)[starts].astype(
                np.int32
            )
        probe_records = records(
            start=_to_text_offsets(starts, words),
            hash=window_hashes(hashes, self.lengths[-1])[starts].view(np.int64),
            check=checksums,
        )
        return to_list_array(probe_records, np.searchsorted(starts, words.bounds))

    def narrow(self, texts: pa.Array, repeated_probes: pa.Array) -> pa.Array:
        """Return the passages of each text covered by windows with a repeated probe."""
        words = split_words(texts)
        windows, probes = self._probe_of_each_window(words, words.hashes())
        is_repeated = np.zeros(len(words.starts), bool)
        is_repeated[
            _to_batch_offsets(repeated_probes, repeated_probes.flatten(), words)
        ] = True
        candidates = windows[is_repeated[probes]]

        text_indices = np.searchsorted(words.bounds, candidates, "right")
        is_boundary = np.ones(len(candidates) + 1, bool)
        is_boundary[1:-1] = (np.diff(candidates) > self.window) | (
            np.diff(text_indices) > 0
        )
        starts = candidates[is_boundary[:-1]]
        ends = candidates[is_boundary[1:]] + self.window
        data = flatten_bytes(texts)[0]
        substrings = [
            data[a:b].tobytes()
            for a, b in zip(words.starts[starts], words.ends[ends - 1])
        ]
        passage_records = records(
            start=_to_text_offsets(starts, words),
            n_words=(ends - starts).astype(np.int32),
            text=pa.array(substrings, pa.string()),
        )
        return to_list_array(passage_records, np.searchsorted(starts, words.bounds))

    def _probe_of_each_window(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of each window and its probe. Probes extend right, or left if
        they would overrun the window, so their relative position depends only on its words.
        """
        windows = np.flatnonzero(window_start_mask(words.bounds, self.window))
        initial_length = self.lengths[0]
        probes = _sliding_argmin(
            window_hashes(hashes, initial_length), self.window - initial_length + 1
        )[windows]
        for prev_length, length in zip(self.lengths, self.lengths[1:]):
            left_starts = np.maximum(windows, probes + prev_length - length)
            probes = np.where(
                probes + length <= windows + self.window, probes, left_starts
            )
        return windows, probes


def _surviving_passages(passages: DataFrame, level: _SearchLevel) -> DataFrame:
    passage_key = F.struct("key.id", "key.version", "first_word")
    probes_col = apply_text_udf(level.probes, _PROBES_SCHEMA, step_bytes=_BATCH_BYTES)
    probes = store(
        passages.select(passage_key.alias("place"), probes_col.alias("found")).select(
            "place", F.inline("found")
        )
    )
    shared_hashes = store(
        probes.groupBy("hash", "check")
        .agg(F.min("place.id").alias("earliest"), F.max("place.id").alias("latest"))
        .filter("earliest < latest")
        .drop("latest")
    )
    repeated = skew_join(probes, shared_hashes, ["hash", "check"])
    if level.is_last:
        repeated = repeated.filter("place.id > earliest")
    starts = store(
        repeated.groupBy("place").agg(F.collect_set("start").alias("starts"))
    )
    candidates_col = apply_text_udf(
        level.narrow, _PASSAGES_SCHEMA, "starts", step_bytes=_BATCH_BYTES
    )
    return (
        join_lookup(passages, passage_key, starts, "starts", "inner")
        .select("key", "first_word", candidates_col.alias("parts"))
        .select("key", "first_word", F.inline("parts"))
        .selectExpr("key", "first_word + start AS first_word", "n_words", "text")
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of the `width` values starting at each index; ties take the leftmost."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & index_mask).astype(np.int64)


def _to_text_offsets(batch_offsets: np.ndarray, words: Words) -> np.ndarray:
    text_starts = words.bounds[
        np.searchsorted(words.bounds, batch_offsets, "right") - 1
    ]
    return (batch_offsets - text_starts).astype(np.int32)


def _to_batch_offsets(
    per_text: pa.ListArray, text_offsets: pa.Array, words: Words
) -> np.ndarray:
    counts = per_text.value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], counts) + text_offsets.to_numpy()


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = split_words(texts)
    first_words, sizes = spans.flatten().flatten()
    starts = _to_batch_offsets(spans, first_words, words)
    ends = starts + sizes.to_numpy()

    data, byte_offsets = flatten_bytes(texts)
    text_ends = byte_offsets[np.searchsorted(words.bounds, starts, "right")]
    next_word_starts = np.append(words.starts, len(data))[ends]
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(
        words.starts[starts], np.minimum(next_word_starts, text_ends)
    ):
        keep_mask[start:end] = False
    cleaned = [
        data[a:b][keep_mask[a:b]].tobytes()
        for a, b in zip(byte_offsets, byte_offsets[1:])
    ]
    return records(
        n_words=np.diff(words.bounds),
        n_removed=count_per_text(
            range_mask(starts, ends, len(words.starts)), words.bounds
        ),
        text=pa.array(cleaned, pa.string()),
    )
