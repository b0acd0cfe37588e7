"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

1. Estimate toxic vs. clean log-odds for words and stems using Dirichlet priors. Terms with
   significantly high log-odds form the lexicon; every other word incurs a small penalty.
2. Find all maximal-scoring segments in a single linear scan (Ruzzo and Tompa, 1999).
3. In clean text of `n` words, about `K n exp(-lambda s)` segments reach a score of `s` (Karlin and
   Altschul, 1990). This distribution normalizes for text length and determines which passages are
   significant. Their summed evidence is calibrated to the probability that the text is toxic.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.arrays import (
    Words,
    sizes_to_offsets,
    byte_lookup_table,
    flatten_bytes,
    to_list_array,
    owners,
    records,
    split_words,
    window_hashes,
)
from tillwind.llm.frames import apply_text_udf, store, expand_struct
from tillwind.llm.training import (
    FOLDS,
    Calibration,
    labelled_sample,
    smoothed_positive_rate,
)

# Prefix lengths used to derive terms from a word. A term ending in a space is a whole word.
TERM_LENGTHS = (3, 4, 5, 6, 7, 64)
PRIOR_COUNT = 1.0
MIN_LOG_ODDS = 1.5
# Negative log-odds of a non-lexicon word, assuming 1 in 50 words of a toxic passage is a match.
WORD_PENALTY = 0.02

_SEPARATORS = byte_lookup_table(byte for byte in range(128) if not chr(byte).isalnum())
_RESULT_SCHEMA = "score double, passages array<struct<start int, end int, score double, p_value double>>"


class Segments(NamedTuple):
    """A batch's maximal segments, in order: text index, first and last word index, and score."""

    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and their log-odds. A word's score is the maximum over its matching terms."""

    terms: pa.Array
    log_odds: np.ndarray

    def segments(self, words: Words) -> Segments:
        vocab, word_ids = _normalize_words(words)
        term_scores = np.append(self.log_odds, 0.0)
        vocab_scores = np.zeros(len(vocab))
        for length in TERM_LENGTHS:
            matches = pc.index_in(pc.utf8_slice_codeunits(vocab, 0, length), self.terms)
            vocab_scores = np.maximum(
                vocab_scores, term_scores[matches.fill_null(-1).to_numpy()]
            )
        hits = np.flatnonzero((vocab_scores > 0)[word_ids])
        gains = vocab_scores[word_ids[hits]].tolist()
        offsets = np.searchsorted(hits, words.bounds)
        rows = []
        for text_id in np.flatnonzero(np.diff(offsets)):
            span = slice(offsets[text_id], offsets[text_id + 1])
            matches = maximal_segments(
                zip(hits[span].tolist(), gains[span]), WORD_PENALTY
            )
            rows += [(text_id, *segment) for segment in matches]
        *index_columns, scores = np.array(rows).reshape(-1, 4).T
        return Segments(*(column.astype(np.int64) for column in index_columns), scores)


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution for clean text: segments per word and the decay rate of their scores."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_scores: np.ndarray, clean_word_count: int) -> "ExtremeValueLaw":
        """Fit with one pseudo-segment of decay 1, the theoretical value for true log-odds."""
        count = len(clean_scores) + 1
        return cls(
            count / (clean_word_count + 1),
            count / ((clean_scores - MIN_LOG_ODDS).sum() + 1),
        )

    def evidence(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return each score's negative log E-value for a clean text of the same length."""
        return self.decay * (scores - MIN_LOG_ODDS) - np.log(self.rate * word_counts)

    def text_evidence(
        self, texts: np.ndarray, scores: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each text's maximum evidence sum over one or more segments, arcsinh-scaled."""
        evidence = self.evidence(scores, sizes[texts])
        best = np.full(len(sizes), -np.inf)
        np.maximum.at(best, texts, evidence)
        return np.arcsinh(
            np.bincount(texts, evidence.clip(0), len(sizes)) + best.clip(None, 0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueLaw
    calibration: Calibration
    base_score: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` on at most `max_rows` documents.

    The null distribution and calibration are fitted on out-of-fold scores. If either class is
    missing from the training data, the lexicon is empty and all texts get the same score.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    terms, counts, totals = _count_terms(sample)
    all_counts = counts.sum(axis=1)
    all_totals = totals.sum(axis=0)
    fold_lexicons = [
        _build_lexicon(terms, all_counts - counts[:, fold], all_totals - totals[fold])
        for fold in range(FOLDS)
    ]
    score_fn = partial(_score_out_of_fold, fold_lexicons)
    scored = expand_struct(
        sample, apply_text_udf(score_fn, "size long, scores array<double>", "fold")
    )
    results = scored.select("label", "size", "scores").toArrow()

    toxic = results["label"].to_numpy()
    sizes = results["size"].to_numpy()
    scores = pc.list_flatten(results["scores"]).to_numpy()
    text_ids = owners(
        sizes_to_offsets(pc.list_value_length(results["scores"]).to_numpy())
    )
    law = ExtremeValueLaw.fit(scores[toxic[text_ids] == 0], sizes[toxic == 0].sum())
    evidence = law.text_evidence(text_ids, scores, sizes)
    has_segment = np.isfinite(evidence)
    return ToxicityModel(
        _build_lexicon(terms, all_counts, all_totals),
        law,
        Calibration.fit(evidence[has_segment], toxic[has_segment]),
        smoothed_positive_rate(toxic[~has_segment]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and its significant `passages`.

    Each passage has `start` and `end` code point offsets (zero-based, end-exclusive), a log-odds
    `score`, and a `p_value`: the probability that a clean text of the same length contains a
    passage scoring at least as high.

    Texts with no lexicon match, including null and empty ones, get no passages and the base score
    learned for such texts. Scores depend only on the text, so null and duplicate ids have no
    effect. No shuffle is required.
    """
    score_fn = partial(_score_batch, model, significance)
    return expand_struct(
        docs, apply_text_udf(score_fn, _RESULT_SCHEMA, step_bytes=4 << 20)
    )


def maximal_segments(
    gains: Iterable[tuple[int, float]], cost: float
) -> list[tuple[int, int, float]]:
    """Return (first position, last position, score) of each maximal segment, in linear time.

    `gains` holds (position, positive score) pairs sorted by position; all others score `-cost`.
    """
    # Each entry holds a segment's first and last position, the cumulative score before and after
    # it, and the index of the nearest preceding segment that starts at a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    high = 0.0
    for last, gain in gains:
        low = high - cost * (last - stack[-1][1] - 1) if stack else 0.0
        first, high, prev_idx = last, low + gain, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _score_batch(
    model: ToxicityModel, significance: float, texts: pa.Array
) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    segments, sizes = model.lexicon.segments(words), np.diff(words.bounds)
    evidence = model.law.text_evidence(segments.texts, segments.scores, sizes)
    has_segment = np.isfinite(evidence)
    scores = np.full(len(texts), model.base_score)
    scores[has_segment] = model.calibration(evidence[has_segment]).clip(
        model.base_score
    )

    p_values = -np.expm1(
        -np.exp(-model.law.evidence(segments.scores, sizes[segments.texts]))
    )
    significant = p_values <= significance
    segments = Segments(*(column[significant] for column in segments))
    passages = records(
        start=_to_code_point_offsets(
            texts, segments.texts, words.starts[segments.firsts]
        ),
        end=_to_code_point_offsets(texts, segments.texts, words.ends[segments.lasts]),
        score=segments.scores,
        p_value=p_values[significant],
    )
    offsets = np.searchsorted(segments.texts, np.arange(len(texts) + 1))
    return records(score=scores, passages=to_list_array(passages, offsets))


def _to_code_point_offsets(
    texts: pa.Array, text_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the batch to code point offsets within the given texts."""
    data, text_offsets = flatten_bytes(texts)
    spans = np.stack([text_offsets[text_ids], offsets])
    spans -= np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), spans)
    return (spans[1] - spans[0]).astype(np.int32)


def _normalize_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary (lowercase alphanumeric, space-terminated) and each word's index."""
    encoded = words.values.dictionary_encode()
    lowered = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    cleaned = pc.replace_substring_regex(lowered, r"[^\pL\pM\pN]", "")
    return pc.binary_join_element_wise(cleaned, " ", ""), encoded.indices.to_numpy()


def _first_occurrences(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words with left and right context hashes at first occurrence."""
    words = split_words(texts, _SEPARATORS)
    vocab, word_ids = _normalize_words(words)
    text_ids = owners(words.bounds).astype(np.int64)
    _, first_idx = np.unique(text_ids << 32 | word_ids, return_index=True)
    trigrams = window_hashes(
        np.insert(words.hashes(), words.bounds.repeat(2), 0), 3
    ).view(np.int64)
    positions = first_idx + 2 * text_ids[first_idx]
    mentions = records(
        word=vocab.take(word_ids[first_idx]),
        before=trigrams[positions],
        after=trigrams[positions + 2],
    )
    return to_list_array(
        mentions, np.searchsorted(text_ids[first_idx], np.arange(len(texts) + 1))
    )


def _count_terms(sample: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return candidate toxic terms, their counts by fold and label, and totals over all words.

    Mentions are deduplicated on the two preceding or two following words, so near-duplicate texts
    add no extra weight. A stem is dropped if one word accounts for most of its toxic mentions.
    """
    groups = [(fold, label) for fold in range(FOLDS) for label in (0, 1)]
    count_exprs = [
        f"count_if(fold = {fold} AND label = {label})" for fold, label in groups
    ]
    mentions = apply_text_udf(
        _first_occurrences, "array<struct<word string, before long, after long>>"
    )
    word_counts = store(
        sample.select("fold", "label", mentions.alias("mentions"))
        .select("fold", "label", F.inline("mentions"))
        .groupBy("word", "before", "label")
        .agg(F.min("fold").alias("fold"), F.min("after").alias("after"))
        .groupBy("word", "after", "label")
        .agg(F.min("fold").alias("fold"))
        .groupBy("word")
        .agg(
            F.array(*map(F.expr, count_exprs)).alias("counts"),
            F.sum("label").alias("toxic"),
        )
    )
    summed = F.array(*(F.sum(F.col("counts")[i]) for i in range(len(groups)))).alias(
        "counts"
    )
    totals = np.array(
        [total or 0 for total in word_counts.agg(summed).first().counts]
    ).reshape(FOLDS, 2)
    toxic_share = totals[:, 1].sum() / max(totals.sum(), 1)

    prefixes = F.array_distinct(
        F.array(*(F.left("word", F.lit(n)) for n in TERM_LENGTHS))
    )
    candidates = (
        word_counts.withColumn("term", F.explode(prefixes))
        .groupBy("term")
        .agg(summed, F.sum("toxic").alias("toxic"), F.max("toxic").alias("of_one_word"))
        .filter("toxic > 1 AND (endswith(term, ' ') OR toxic >= 2 * of_one_word)")
        .filter(f"toxic > {toxic_share}D * aggregate(counts, 0L, (a, b) -> a + b)")
        .select("term", "counts")
        .toArrow()
        .sort_by("term")
    )
    counts = pc.list_flatten(candidates["counts"]).to_numpy().reshape(-1, FOLDS, 2)
    return candidates["term"].combine_chunks().cast(pa.string()), counts, totals


def _build_lexicon(terms: pa.Array, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Keep the terms whose log-odds are two standard deviations above `MIN_LOG_ODDS`.

    Each label's Dirichlet prior is proportional to its total, so an unseen term has zero log-odds.
    """
    class_priors = (totals + 1) / (totals + 1).sum()
    posterior = counts + PRIOR_COUNT * class_priors
    log_odds = np.diff(np.log(posterior / class_priors))[:, 0]
    significant = log_odds - 2 * np.sqrt((1 / posterior).sum(axis=1)) > MIN_LOG_ODDS
    return Lexicon(terms.filter(pa.array(significant)), log_odds[significant])


def _score_out_of_fold(
    lexicons: Sequence[Lexicon], texts: pa.Array, folds: pa.Array
) -> pa.Array:
    sizes = np.zeros(len(texts), np.int64)
    scores = [[] for _ in texts]
    for fold, lexicon in enumerate(lexicons):
        text_ids = np.flatnonzero(folds.to_numpy() == fold)
        words = split_words(texts.take(text_ids), _SEPARATORS)
        sizes[text_ids] = np.diff(words.bounds)
        segments = lexicon.segments(words)
        for text_id, score in zip(text_ids[segments.texts], segments.scores):
            scores[text_id].append(score)
    return records(size=sizes, scores=pa.array(scores, pa.list_(pa.float64())))
