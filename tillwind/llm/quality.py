"""Quality filtering using heuristic text metrics and a calibrated hashed n-gram classifier."""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.arrays import (
    Words,
    sizes_to_offsets,
    byte_lookup_table,
    count_per_text,
    range_mask,
    flatten_bytes,
    flatten_code_points,
    owners,
    records,
    split_words,
    window_start_mask,
    window_hashes,
)
from tillwind.llm.frames import apply_text_udf, expand_struct
from tillwind.llm.training import Calibration, labelled_sample, sigmoid

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"

WORD_GRAMS = (1, 2)
CHAR_GRAMS = (1, 3)
BUCKET_BITS = 17

_SYMBOL_BYTES = byte_lookup_table(SYMBOLS.encode())
_SHARD_BYTES = 5 << 20
_TEXT_BATCH_SIZE = 100
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, quality double"""


@dataclass(frozen=True)
class QualityModel:
    """One weight per n-gram bucket, followed by the intercept. An untrained model predicts 0.5."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros((1 << BUCKET_BITS) + 1)
    )
    calibration: Calibration = Calibration()

    def margins(
        self, texts: pa.Array, words: Words, word_hashes: np.ndarray
    ) -> np.ndarray:
        text_indices, buckets, values = _extract_features(texts, words, word_hashes)
        terms = values * self.weights[buckets]
        return np.bincount(text_indices, terms, len(texts)) + self.weights[-1]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, penalty: float = 1e-4
) -> QualityModel:
    """Train a classifier for `labels.quality` (1 = good) on at most `max_rows` documents.

    80% of the sample is used to fit the weights with an L2 `penalty`, and the rest for calibration.
    Shards are trained independently and their weights averaged (Zinkevich et al., 2010), so
    training takes a single pass. If either class is missing, the model predicts a constant.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    train_df = sample.filter("fold > 0")
    stats_exprs = ("min(label) < max(label)", "sum(octet_length(text))", "count(*)")
    has_both_labels, text_bytes, total_rows = train_df.selectExpr(*stats_exprs).first()
    if not has_both_labels:
        return _calibrate(QualityModel(), sample)

    def fit_shard(rows: pa.Table) -> pa.Table:
        weights = _fit_logistic_regression(
            rows.sort_by("label").sort_by("text"), penalty
        )
        (nonzero,) = weights.nonzero()
        return pa.table(
            {"bucket": nonzero, "weight": weights[nonzero] * len(rows) / total_rows}
        )

    avg_weights = (
        train_df.withColumn(
            "shard", F.pmod(F.xxhash64("text"), 1 + text_bytes // _SHARD_BYTES)
        )
        .groupBy("shard")
        .applyInArrow(fit_shard, "bucket long, weight double")
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    model = QualityModel()
    model.weights[avg_weights["bucket"].to_numpy()] = avg_weights["weight"].to_numpy()
    return _calibrate(model, sample.filter("fold = 0"))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    high_score: float = 0.9,
) -> DataFrame:
    """Add text metrics, a quality probability and a keep flag to each document.

    - `n_words` and `word_chars`: words (split on ASCII whitespace) and their total code points.
    - `n_symbols`: occurrences of characters in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a five-word window that occurs more than once in the text.
    - `base_failed`: the text has fewer than ten words, or more than 20% of them are repeated.
    - `quality`: the predicted probability that the text is good.
    - `grade`: "low" below `min_score`, "high" at or above `high_score`, otherwise "medium".
    - `kept`: the text passes the base checks and is not graded "low".

    Null or empty texts have all-zero counts and are not kept. Rows are scored independently, so
    null and duplicate ids have no effect. No shuffle is required.
    """
    metrics_df = expand_struct(
        docs, apply_text_udf(partial(_compute_metrics, model), _METRICS_SCHEMA)
    )
    n_words = F.col("n_words")
    quality = F.col("quality")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    grade = (
        F.when(quality < min_score, "low")
        .when(quality < high_score, "medium")
        .otherwise("high")
    )
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "grade": grade,
            "kept": ~failed & (quality >= min_score),
        }
    )


def _calibrate(model: QualityModel, holdout_df: DataFrame) -> QualityModel:
    def compute_margins(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return pa.array(model.margins(texts, words, words.hashes()))

    scored = holdout_df.select(
        apply_text_udf(compute_margins, "double").alias("margin"), "label"
    ).toArrow()
    calibration = Calibration.fit(
        scored["margin"].to_numpy(), scored["label"].to_numpy()
    )
    return QualityModel(model.weights, calibration)


def _extract_features(
    texts: pa.Array, words: Words, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, bucket, value) arrays, sorted by text and bucket.

    Each value is the square root of the bucket's relative frequency among the text's n-grams, so
    feature vectors have unit L2 norm.
    """
    code_points, char_bounds = flatten_code_points(texts)
    ngram_specs = [
        (word_hashes, words.bounds, WORD_GRAMS),
        (code_points, char_bounds, CHAR_GRAMS),
    ]
    key_type = np.min_scalar_type(len(texts) << BUCKET_BITS)
    keys = []
    for tokens, bounds, lengths in ngram_specs:
        text_bits = owners(bounds).astype(key_type) << BUCKET_BITS
        for length in lengths:
            hashes = window_hashes(tokens.astype(np.uint64), length)
            buckets = (hashes ^ hashes >> np.uint64(40)).astype(key_type) & (
                1 << BUCKET_BITS
            ) - 1
            keys.append((text_bits | buckets)[window_start_mask(bounds, length)])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices, buckets = np.divmod(unique_keys.astype(np.int64), 1 << BUCKET_BITS)
    return (
        text_indices,
        buckets,
        np.sqrt(counts / np.bincount(text_indices, counts)[text_indices]),
    )


def _fit_logistic_regression(rows: pa.Table, penalty: float) -> np.ndarray:
    """Fit weights with stochastic dual coordinate ascent (Shalev-Shwartz and Zhang, 2013)."""
    examples = []
    for batch in rows.to_batches(_TEXT_BATCH_SIZE):
        words = split_words(batch["text"])
        text_indices, buckets, values = _extract_features(
            batch["text"], words, words.hashes()
        )
        splits = np.searchsorted(text_indices, np.arange(1, len(batch)))
        examples += zip(
            np.split(buckets, splits),
            np.split(values, splits),
            batch["label"].to_pylist(),
        )

    n_examples = len(examples)
    weight_scale = 1 / (penalty * len(examples))
    weights = QualityModel().weights
    duals = np.zeros(n_examples)
    # Including the intercept, each example's loss has curvature at most 1/2. Every
    # `n_examples * damping` steps therefore reduce the optimality gap by a factor of e.
    damping = 1 + weight_scale / 2
    for i in np.random.default_rng(0).integers(
        n_examples, size=int(8 * n_examples * damping)
    ):
        buckets, values, label = examples[i]
        margin = weights[buckets] @ values + weights[-1]
        delta = (label - sigmoid(margin) - duals[i]) / damping
        duals[i] += delta
        weights[buckets] += weight_scale * delta * values
        weights[-1] += weight_scale * delta
    return weights


def _compute_metrics(model: QualityModel, texts: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_bytes(texts)
    words = split_words(texts)
    hashes = words.hashes()
    n_whitespace = np.diff(
        byte_offsets - sizes_to_offsets(words.ends - words.starts)[words.bounds]
    )
    return records(
        n_words=np.diff(words.bounds),
        word_chars=pc.utf8_length(texts).to_numpy() - n_whitespace,
        n_symbols=count_per_text(_SYMBOL_BYTES[data], byte_offsets),
        n_dup_lines=[
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        n_repeat_words=count_per_text(
            _repeated_window_mask(hashes, words.bounds), words.bounds
        ),
        quality=model.calibration(model.margins(texts, words, hashes)),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(window_start_mask(bounds, REPEAT_WINDOW))
    windows = window_hashes(hashes + owners(bounds).astype(np.uint64), REPEAT_WINDOW)[
        starts
    ]
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated_starts = starts[counts[inverse] > 1]
    return range_mask(repeated_starts, repeated_starts + REPEAT_WINDOW, len(hashes))
