"""Tests for quality scoring. The low-quality texts defined here are synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.compare import collect_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    random_text,
    extract_words,
)
from tests.samples import make_df
from tillwind.llm.quality import QualityModel, fit_quality_model, score_quality
from tillwind.llm.queries import document_quality
from tillwind.llm.training import Calibration, labelled_sample

BASE_RULE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def expected_base_metrics(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_for_edge_case_long_and_borderline_texts():
    repeated = "a b c d e " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        "x\nx\r\n \n \nx\n<#>",
        "la " * 6,
        random_text(1, 9),
        random_text(1, 10),
        random_text(1, 10),
    ]
    texts += [
        repeated + random_text(2, 40),
        repeated + random_text(2, 39),
        f"{repeated} {random_text(3, 200_000)} a b c d e",
    ]
    docs = documents(*enumerate(texts), (3, "one"), (None, "one")).coalesce(1)
    scored_df = score_quality(
        samples.with_clashing_columns(docs, "n_words", "kept"), QualityModel()
    )
    assert scored_df.select(BASE_RULE_COLUMNS).collect() == [
        expected_base_metrics(text) for text in [*texts, "one", "one"]
    ]
    assert scored_df.where("kept = base_failed").isEmpty()
    samples.assert_clashing_columns_survive(scored_df)


def test_predictions_match_labels_on_holdout_set(spark, corpus):
    docs, labels_df = (
        spark.read.parquet(f"{corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels_df.where("doc_id % 3 > 0"))
    holdout_df = (
        labels_df.where("doc_id % 3 = 0")
        .selectExpr("doc_id", "quality AS label")
        .dropna()
    )
    predictions = (
        score_quality(docs.join(holdout_df, "doc_id"), model)
        .where("NOT base_failed")
        .toPandas()
    )
    assert predictions.kept[predictions.label == 1].mean() >= 0.98
    assert predictions.kept[predictions.label == 0].mean() <= 0.2
    assert ((predictions.quality - predictions.label) ** 2).mean() < 0.02


@pytest.mark.parametrize(
    "labels, quality", [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.7)]
)
def test_falls_back_to_base_rules_without_both_classes(labels, quality):
    docs = make_numbered_documents([random_text(1, 20), random_text(2, 20), None])
    model = fit_quality_model(docs, make_df(LABELS_SCHEMA, *labels))
    scored_rows = score_quality(docs, model).collect()
    assert [row.kept for row in scored_rows] == [True, True, False]
    assert [row.quality for row in scored_rows] == pytest.approx(
        [quality] * 3, abs=0.05
    )
    assert score_quality(documents(), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning():
    docs = make_numbered_documents([random_text(n, 3) for n in range(50)])
    labels_df = make_df(LABELS_SCHEMA, *[(n, n % 2) for n in range(100)])
    sample, repartitioned_sample = (
        collect_rows(labelled_sample(df, labels_df, "quality", 20))
        for df in (docs, docs.union(docs).repartition(3))
    )
    assert sample == repartitioned_sample and len(sample) == 20


def test_calibration_recovers_known_curve_and_is_non_decreasing():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    labels = (rng.random(len(scores)) < Calibration(2.5, -1.0)(scores)).astype(int)
    fitted = Calibration.fit(scores, labels)
    assert (fitted.slope, fitted.offset) == pytest.approx((2.5, -1.0), abs=0.1)
    assert Calibration.fit(-scores, labels).slope == 0


def test_query_computes_base_metrics_on_full_documents(spark, corpus):
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    expected = sorted(
        (row.doc_id, *expected_base_metrics(row.text)) for row in docs.itertuples()
    )
    assert (
        collect_rows(document_quality(spark, corpus), "doc_id", *BASE_RULE_COLUMNS)
        == expected
    )
