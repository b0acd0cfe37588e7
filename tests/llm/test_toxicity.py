"""Tests for toxicity scoring. Made-up words stand in for toxic terms."""

import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    random_text,
)
from tests.samples import make_df
from tillwind.llm.queries import document_toxicity
from tillwind.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int) -> str:
    return f"{random_text(seed, 20)} Zorgle, {random_text(-seed, 8)} grux{seed}! {random_text(seed + 9000, 20)}"


@pytest.fixture(scope="module")
def model():
    """Fit a model on data with 60 near-duplicates of one toxic text and some null or duplicate labels."""
    clean = [random_text(n, 50) for n in range(1000, 1300)]
    toxic = [make_toxic_text(n) for n in range(1, 41)]
    near_duplicates = [
        f"{make_toxic_text(1)} harmless bystander words {n}" for n in range(60)
    ]
    texts = clean + toxic + near_duplicates + EDGE_CASE_TEXTS
    labels = [(n, int(300 <= n < 400)) for n in range(len(texts))]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    docs_df = samples.with_clashing_columns(make_numbered_documents(texts), "toxic")
    return fit_toxicity_model(
        docs_df, samples.with_clashing_columns(make_df(LABELS_SCHEMA, *labels), "text")
    )


def segments_by_recursion(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment (shortest on ties), then recurse on the scores to either side."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    candidates = [
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    ]
    max_sum, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if max_sum <= 0:
        return []
    right_segments = segments_by_recursion(scores[end:], offset + end)
    return [
        *segments_by_recursion(scores[:start], offset),
        (offset + start, offset + end - 1, max_sum),
        *right_segments,
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 4, 7]), max_size=30))
def test_maximal_segments_match_recursive_reference(scores):
    gains = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(gains, cost=2) == segments_by_recursion(scores)


def test_finds_exact_passage_offsets_in_long_text(model):
    first_passage = "ZORGLE ba “gruxine” zorgle"
    last_passage = "gruxy zorgle zorgle"
    text = f"😀 {random_text(1, 300_000)} {first_passage}, {random_text(2, 300_000)} {last_passage}"
    (row,) = score_toxicity(
        make_numbered_documents(["é" * 9, text]).coalesce(1), model
    ).tail(1)
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first_passage,
        last_passage,
    ]
    assert row.score >= 0.7


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(model):
    texts = ["harmless bystander words", random_text(1, 20), make_toxic_text(77)]
    scores = [
        row.score
        for row in score_toxicity(make_numbered_documents(texts), model).collect()
    ]
    assert max(scores[:2]) < 0.1 and scores[2] > 0.9


def test_edge_cases_and_duplicate_rows_get_low_base_score(model):
    docs_df = documents(*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"))
    scored_df = score_toxicity(samples.with_clashing_columns(docs_df, "score"), model)
    assert (
        collect_rows(scored_df, "score", "passages")
        == [(model.base_score, [])] * docs_df.count()
    )
    assert 0 < model.base_score < 0.1
    samples.assert_clashing_columns_survive(scored_df)
    assert score_toxicity(documents(), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_score_is_constant_when_training_data_lacks_a_class(labels, score):
    docs_df = make_numbered_documents([make_toxic_text(1), make_toxic_text(2), None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_df(LABELS_SCHEMA, *labels))
    )
    assert collect_rows(scored_df, "score") == [(score,)] * 3


def test_held_out_predictions_meet_recall_and_false_positive_targets(spark, data_root):
    result_pdf = (
        document_toxicity(spark, str(data_root / "sf0.1")).drop("passages").toPandas()
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (
        result_pdf.score.between(0, 1).all()
        and (result_pdf.predicted == (result_pdf.score >= 0.7)).all()
    )
    held_out_pdf = result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(data_root / "sf0.1/labels.parquet")
    )
    toxic_pdf = held_out_pdf[held_out_pdf.toxic == 1]
    clean_pdf = held_out_pdf[held_out_pdf.toxic == 0]
    assert toxic_pdf.predicted.mean() >= 0.8 and clean_pdf.predicted.mean() <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    labels_pdf = pd.read_parquet(f"{corpus}/labels.parquet", dtype_backend="pyarrow")
    held_out_mask = [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels_pdf.doc_id
    ]
    labels_pdf.loc[held_out_mask, "toxic"] = 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    original_scores, relabeled_scores = (
        collect_rows(document_toxicity(spark, str(data_dir)), "doc_id", "score")
        for data_dir in (corpus, tmp_path)
    )
    np.testing.assert_allclose(original_scores, relabeled_scores)
