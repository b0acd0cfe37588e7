from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import physical_plan, collect_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    random_text,
)
from tillwind.llm import token_counts
from tillwind.llm.corpus import tokenizer_path
from tillwind.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from tillwind.llm.token_counts import PrefixCounter, total_tokens, with_prefix_tokens

FRAGMENTS = st.sampled_from(
    [" ", "  ", "the", "ing", "tion", "a", "=", "-", ".", "\r", "é", "▁"]
)
# Fragments that a byte-level tokenizer splits differently depending on whether they end the text.
AMBIGUOUS_FRAGMENTS = st.sampled_from(
    ["'", "l", "'ll", "'re", "'s", "\n", "\xa0", "<|", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def counter(model) -> PrefixCounter:
    return PrefixCounter(Path(model).read_bytes())


@pytest.fixture(scope="module")
def byte_counter() -> token_counts.BytePrefixCounter:
    tokenizer_json = Path(tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    return token_counts.BytePrefixCounter(tokenizer_json)


@pytest.fixture(scope="module")
def byte_tokens():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def brute_force_prefix_counts(tokenizer, text: str) -> list[int]:
    return [len(tokenizer.encode(text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=5
    )
)
def test_prefix_counts_match_sentencepiece(counter, library, texts):
    expected = [brute_force_prefix_counts(library, text) for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == expected


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | AMBIGUOUS_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_prefix_counts_match_byte_level_tokenizer(byte_counter, byte_tokens, texts):
    expected = [
        [byte_tokens(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]
    assert byte_counter.count(pa.array(texts)).to_pylist() == expected


def test_truncates_edge_cases_to_byte_level_token_budget(byte_tokens):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50_000)]
    model = tokenizer_path(PACKING_TOKENIZER)
    counts_df = with_prefix_tokens(make_numbered_documents(texts), model).withColumn(
        "whole", total_tokens()
    )
    truncated_rows = (
        token_counts.truncate(counts_df, 9).withColumn("left", total_tokens()).collect()
    )
    assert [row.whole for row in truncated_rows] == [
        byte_tokens(text or "") for text in texts
    ]
    assert all(row.left == byte_tokens(row.text or "") <= 9 for row in truncated_rows)
    assert with_prefix_tokens(documents(), model).collect() == []


def test_rejects_non_byte_level_tokenizer_file():
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_tokens(documents(), tokenizer_path("word_bpe_49k.json"))


def test_counts_tokens_for_edge_cases_long_texts_and_duplicate_rows(model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 600_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = samples.with_clashing_columns(documents(*rows), "prefix_tokens")
    counts_df = with_prefix_tokens(docs_df, model)
    totals = counts_df.select("doc_id", total_tokens()).collect()
    assert totals == [
        (doc_id, len(library.encode(text or ""))) for doc_id, text in rows
    ]
    samples.assert_clashing_columns_survive(counts_df)
    assert with_prefix_tokens(documents(), model).collect() == []


def test_stored_counts_support_budget_queries_without_python_udfs(
    spark, tmp_path, model, library
):
    texts = ["Internationalization of the unbelievable 😀", "", "short", None]
    with_prefix_tokens(make_numbered_documents(texts), model).write.parquet(
        str(tmp_path / "counted")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counted")).orderBy("doc_id")
    expected_counts = [brute_force_prefix_counts(library, text or "") for text in texts]
    for budget in (0, 1, 2, 6, 100):
        truncated_df = token_counts.truncate(counts_df, budget)
        end_offsets = [
            max(end for end, count in enumerate(counts) if count <= budget)
            for counts in expected_counts
        ]
        assert [row.text for row in truncated_df.collect()] == [
            t and t[:n] for t, n in zip(texts, end_offsets)
        ]
        assert "Python" not in physical_plan(truncated_df)
    prefix_counts = counts_df.select(token_counts.tokens_in_prefix(9)).collect()
    assert [count for (count,) in prefix_counts] == [
        counts[:10][-1] for counts in expected_counts
    ]


def test_rejects_model_with_normalization(model):
    keeps_spaces = b"identity\x12\x00\x18\x01 \x00"
    trims_spaces = b"identity\x12\x00\x18\x01 \x01"
    with pytest.raises(ValueError, match="no normalization"):
        PrefixCounter(Path(model).read_bytes().replace(keeps_spaces, trims_spaces))


def test_query_counts_total_tokens_per_document(spark, corpus, library):
    expected = []
    for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        text = row["text"] or ""
        n_tokens = len(library.encode(text))
        expected.append((row["doc_id"], len(text.encode()), n_tokens, n_tokens > 4096))
    result_df = document_token_counts(spark, corpus)
    assert collect_rows(
        result_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == sorted(expected)
