"""Tests for the corpus pipeline. The documents injected here are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text, extract_words
from tillwind.llm.corpus import read_corpus_table
from tillwind.llm.frames import store


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    docs = read_corpus_table(spark, corpus, "documents")
    labels_df = read_corpus_table(spark, corpus, "labels")
    high_quality_df = docs.join(
        labels_df.filter("quality = 1"), "doc_id", "semi"
    ).filter("length(text) > 4000")
    clean_doc = high_quality_df.orderBy("doc_id").first()
    injected_rows = [
        (5001, clean_doc.text),
        (5001, clean_doc.text),
        (5002, "BUY!! $$$ " * 50),
    ]
    injected_rows += [
        (None, clean_doc.text + " more"),
        *((6000 + n, t) for n, t in enumerate(EDGE_CASE_TEXTS[:5])),
    ]
    with_footer_df = docs.withColumn(
        "text", F.concat("text", F.lit("\nShare this page"))
    )
    input_df = samples.with_clashing_columns(
        with_footer_df.unionByName(documents(*injected_rows), allowMissingColumns=True),
        "kept",
        "n_lines",
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            store(stage(spark, results[-1] if results else input_df, corpus))
        )
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    columns = ("doc_id", "text", "n_chars")
    filtered, line_deduped, doc_deduped, mixed = (
        collect_rows(result, *columns) for result in results[:4]
    )

    assert [row[0] for row in filtered if row[0] is None or row[0] > 5000] == [
        None,
        5001,
        5001,
    ]
    assert 0.8 * docs.count() < len(filtered) == len(line_deduped)
    assert all(
        "Share this" not in text and len(text) == n_chars
        for _, text, n_chars in line_deduped
    )
    deduped_ids = [row[0] for row in doc_deduped]
    assert clean_doc.doc_id in deduped_ids and not {None, 5001} & set(deduped_ids)
    assert set(doc_deduped) <= set(line_deduped) and len(
        {row[1] for row in doc_deduped}
    ) == len(doc_deduped)
    deduped_words, mixed_words = (
        sum(len(extract_words(row[1])) for row in rows) for rows in (doc_deduped, mixed)
    )
    assert abs(mixed_words - deduped_words) <= 21 and {row[0] for row in mixed} < set(
        deduped_ids
    )
    assert collect_rows(results[-1].filter("piece = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_later_stages_handle_edge_cases_and_all_handle_empty_input(spark, small_data):
    edge_case_df = documents(
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 50_000)]), (None, None), (3, "one")
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, edge_case_df, small_data).collect()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(), small_data).collect() == []


def test_drops_near_duplicates_without_large_broadcast(
    spark, small_data, small_broadcasts
):
    docs = store(
        spark.range(12_000).selectExpr("id AS doc_id", "'text ' || id % 10000 AS text")
    )
    deduped_df = corpus_pipeline.dedupe_near_copies(spark, docs, small_data)
    assert collect_rows(deduped_df, "doc_id") == [(n,) for n in range(10_000)]


def test_pipeline_produces_packed_sequences(spark, small_data, tmp_path):
    sequences_df = (
        corpus_pipeline.run(spark, small_data).groupBy("sequence_id").sum("length")
    )
    token_counts = [total for _, total in sequences_df.collect()]
    assert max(token_counts) == 2048 and sum(token_counts) > 0.95 * 2048 * len(
        token_counts
    )

    corpus_pipeline.main(
        ["--data", small_data, "--output", str(tmp_path / "sequences")]
    )
    output_rows = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert sorted(len(row.ids) // 4 for row in output_rows) == sorted(token_counts)
