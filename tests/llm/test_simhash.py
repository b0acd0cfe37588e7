import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.brute_force import find_component_roots
from tests.compare import physical_plan, collect_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    random_text,
    extract_words,
)
from tests.samples import make_df
from tillwind.llm import simhash
from tillwind.llm.corpus import read_corpus_table
from tillwind.llm.queries import near_duplicate_documents
from tillwind.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
    with_fingerprints,
)

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in extract_words(text)
    ]
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) & ALL_BITS).bit_count()


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "two shingles can tie",
        "la " * 140_000 + random_text(1, 100),
    ]
    hashed_df = with_fingerprints(
        samples.with_clashing_columns(make_numbered_documents(texts), "fingerprint")
    )
    assert [row.fingerprint & ALL_BITS for row in hashed_df.collect()] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("max_distance", range(6))
def test_spanning_edges_match_brute_force_connected_components(max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value - 2**63)
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    edges = collect_rows(
        find_spanning_edges(
            make_df("fingerprint bigint", *zip(fingerprints)), max_distance
        )
    )
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert find_component_roots(edges) == find_component_roots(near_pairs)


def test_many_exact_duplicates_form_one_group(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "'the same few words' AS text"
    )
    assert collect_rows(
        near_duplicate_groups(duplicates_df).groupBy("component_id").count()
    ) == [(0, 100_000)]


def test_groups_many_documents_without_large_broadcast(
    spark, tmp_path, small_broadcasts
):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'text ' || id % 10000 AS text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    groups_df = near_duplicate_documents(spark, str(tmp_path))
    assert collect_rows(groups_df, "doc_id", "component_id") == [
        (n, n % 10_000) for n in range(12_000)
    ]


def test_groups_long_documents_within_default_heap(spark, tmp_path):
    text_expr = "repeat('x', 200000) || id % 4000 AS text"
    docs_df = spark.range(4096, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"), compression="zstd")
    groups_df = near_duplicate_documents(spark, str(tmp_path))
    assert collect_rows(groups_df, "doc_id", "component_id") == [
        (n, n % 4000) for n in range(4096)
    ]


def test_variant_partitions_scale_with_fingerprint_count(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        simhash, "store", lambda df: plans.append(physical_plan(df)) or df
    )
    for size in (200_000, 2_000_000):
        find_spanning_edges(spark.range(size).toDF("fingerprint"), 3, passes=1)
    partition_counts = [
        set(re.findall(r"hashpartitioning\(variant#\w+, (\d+)\)", plan))
        for plan in plans
    ]
    assert partition_counts == [{"65"}, {"650"}]


def test_groups_and_deduplicates_edge_cases_and_duplicate_rows():
    text = random_text(1, 2000)
    other_text = random_text(2, 50)
    rows = [
        (7, text),
        (5, text.upper().replace("É", "é")),
        (9, text + " more"),
        (None, text),
    ]
    rows += [
        (3, None),
        (4, " "),
        (8, other_text),
        (8, other_text),
        (8, "same id"),
        (None, "only null"),
    ]
    docs_df = samples.with_clashing_columns(
        documents(*rows), "fingerprint", "component_id"
    )
    assert collect_rows(near_duplicate_groups(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 5), (3, 3), (4, 3), (5, 5), (7, 5)],
        *[(8, 8), (8, 8), (8, 8), (9, 5)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == [(None,), (3,), (5,), (8,), (8,)]


def test_empty_input_returns_no_groups():
    assert near_duplicate_groups(documents()).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, corpus):
    docs = read_corpus_table(spark, corpus, "documents").collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in docs}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    roots = find_component_roots(near_pairs)
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert (
        near_pairs and collect_rows(near_duplicate_documents(spark, corpus)) == expected
    )
