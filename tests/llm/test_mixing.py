import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import physical_plan, collect_rows
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, extract_words
from tillwind.llm.corpus import read_corpus_table
from tillwind.llm.mixing import (
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    plan_mix,
    get_word_allocations,
)
from tillwind.llm.queries import round_robin_weight, source_mix

SOURCES = ["big"] * 12 + ["Zed", "Zed", "é", "😀", "\uffff", None, None, "big"]
ROWS = [
    (n, "\n".join(f"{n}.{position}" for position in range(n * 7 % 90)), SOURCES[n % 20])
    for n in range(200)
]


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in uncapped
            if weights[s] * words_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weights[source] * words_per_weight for source in uncapped
            }
        capped |= newly_capped


def assert_targets_are_met(allocations: list, rows: list[tuple]) -> None:
    sizes, allocated_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))
    targets = compute_expected_targets(sizes)
    expected = Counter((doc_id, len(extract_words(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.size) for row in allocations) == expected
    for row in allocations:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        allocated_words[row.source] += row.taken
    assert allocated_words == pytest.approx(targets, abs=0.501)


@pytest.fixture(scope="module")
def mix():
    return plan_mix(
        documents(*ROWS), round_robin_weight(), block_words=16, shard_blocks=50
    )


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation_contains_each_index_once(spark, size):
    permutation_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(permutation_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 1000
        or np.abs(np.corrcoef([range(size), first, second]) - np.eye(3)).max() < 0.1
    )


def test_allocations_match_capped_targets_to_nearest_word(mix):
    allocations = get_word_allocations(mix).collect()
    assert_targets_are_met(allocations, ROWS)
    assert any(row.target == 3 * row.source_size for row in allocations)


def test_meets_targets_with_many_small_sources_and_one_hot_key():
    rows = [(n, "w " * (n % 11), f"host {n}" if n % 3 else "hot") for n in range(6000)]
    allocations_df = get_word_allocations(
        plan_mix(documents(*rows), round_robin_weight())
    )
    assert_targets_are_met(allocations_df.collect(), rows)


def test_shards_interleave_sources_in_full_blocks_and_match_plan(mix):
    docs = documents(*ROWS)
    blocks = {
        (row.shard, row.slot): extract_words(" ".join(row.texts))
        for row in build_mixed_blocks(docs, mix).collect()
    }
    assert sorted(blocks) == [divmod(n, 50) for n in range(len(blocks))]
    assert sum(len(words) != 16 for words in blocks.values()) <= 3 * len(set(SOURCES))
    first_shard_sources = [
        SOURCES[int(float(blocks[0, slot][0])) % 20] for slot in range(50)
    ]
    assert len(set(first_shard_sources[:25])) >= 4

    mixed_df = build_mixed_documents(docs, mix)
    word_counts = Counter(word for words in blocks.values() for word in words)
    assert (
        Counter(word for row in mixed_df.collect() for word in extract_words(row.text))
        == word_counts
    )
    words_per_doc = Counter(int(float(word)) for word in word_counts.elements())
    assert words_per_doc == +Counter(
        dict(collect_rows(get_word_allocations(mix), "doc_id", "taken"))
    )
    assert max(word_counts.values()) == 3
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(mixed_df)
    )


def test_plan_depends_on_seed_not_row_order_or_partitioning(mix):
    docs = documents(*reversed(ROWS)).repartition(3)
    same_seed_mix, other_seed_mix = (
        plan_mix(docs, round_robin_weight(), 1, 3, 16, 50, seed) for seed in (0, 1)
    )
    assert (
        set(same_seed_mix.spans.collect())
        == set(mix.spans.collect())
        != set(other_seed_mix.spans.collect())
    )


def test_handles_edge_case_long_and_duplicate_rows():
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, None, "wordless")
    ]
    rows += [(21, "word " * 200_000, "long")]
    rows += [(None, "a b", None), (None, "c", None), (3, "d", None)]
    docs = samples.with_clashing_columns(documents(*rows, *rows), "taken", "weight")
    mix = plan_mix(docs, round_robin_weight())
    assert_targets_are_met(get_word_allocations(mix).collect(), rows)
    mixed_df = build_mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns
    assert (
        collect_rows(mixed_df.where("doc_id = 5"), "text")
        == [(EDGE_CASE_TEXTS[5],)] * 3
    )


def test_excludes_sources_with_null_weight():
    weight = F.when(F.col("source") == "big", F.sqrt("source_size"))
    allocations_df = get_word_allocations(
        plan_mix(documents(*ROWS), weight, share=0.1)
    ).where("taken > 0")
    total_words = sum(len(extract_words(text)) for _, text, _ in ROWS)
    assert collect_rows(allocations_df.groupBy("source").sum("taken")) == [
        ("big", round(total_words / 10))
    ]


def test_empty_input_returns_empty_mix():
    mix = plan_mix(documents(), round_robin_weight())
    assert (
        get_word_allocations(mix).collect()
        == build_mixed_documents(documents(), mix).collect()
        == []
    )


def test_query_mixes_all_documents(spark, corpus):
    rows = collect_rows(
        read_corpus_table(spark, corpus, "documents"), "doc_id", "text", "source"
    )
    assert_targets_are_met(source_mix(spark, corpus).collect(), rows)
