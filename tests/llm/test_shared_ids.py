"""Test that rows with the same id are distinguished by their text. The texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.samples import documents
from tillwind.llm.line_dedup import drop_common_lines
from tillwind.llm.mixing import build_mixed_documents, plan_mix
from tillwind.llm.simhash import drop_near_duplicates
from tillwind.llm.substring_dedup import remove_repeated_passages


@pytest.fixture(scope="module")
def twins(spark) -> list[str]:
    """Return two unrelated words whose 32-bit hashes collide.

    Such collisions are expected once an id has around 100,000 rows.
    """
    words_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    hash_groups_df = words_df.groupBy(F.hash("text")).agg(
        F.sort_array(F.collect_list("text")).alias("texts")
    )
    return hash_groups_df.filter("size(texts) = 2").agg(F.min("texts")).first()[0]


def test_near_dedup_keeps_both_rows_on_hash_collision(twins):
    docs = documents(*((None, text) for text in twins))
    assert [
        text for (text,) in collect_rows(drop_near_duplicates(docs), "text")
    ] == twins


def test_mixing_keeps_both_rows_on_hash_collision(twins):
    docs = documents(*((None, text) for text in twins))
    mixed_df = build_mixed_documents(docs, plan_mix(docs, F.lit(1)))
    assert [text for (text,) in collect_rows(mixed_df, "text")] == twins


@pytest.mark.parametrize(
    "dedupe",
    [
        lambda docs: drop_common_lines(docs, 2),
        lambda docs: remove_repeated_passages(docs, 1),
    ],
    ids=["lines", "passages"],
)
def test_dedup_preserves_unique_text_on_hash_collision(twins, dedupe):
    duplicate_text, unique_text = twins
    deduped_df = dedupe(
        documents((1, duplicate_text), (2, duplicate_text), (2, unique_text))
    )
    assert collect_rows(deduped_df.filter("doc_id = 2"), "text") == [
        ("",),
        (unique_text,),
    ]
