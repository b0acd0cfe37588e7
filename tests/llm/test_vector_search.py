import random

import pytest

from tests.compare import collect_rows
from tests.llm import samples
from tests.samples import make_df
from tillwind.llm import vector_search
from tillwind.llm.vector_search import quantize_embeddings, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def random_vectors(
    count: int, dimensions: int, max_offset: int, base: int = 0
) -> dict[int, list]:
    rng = random.Random(count)
    return {
        vec_id: [base + rng.randint(-max_offset, max_offset) for _ in range(dimensions)]
        for vec_id in range(-10, count - 10)
    }


def brute_force_top_k(vectors: dict[int, list], k: int) -> list[tuple]:
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def search(vectors: dict[int, list], k: int, **search_options: int) -> list[tuple]:
    vectors_df = samples.with_clashing_columns(
        make_df(VECTORS_SCHEMA, *vectors.items()), "page", "score"
    )
    return collect_rows(
        top_inner_products(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **search_options
        )
    )


@pytest.mark.parametrize(
    "vectors, sizes",
    [
        (random_vectors(300, 8, 99), {"bits": 1}),
        (
            random_vectors(300, 3, 1),
            {"page_rows": 20, "pages_per_task": 4, "queries_per_task": 8},
        ),
        (random_vectors(100, 4, 3, base=10**9), {"bits": 8}),
        (
            {0: [], 10: [0, 0], 20: [1, 2, 3, 4], 1: [5], 2: [-1, 9], 3: [5]},
            {"page_rows": 2},
        ),
        ({0: [1], 1: [-2]}, {}),
        ({}, {}),
    ],
    ids=[
        "loose bounds",
        "ties and copies",
        "beyond doubles",
        "ragged",
        "too few",
        "empty",
    ],
)
def test_search_matches_brute_force(vectors, sizes):
    assert search(vectors, 3, **sizes) == brute_force_top_k(vectors, 3)


def test_cell_bounds_prune_most_candidates(monkeypatch):
    vectors = random_vectors(2000, 16, 200) | {0: [0] * 16}
    monkeypatch.setattr(vector_search, "_refine", lambda candidates, *_: candidates)
    candidates = search(vectors, 5)
    assert 200 * 5 <= len(candidates) < 200 * 2000 * 0.01
    assert sum(query_id == 0 for query_id, *_ in candidates) == 5


def test_ignores_invalid_embeddings_null_ids_and_duplicate_rows():
    invalid_embeddings = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [9.0, 9.0])]
    embeddings_df = make_df(
        "vec_id bigint, embedding array<float>",
        *rows,
        *enumerate(invalid_embeddings, 2)
    )
    vectors_df = quantize_embeddings(embeddings_df)
    score = 256 * 128 - 128
    assert collect_rows(top_inner_products(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, score),
        (1, 1, 0, score),
    ]
