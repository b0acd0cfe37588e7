import random
from collections import Counter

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
from tillwind.llm import substring_dedup
from tillwind.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> Counter:
    def build_ngrams(words: list[str]) -> list[str]:
        return [" ".join(words[n : n + window]) for n in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids |= dict.fromkeys(build_ngrams(extract_words(text)), doc_id)
    results = Counter()
    for doc_id, text in rows:
        words = extract_words(text)
        ngrams = build_ngrams(words) if doc_id is not None else []
        removed_indices = {
            n + k
            for n, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for k in range(window)
        }
        deduplicated_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        results[doc_id, len(words), len(removed_indices), deduplicated_text] += 1
    return results


def collect_dedup_results(df) -> Counter:
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(extract_words(r.text)))
        for r in rows
    )


@pytest.mark.parametrize("window, first_level", [(11, 1), (12, 5), (9, 20), (1, 1)])
def test_dedup_matches_brute_force_on_two_word_vocabulary(window, first_level):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    deduplicated_df = remove_repeated_passages(
        make_numbered_documents(texts), window, first_level
    )
    assert collect_dedup_results(deduplicated_df) == brute_force_substring_dedup(
        list(enumerate(texts)), window
    )


def test_dedup_handles_edge_cases_long_texts_and_duplicate_rows():
    shared_text = random_text(1, 120)
    unique_text = random_text(2, 60)
    at_threshold, below_threshold = (
        " ".join(shared_text.split()[30 : 30 + n]) for n in (50, 49)
    )
    rows = [
        (-1, shared_text),
        (20, f"x {at_threshold} y"),
        (21, f"x {below_threshold} y"),
        (22, f"{unique_text} {unique_text}"),
    ]
    rows += [
        (22, unique_text),
        (None, shared_text),
        (23, shared_text.replace(" ", "\t\n")),
        (23, shared_text),
    ] * 2
    rows += [
        (24, f"{random_text(3, 300_000)} {at_threshold}"),
        (25, "la " * 70),
        (26, "la " * 200 + "end"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS)
    deduplicated_df = remove_repeated_passages(
        samples.with_clashing_columns(documents(*rows), "n_words")
    )
    assert collect_dedup_results(deduplicated_df) == brute_force_substring_dedup(
        rows, 50
    )
    samples.assert_clashing_columns_survive(deduplicated_df)


def test_finds_and_removes_passages_preserving_surrounding_whitespace():
    docs_df = make_numbered_documents(["a b c é", " Title\n\na  b c\té\nEnd.\n"])
    assert collect_rows(find_repeated_passages(docs_df, 3, 2)) == [
        (1, 1, 4, "a  b c\té")
    ]
    assert collect_rows(remove_repeated_passages(docs_df, 3, 3), "text")[0] == (
        " Title\n\nEnd.\n",
    )


@pytest.mark.parametrize("shared_words, levels", [(0, [13]), (60, [13, 26, 50])])
def test_window_doubling_stops_when_no_candidates_remain(
    monkeypatch, shared_words, levels
):
    searched_levels = []
    original_search = substring_dedup._surviving_passages

    def search_spy(passages, level):
        searched_levels.append(level.lengths[-1])
        return original_search(passages, level)

    monkeypatch.setattr(substring_dedup, "_surviving_passages", search_spy)
    find_repeated_passages(
        make_numbered_documents(
            [f"{random_text(n, 99)} {random_text(9, shared_words)}" for n in range(3)]
        )
    )
    assert searched_levels == levels


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(documents()).collect() == []
