import re
from collections import Counter, defaultdict

import pytest

from tests.compare import physical_plan, collect_rows
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_numbered_documents
from tillwind.llm.line_dedup import (
    apply_keep_bitmaps,
    drop_common_lines,
    build_keep_bitmaps,
)


def brute_force_line_dedup(
    rows: list[tuple], min_documents: int, min_chars: int
) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    common_lines = {
        k
        for k, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents and len(k) >= min_chars
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if normalize(line) not in common_lines]
        results[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return results


@pytest.mark.parametrize("min_chars", [0, 1, 5])
def test_matches_brute_force_on_edge_case_long_and_duplicate_rows(min_chars):
    long_text = "\n".join(
        "menu" if n % 63 == 0 or 128 <= n < 192 else str(n) for n in range(70_000)
    )
    rows = [
        (20, " MENU\r\nÉté\n\nown"),
        (21, "menu\nété\nAll rights\n"),
        (22, "Menu\nmenu\nÉté"),
    ]
    rows += [
        (23, "twice\nall rights"),
        (23, "all rights\ntwice"),
        (None, "twice\nAll Rights"),
    ] * 2
    rows += [(24, long_text), (25, "\xa0menu"), *enumerate(EDGE_CASE_TEXTS)]
    docs = samples.with_clashing_columns(documents(*rows), "n_lines")
    deduped_df = drop_common_lines(docs, 3, min_chars)
    actual = Counter(collect_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped"))
    assert actual == brute_force_line_dedup(rows, 3, min_chars)
    samples.assert_clashing_columns_survive(deduped_df)
    assert not re.search("Python|Pandas|Arrow", physical_plan(deduped_df))


def test_keep_first_preserves_first_occurrence():
    docs = documents((2, "a\nb"), (1, "c\nA\na"), (3, "b\na"))
    deduped_df = drop_common_lines(docs, min_documents=2, keep_first=True)
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (1, "c\nA"),
        (2, "b"),
        (3, ""),
    ]


def test_bitmaps_are_sparse_and_do_not_apply_to_modified_texts():
    docs = make_numbered_documents(["\n" * 130 + "menu", "menu", "other"])
    bitmaps_df = build_keep_bitmaps(docs, min_documents=2)
    assert {row.key.id: row.bitmap for row in bitmaps_df.collect()} == {
        0: {2: ~4},
        1: {0: ~1},
    }
    assert collect_rows(
        apply_keep_bitmaps(documents((1, "edited")), bitmaps_df), "text"
    ) == [("edited",)]


def test_empty_input_returns_no_rows():
    assert drop_common_lines(documents()).collect() == []
