import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text
from tillwind.llm import encoding
from tillwind.llm.corpus import read_corpus_table, tokenizer_path
from tillwind.llm.encoding import Encoder
from tillwind.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    place_by_sum_of_squares,
)
from tillwind.llm.queries import PACKING_TOKENIZER, packed_documents

FRAGMENTS = st.sampled_from(
    [*" \n\t.,'7é", *"\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000", "  "]
    + ["the", "s", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_pieces(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def check_sequence_lengths(placements, capacity: int) -> dict[int, int]:
    """Return the token count per sequence from (sequence, offset, length) placements.

    Asserts that the pieces are contiguous and fit within `capacity`.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2)).map("".join), min_size=1, max_size=5
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_REMEMBERED_BYTES", 2000)
        ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths = random.Random(1).choices([2, 3, 5, 7, 8, 12], k=300)
    gaps = {}
    for length, sequence_id, offset in zip(
        lengths, *place_by_sum_of_squares(lengths, 12)
    ):
        candidates = [
            candidate_id for candidate_id, gap in gaps.items() if gap >= length
        ]
        if not candidates or 12 * len(gaps) < sum(lengths):
            candidates.append(len(gaps))
        gaps_by_candidate = {
            n: gaps | {n: gaps.get(n, 12) - length} for n in candidates
        }
        assert sum_of_squares(gaps_by_candidate[sequence_id]) == min(
            map(sum_of_squares, gaps_by_candidate.values())
        )
        assert offset == 12 - gaps.get(sequence_id, 12)
        gaps = gaps_by_candidate[sequence_id]


def test_equal_length_pieces_use_fewest_sequences():
    sequence_ids, _ = place_by_sum_of_squares([300] * 600, 2048)
    assert len(set(sequence_ids)) == 100
    with pytest.raises(ValueError):
        place_by_sum_of_squares([2049], 2048)


def test_packing_round_trips_edge_case_long_and_duplicate_rows(path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        random_text(1, 30_000),
    ]
    rows = [*enumerate(texts), *[(None, "again")] * 300]
    docs = samples.with_clashing_columns(documents(*rows), "length", "ids")
    pieces_df = samples.with_clashing_columns(
        tokenize_into_pieces(docs, path, 64).drop("start"), "offset"
    )
    packed_df = pack_pieces(pieces_df, 64, shard_pieces=400)
    placements = packed_df.collect()
    check_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in placements], 64
    )
    sequence_bytes = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked = Counter(
        (
            r.doc_id,
            r.piece,
            sequence_bytes[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)],
        )
        for r in placements
    )
    assert unpacked == Counter(
        (*piece[:2], piece[4]) for piece in expected_pieces(library, rows, 64)
    )
    assert len({row.sequence_id >> 32 for row in placements if row.doc_id is None}) > 1
    samples.assert_clashing_columns_survive(packed_df)


def test_empty_input_returns_no_sequences(path):
    assert pack_pieces(tokenize_into_pieces(documents(), path)).collect() == []


def test_query_packs_all_documents_with_high_utilization(spark, corpus, library):
    rows = collect_rows(read_corpus_table(spark, corpus, "documents"), "doc_id", "text")
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(library, rows, 2048)
    ]
    actual = collect_rows(packed_documents(spark, corpus))
    assert [row[:5] for row in actual] == expected
    sequence_lengths = check_sequence_lengths(
        [(*row[5:], row[3]) for row in actual], 2048
    )
    assert sum(sequence_lengths.values()) >= 0.98 * 2048 * len(sequence_lengths)
