"""Bin-pack tokenized documents into training sequences, splitting only those that exceed capacity.

Pieces are placed with the sum-of-squares algorithm (Csirik et al., 2006). It counts open sequences
by gap size (remaining capacity) and places each piece to minimize the sum of the squared counts.
This keeps gaps of every size available, so later pieces can fill them exactly.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwind.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    to_list_array,
    owners,
    records,
)
from tillwind.llm.encoding import Encoder
from tillwind.llm.frames import apply_text_udf, store

_PIECES_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns only `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). Only a document's first piece can be shorter than `capacity`.
    Null or empty text yields just `end_id`. Rows with null or duplicate ids are all processed.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    pieces = apply_text_udf(
        partial(_pieces, encoder, capacity, end_id), _PIECES_SCHEMA, step_bytes=4 << 20
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Requires `doc_id`, `piece` and `length`; other columns are passed through. Pieces are hashed
    into shards of about `shard_pieces` and each shard is packed independently, wasting about half a
    sequence. Pieces are placed longest first, with ties broken by id. Duplicate rows are all placed.
    """
    materialized = store(pieces.drop("sequence_id", "offset"))
    n_shards = 1 + materialized.count() // shard_pieces
    # The file row index distinguishes even identical rows and is stable across retries.
    shard = F.pmod(
        F.xxhash64("doc_id", "piece", "_metadata.row_index"), F.lit(n_shards)
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        sequences, offsets = place_by_sum_of_squares(
            table["length"].to_pylist(), capacity
        )
        sequence_ids = table["shard"].to_numpy() << 32 | sequences
        return pa.table(
            {"row": table["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType()
        .add("row", materialized.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        materialized.select(
            shard.alias("shard"),
            "doc_id",
            "piece",
            "length",
            F.struct("*").alias("row"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def place_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in input order and return their sequences and offsets. Ties use the smaller gap.

    A new sequence is a candidate while the sequence count is below the minimum needed for the total
    length. After that, one is opened only when a piece fits in no existing sequence.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    min_sequences = -(-sum(lengths) // capacity)
    n_sequences = 0
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        gap = capacity
        if len(gaps := gap_counts[length:].nonzero()[0] + length):
            cost_deltas = (2 * gap_counts[gaps - length] + 1) * (gaps > length) - (
                2 * gap_counts[gaps] - 1
            )
            if (
                n_sequences >= min_sequences
                or cost_deltas.min() <= 2 * gap_counts[capacity - length] + 1
            ):
                gap = int(gaps[cost_deltas.argmin()])
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
        sequences[i], offsets[i] = sequence, capacity - gap
    return sequences, offsets


def _pieces(encoder: Encoder, capacity: int, end_id: int, texts: pa.Array) -> pa.Array:
    ids, id_offsets = encoder.encode(texts)
    terminated_ids = np.insert(ids, id_offsets[1:], end_id).astype("<u4", copy=False)
    full_pieces, remainders = np.divmod(np.diff(id_offsets).astype(np.int64), capacity)
    piece_offsets = sizes_to_offsets(full_pieces + 1)
    text_indices = owners(piece_offsets)
    piece_indices = np.arange(piece_offsets[-1]) - piece_offsets[text_indices]
    ends = remainders[text_indices] + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    pieces = records(
        piece=piece_indices.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        ids=to_binary_array(terminated_ids, sizes_to_offsets(lengths)).cast(
            pa.binary()
        ),
    )
    return to_list_array(pieces, piece_offsets)
