"""Executor-side helpers that represent text batches as flat arrays of bytes, code points or words.

`offsets` (and `Words.bounds`) delimit each text within a flat array: text `i` occupies the
half-open range from `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_BYTES = byte_lookup_table(WHITE_SPACE.encode())

# Odd multipliers of the SplitMix64 generator.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, and the per-text offsets."""
    joined = str(flatten_bytes(texts)[0].data, "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of `data` between consecutive offsets as an Arrow binary array."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def records(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: object, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words(NamedTuple):
    """The words of a batch, with their start and end byte offsets within the batch."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word, hashing each distinct word only once."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocab], np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE_BYTES) -> Words:
    """Split each text into words, defined as maximal runs of non-separator bytes."""
    data, offsets = flatten_bytes(texts)
    in_word = ~separators[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = to_binary_array(data[in_word], sizes_to_offsets(ends - starts))
    return Words(values, starts, ends, np.searchsorted(starts, offsets))


def window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions whose window fits within a single text."""
    mask = np.ones(offsets[-1], bool)
    invalid_starts = (offsets[1:, None] - np.arange(1, window_size)).ravel()
    mask[invalid_starts[invalid_starts >= 0]] = False
    return mask


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the window starting at each element. Valid only where `window_start_mask` is true."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = hashes * _STRIDE + np.roll(hashes, -step)
        hashes ^= hashes >> np.uint64(31)
        hashes *= _SCRAMBLE
        current_size += step
    return hashes


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
