"""Encode text with a `tokenizers` file, caching token ids so each distinct word is encoded once."""

import json
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwind.llm.arrays import (
    sizes_to_offsets,
    byte_lookup_table,
    to_binary_array,
    flatten_bytes,
    to_list_array,
)

_REMEMBERED_BYTES = 32 << 20
_CHUNK_BATCH_SIZE = 500

_LETTERS = byte_lookup_table(ascii_letters.encode())
_VISIBLE_ASCII = byte_lookup_table(range(0x21, 0x7F))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = byte_lookup_table([0x80, 0x81, 0x9A, 0xC2])


class Encoder:
    """Encodes batches of texts without added special tokens, truncation or padding.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts are split into
    chunks there and each chunk's token ids are cached. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        chunks, text_offsets = split_into_chunks(texts)
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._chunk_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._chunk_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cached_indices = pc.index_in(chunks, self._chunks)
        uncached = chunks.filter(cached_indices.is_null())
        indices = cached_indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(self._chunks) + np.arange(len(uncached))
        self._chunks = pa.concat_arrays([self._chunks, uncached])
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_joined(uncached)]
        )
        return self._chunk_ids.take(indices)

    def _encode_joined(self, chunks: pa.Array) -> pa.ListArray:
        """Encode adjacent chunks in one call where safe, then split the ids by byte offset."""
        data, offsets = flatten_bytes(chunks)
        is_boundary = ~_safe_split_mask(data)[offsets]
        is_boundary[::_CHUNK_BATCH_SIZE] = is_boundary[-1] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_boundary]).cast(pa.large_string())
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            list(map(len, ids))
        )


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE compatible with `split_into_chunks`."""
    return _token_bytes(definition) is not None


def split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return chunks that a byte-level tokenizer encodes independently, and per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    split_mask = _safe_split_mask(data)
    split_mask[text_offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    return to_binary_array(data, split_offsets).dictionary_encode(), np.searchsorted(
        split_offsets, text_offsets
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex is guaranteed to split."""
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    split_mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = padded[spaces + 1]
    second_prev_byte = padded[spaces]
    split_mask[spaces] = (
        _VISIBLE_ASCII[prev_byte]
        | (prev_byte >= 0x80) & ~_UNICODE_SPACE_BYTES[second_prev_byte]
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_mask[punctuation] = _LETTERS[padded[punctuation + 1]]
    return split_mask


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token id's byte length, or None if `_safe_split_mask` cannot be used."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_plain = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    for added in definition["added_tokens"]:
        content = np.frombuffer(added["content"].encode(), np.uint8)
        if (
            added["lstrip"]
            or added["rstrip"]
            or added["single_word"]
            or _safe_split_mask(content).any()
        ):
            return None
        lengths[added["id"]] = len(content)
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
