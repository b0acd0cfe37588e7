"""Compute exact token counts for every prefix of a text using dynamic programming.

A token sequence is the byte-pair encoding (BPE) of its text if and only if every adjacent pair is
the encoding of its own text. So only one of the tokens ending at a given position can follow the
last token of the preceding prefix, and the count at that position is that prefix's count plus one.

Once the counts are stored, truncation and token budget queries are array lookups in plain SQL.
"""

import json
import re
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import cache, lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwind.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
    to_list_array,
)
from tillwind.llm.encoding import split_into_chunks, is_plain_byte_level
from tillwind.llm.frames import apply_text_udf

_SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 400_000


def with_prefix_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `prefix_tokens`, whose element `n` is the token count of the first `n` code points.

    Counts match encoding each prefix separately with the BPE model, without BOS or EOS tokens.
    `model_path` is loaded as a byte-level `tokenizers` model if it ends in `.json`, and as a
    SentencePiece model otherwise. Null or empty texts get `[0]`. Rows are counted independently,
    so null and duplicate ids have no effect. No shuffle is required.
    """
    path = Path(model_path)
    model = path.read_bytes()
    counter = (
        BytePrefixCounter(model.decode())
        if path.suffix == ".json"
        else PrefixCounter(model)
    )
    counts = apply_text_udf(counter.count, "array<int>", step_bytes=4 << 20)
    return docs.withColumn("prefix_tokens", counts)


def total_tokens(prefix_tokens: Column | str = "prefix_tokens") -> Column:
    return F.element_at(prefix_tokens, -1)


def tokens_in_prefix(
    chars: Column | int, prefix_tokens: Column | str = "prefix_tokens"
) -> Column:
    """Return the token count of the text truncated to `chars` code points."""
    return F.get(prefix_tokens, F.least(F.lit(chars), F.size(prefix_tokens) - 1))


def longest_prefix(
    budget: Column | int, prefix_tokens: Column | str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix within the token `budget`.

    Counts are not monotonic: they can decrease towards the end of a word.
    """
    within_budget = F.transform(prefix_tokens, lambda count: count <= budget)
    from_end = F.when(total_tokens(prefix_tokens) <= budget, 1)
    return F.size(prefix_tokens) - from_end.otherwise(
        F.array_position(F.reverse(within_budget), True)
    )


def truncate(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate texts and counts from `with_prefix_tokens` to the longest prefix within `budget`."""
    chars = longest_prefix(budget).cast("int")
    return docs.withColumns(
        {
            "text": F.left("text", chars),
            "prefix_tokens": F.slice("prefix_tokens", 1, chars + 1),
        }
    )


class PrefixCounter:
    """Prefix token counter for a SentencePiece model, which must not normalize its input."""

    def __init__(self, model: bytes):
        self._model = model
        tokenizer = SentencePieceProcessor(model_proto=model)
        ids = list(range(tokenizer.vocab_size()))
        special_flags = zip(
            tokenizer.is_byte(ids), tokenizer.is_control(ids), tokenizer.is_unknown(ids)
        )
        self._ids = {
            piece.replace(_SPACE_MARK, " "): token_id
            for token_id, piece, flags in zip(
                ids, tokenizer.id_to_piece(ids), special_flags
            )
            if not any(flags)
        }

        pairs = {pair for piece in self._ids for pair in zip(piece, piece[1:])}
        code_points = np.array([[ord(left), ord(right)] for left, right in pairs])
        alphabet = np.unique(code_points)
        self._letters = np.zeros(0x110000, np.uint16)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joinable[tuple(self._letters[code_points].T)] = True

        self._recurrence = _Recurrence(self._ids, self._pair_test(tokenizer))
        sample = "  Unbelievably ﬁne,\t２ 😀 tokenizations \n"
        expected = [
            len(tokenizer.encode(sample[:end])) for end in range(len(sample) + 1)
        ]
        if self.count(pa.array([sample]))[0].as_py() != expected:
            raise ValueError(
                "need a byte-pair model with byte fallback and no normalization"
            )

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    def _pair_test(
        self, tokenizer: SentencePieceProcessor
    ) -> Callable[[str, str], bool]:
        # Use a character that never merges to separate the pair from the model's leading space.
        separator = chr(np.flatnonzero(self._letters == 0)[1])

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            return tokenizer.encode(separator + left + right)[-1] == self._ids[right]

        return is_valid_pair

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return token counts for every prefix of each text, from empty to full length.

        A token cannot span two characters that are never adjacent in the vocabulary. Texts are
        split at these boundaries, and each distinct segment is counted once per batch.
        """
        prefixed = pc.replace_substring(
            pc.binary_replace_slice(texts, 0, 0, " "), _SPACE_MARK, " "
        )
        code_points, bounds = flatten_code_points(prefixed)
        char_ids = self._letters[code_points]
        is_segment_start = np.concatenate(
            [[True], ~self._joinable[char_ids[:-1], char_ids[1:]]]
        )
        is_segment_start[bounds[:-1]] = True

        data = flatten_bytes(prefixed)[0]
        is_start_byte = (data & 0xC0) != 0x80
        is_start_byte[is_start_byte] = is_segment_start
        segments = to_binary_array(
            data, np.flatnonzero(np.append(is_start_byte, True))
        ).dictionary_encode()
        order = pc.sort_indices(segments.dictionary).to_numpy()
        distinct = segments.dictionary.take(order).cast(pa.large_string())
        segment_deltas = np.array(
            self._recurrence.steps(distinct.to_numpy(zero_copy_only=False)), np.int32
        )
        deltas = to_list_array(
            segment_deltas, sizes_to_offsets(pc.utf8_length(distinct).to_numpy())
        )
        deltas = (
            deltas.take(np.argsort(order)[segments.indices.to_numpy()])
            .flatten()
            .to_numpy()
        )

        counts = np.cumsum(deltas, dtype=np.int32)
        starts = bounds[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(bounds))
        counts[starts] = 0
        return to_list_array(counts, bounds)


class BytePrefixCounter:
    """Prefix token counter for a byte-level `tokenizers` model, which pre-tokenizes into words.

    A prefix has the same word boundaries as the full text unless it ends inside an added token or
    within a word's first two characters, where whitespace can merge with preceding whitespace and
    a partial contraction can split. Only these prefixes have their last words re-tokenized.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        model = config["model"]
        if (
            not is_plain_byte_level(config)
            or model.get("ignore_merges")
            or model.get("dropout")
        ):
            raise ValueError("need a byte-level byte-pair model with no normalization")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._stretch_ends = re.compile(
            "|".join([*map(re.escape, reversed(added_tokens)), r"\Z"])
        )

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            return tokenize(left + right)[-1].value == right

        self._recurrence = _Recurrence(model["vocab"], is_valid_pair)

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix token counts, counting each distinct chunk once per batch."""
        chunks, _ = split_into_chunks(texts)
        distinct = chunks.dictionary.cast(pa.large_string()).to_pylist()
        count_tokens = cache(self._total)
        chunk_deltas = [
            np.diff(np.int32(self._counts(chunk, count_tokens))) for chunk in distinct
        ]
        deltas = (
            pa.array(chunk_deltas, pa.list_(pa.int32()))
            .take(chunks.indices)
            .flatten()
            .to_numpy()
        )

        starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        bounds = starts + np.arange(len(starts))
        counts = np.cumsum(np.insert(deltas, starts[:-1], 0), dtype=np.int32)
        return to_list_array(
            counts - np.repeat(counts[bounds[:-1]], np.diff(bounds)), bounds
        )

    def _counts(self, chunk: str, count_tokens: Callable[[str], int]) -> list[int]:
        counts, running_total = [0], 0
        recent_words: deque[tuple[int, int]] = deque(maxlen=3)
        for start, end, word in self._words(chunk):
            recent_words.append((start, running_total))
            stable_chars, stable_tokens = recent_words[0]
            counts_by_byte = list(accumulate(self._steps(word), initial=running_total))
            n_bytes = 0
            for stop in range(start + 1, end + 1):
                n_bytes += len(chunk[stop - 1].encode())
                if word is None or stop - start <= 2:
                    counts.append(
                        stable_tokens + count_tokens(chunk[stable_chars:stop])
                    )
                else:
                    counts.append(counts_by_byte[n_bytes])
            running_total = counts_by_byte[-1]
        return counts

    def _total(self, text: str) -> int:
        return sum(sum(self._steps(word)) for _, _, word in self._words(text))

    def _steps(self, word: str | None) -> list[int]:
        return [1] if word is None else self._recurrence.steps([word])

    def _words(self, text: str) -> Iterator[tuple[int, int, str | None]]:
        """Yield each word's start, end and byte-level representation (None for added tokens)."""
        offset = 0
        for match in self._stretch_ends.finditer(text):
            for word, (start, end) in self._split(text[offset : match.start()]):
                yield offset + start, offset + end, word
            if match[0]:
                yield *match.span(), None
            offset = match.end()


class _Recurrence:
    """Prefix count recurrence over a vocabulary, given a predicate for valid adjacent tokens."""

    def __init__(
        self, vocab: Collection[str], is_valid_pair: Callable[[str, str], bool]
    ):
        self._pieces = vocab
        self._may_follow = is_valid_pair
        self._longest = max(map(len, vocab))

    def steps(self, segments: Iterable[str]) -> list[int]:
        """Return each character's token count delta. Sorted segments reuse common prefixes."""
        vocab = self._pieces
        max_piece_length = self._longest
        is_valid_pair = self._may_follow
        last_pieces = [""]
        counts = [0]
        deltas = []
        all_deltas = []
        prev_segment = ""
        for segment in segments:
            prefix_length = 0
            for char, prev_char in zip(segment, prev_segment):
                if char != prev_char:
                    break
                prefix_length += 1
            del (
                last_pieces[prefix_length + 1 :],
                counts[prefix_length + 1 :],
                deltas[prefix_length:],
            )
            for end in range(prefix_length + 1, len(segment) + 1):
                for start in range(max(0, end - max_piece_length), end - 1):
                    piece = segment[start:end]
                    if piece in vocab and is_valid_pair(last_pieces[start], piece):
                        count = counts[start] + 1
                        break
                else:
                    piece = segment[end - 1]
                    count = counts[-1] + (1 if piece in vocab else len(piece.encode()))
                deltas.append(count - counts[-1])
                counts.append(count)
                last_pieces.append(piece)
            all_deltas += deltas
            prev_segment = segment
        return all_deltas
