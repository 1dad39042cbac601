"""Byte-level BPE in linear time, without replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: its
concatenated bytes would encode to the same two tokens (Berglund and van der Merwe, 2023). The encoder
finds the longest token at each position with an Aho-Corasick automaton over the bytes decoded as Latin-1,
accepts it if it is compatible with the previous token, and otherwise falls back to shorter ones. Dead-end
positions are never revisited, which bounds the backtracking.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import iadd, itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.batches import Kernel, apply_kernel
from markbook.llm.rows import readable

# Pre-tokenisation pattern of the public 50k byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MEMO_ENTRIES = 250_000
LONGEST_MEMO_KEY = 64
# A prime, so that token pairs are distributed evenly across the cache slots.
PAIR_MEMO_SLOTS = 524_287
# findall() is faster than finditer(), but uses about 25 times the text's size in memory.
LONGEST_LISTED_TEXT = 1 << 16

Pair = tuple[int, int]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by ID, and the merge pair that forms each merged token."""

    tokens: list[bytes]
    halves: dict[int, Pair]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Read a `.tiktoken` file: one base64 token and its rank per line."""
        fields = Path(path).read_bytes().split()
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        return cls.from_tokens(
            [by_rank.get(rank, b"") for rank in range(max(by_rank, default=0) + 1)]
        )

    @classmethod
    def from_tokens(cls, tokens: Sequence[bytes]) -> Vocabulary:
        """Recover the merges from the tokens, which must be listed in the order in which they were learned."""
        token_to_id = {
            token: rank for rank, token in enumerate(tokens) if len(token) == 1
        }
        if len(token_to_id) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merge_pairs: dict[int, Pair] = {}
        merge_ranks: dict[Pair, int] = {}
        for rank, token in enumerate(tokens):
            for split_index in range(1, len(token)):
                pair = token_to_id.get(token[:split_index]), token_to_id.get(
                    token[split_index:]
                )
                if None not in pair and _compatible(pair, merge_pairs, merge_ranks):
                    token_to_id[token], merge_pairs[rank], merge_ranks[pair] = (
                        rank,
                        pair,
                        rank,
                    )
                    break
        return cls(list(tokens), merge_pairs)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token IDs of each full text, treating special tokens as ordinary text. Requires no shuffle.

    Null or empty text yields an empty array. All rows are preserved, including duplicates, and empty
    input gives empty output. An existing `output` column is replaced.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)
    ids = apply_kernel(
        readable(text_col),
        lambda: make_encode_kernel(Vocabulary(*broadcast_vocab.value), pattern),
        "array<int>",
    )
    return docs.withColumn(output, ids)


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each token ID array. A partial token sequence may not be valid UTF-8.

    The result is null if the array is null or contains a null or unknown ID. As in `encode`, all rows
    are preserved and an existing `output` column is replaced.
    """
    broadcast_vocab = _broadcast_vocabulary(rows, vocabulary)
    return rows.withColumn(
        output,
        apply_kernel(
            F.col(ids_col),
            lambda: _make_decode_kernel(Vocabulary(*broadcast_vocab.value)),
            "binary",
        ),
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `token_ids` and `decoded`, like `encode` followed by `decode`, but with one Python worker per task."""
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def make_kernel() -> Kernel:
        encode_batch = make_encode_kernel(Vocabulary(*broadcast_vocab.value), pattern)
        decode_batch = _make_decode_kernel(Vocabulary(*broadcast_vocab.value))

        def kernel(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["ids", "bytes"]
            )

        return kernel

    round_trip = apply_kernel(
        readable(text_col), make_kernel, "struct<ids: array<int>, bytes: binary>"
    )
    fields = {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.bytes")}
    return docs.withColumn("token_ids", round_trip).withColumns(fields)


def make_encode_kernel(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Kernel:
    """Build the per-task kernel for `encode`. Long texts need little memory beyond the text and its token IDs."""
    splitter = regex.compile(pattern)
    encode_match = _BoundedCache(BacktrackingEncoder(vocabulary).packed_ids).__getitem__

    def encode_text(text: str) -> bytes | bytearray:
        if len(text) <= LONGEST_LISTED_TEXT:
            return b"".join(map(encode_match, splitter.findall(text)))
        return reduce(
            iadd,
            map(encode_match, map(itemgetter(0), splitter.finditer(text))),
            bytearray(),
        )

    def kernel(texts: pa.Array) -> pa.Array:
        ids = [np.frombuffer(encode_text(text), np.int32) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    return kernel


class BacktrackingEncoder:
    """Encodes one match of the split pattern at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        merge_pairs = vocabulary.halves
        self._compatible = _memoised_compatibility(vocabulary)
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # No merge produces these tokens, so they are used only when they equal an entire match.
        self._unmerged: dict[str, int] = {}
        latin1_tokens = [token.decode("latin-1") for token in vocabulary.tokens]
        for token_id, latin1_token in enumerate(latin1_tokens):
            if len(latin1_token) == 1 or token_id in merge_pairs:
                self._automaton.add_word(latin1_token, token_id)
            else:
                self._unmerged[latin1_token] = token_id
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_proper_prefix(latin1_token) for latin1_token in latin1_tokens
        ]

    def packed_ids(self, match: str) -> bytes:
        """Encode a non-empty match as packed 32-bit token IDs, which are compact to cache and fast to concatenate."""
        latin1_text = match.encode().decode("latin-1")
        ids = (
            [self._unmerged[latin1_text]]
            if latin1_text in self._unmerged
            else self._search(latin1_text)
        )
        return array("i", ids).tobytes()

    def _search(self, latin1_text: str) -> list[int]:
        lengths = self._lengths
        prefix_ids = self._shorter
        is_compatible = self._compatible
        size = len(latin1_text)
        longest_token_at = [0] * (size + 1)
        for last_index, token_id in self._automaton.iter(latin1_text):
            longest_token_at[last_index + 1 - lengths[token_id]] = token_id
        is_dead_end = bytearray(size + 1)
        ids = []
        position = 0
        token_id = longest_token_at[0]
        while position < size:
            end = position + lengths[token_id]
            if not is_dead_end[end] and (not ids or is_compatible(ids[-1], token_id)):
                ids.append(token_id)
                position, token_id = end, longest_token_at[end]
            elif prefix_ids[token_id] is not None:
                token_id = prefix_ids[token_id]
            else:
                is_dead_end[position] = True
                token_id = ids.pop()
                position -= lengths[token_id]
        return ids

    def _longest_proper_prefix(self, latin1_token: str) -> int | None:
        for prefix_length in range(len(latin1_token) - 1, 0, -1):
            if (
                token_id := self._automaton.get(latin1_token[:prefix_length], None)
            ) is not None:
                return token_id
        return None


def _broadcast_vocabulary(rows: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary's fields as built-in types, which executors can unpickle without this package."""
    return rows.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.halves)
    )


def _make_decode_kernel(vocabulary: Vocabulary) -> Kernel:
    tokens = pa.array([token or None for token in vocabulary.tokens], pa.binary())

    def kernel(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    return kernel


def _compatible(
    pair: Pair, merge_pairs: dict[int, Pair], merge_ranks: dict[Pair, int]
) -> bool:
    """Check whether two tokens can be adjacent in a BPE encoding by undoing their merges, latest first.

    The pair is incompatible if a merge across the token boundary has a lower rank than the merge just
    undone, since it would have been applied first. Ties go to the leftmost merge.
    """
    left, right = pair
    if pair in merge_ranks:
        return False
    while left in merge_pairs or right in merge_pairs:
        if left in merge_pairs and (left > right or right not in merge_pairs):
            rank_limit, left = left, merge_pairs[left][1]
        else:
            rank_limit = right + 1
            right = merge_pairs[right][0]
        if merge_ranks.get((left, right), rank_limit) < rank_limit:
            return False
    return True


def _memoised_compatibility(vocabulary: Vocabulary) -> Callable[[int, int], int]:
    """Wrap `_compatible` in a fixed-size, direct-mapped cache. Each slot stores its latest pair and the result."""
    merge_pairs = vocabulary.halves
    vocab_size = len(vocabulary.tokens)
    merge_ranks = {pair: token_id for token_id, pair in merge_pairs.items()}
    cache = array("q", [-1]) * PAIR_MEMO_SLOTS

    def is_compatible(left: int, right: int) -> int:
        pair_key = left * vocab_size + right
        slot = pair_key % PAIR_MEMO_SLOTS
        if (entry := cache[slot]) >> 1 != pair_key:
            entry = cache[slot] = pair_key << 1 | _compatible(
                (left, right), merge_pairs, merge_ranks
            )
        return entry & 1

    return is_compatible


class _BoundedCache(dict):
    """Caches a function's results for short strings, evicting all entries when full."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        result = self._compute(key)
        if len(key) <= LONGEST_MEMO_KEY:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = result
        return result
