"""Tests for the backtracking BPE encoder: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from markbook.llm import bpe, queries
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    random_text,
    stored,
    with_conflicting_columns,
    measure_peak_memory,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's 'RE we'll   go\t\n\n there  ",
    "<|endoftext|>",
    "\x00\x1c\x1f\x85\xa0 　﻿ x",
    "naïve 日本語 😀👩‍👩‍👧 ١٢٣",
    "a" * 5_001,
    "=-" * 999 + " " * 300,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.standard_vocabulary()


def reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "rank_file", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark, rank_file):
    vocabulary = bpe.Vocabulary.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"]) / rank_file
    )
    rng = random.Random(3)
    assigned_chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if unicodedata.category(chr(codepoint)) not in ("Cs", "Cn")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        "".join(f"e{char}s  {char}1" for char in assigned_chars[:13_000]),
    ]
    texts += ["".join(rng.choices(assigned_chars, k=50)) for _ in range(100)]
    concatenated_tokens = (
        b"".join(rng.choices(vocabulary.tokens, k=40)) for _ in range(400)
    )
    texts += [
        tokens.decode(errors="ignore").replace(" ", "")
        for tokens in concatenated_tokens
    ]
    docs_df = with_conflicting_columns(create_df(spark, enumerate(texts)))
    rows = (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    reference_encode = reference_encoder(vocabulary)
    assert [row.token_ids for row in rows] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert preserves_conflicting_columns(rows)


def test_long_word_encodes_in_linear_time(spark, vocabulary):
    word = random_text(80_000, seed=1).replace(" ", "")
    assert (
        bpe.decode(bpe.encode(create_df(spark, [(1, word)]), vocabulary), vocabulary)
        .first()
        .decoded.decode()
        == word
    )


def test_long_text_peak_memory_is_proportional_to_input_size(vocabulary):
    text = f"{random_text(500, seed=1)} it's  12%\n\n" * 200
    token_ids, peak_bytes = measure_peak_memory(
        bpe.make_encode_kernel(vocabulary), pa.array([text])
    )
    assert token_ids.to_pylist() == [reference_encoder(vocabulary)(text)]
    assert peak_bytes < 5 * len(text)


def test_pair_cache_collisions_do_not_affect_encoding(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "PAIR_MEMO_SLOTS", 3)
    text = random_text(2_000, seed=2)
    assert bpe.make_encode_kernel(vocabulary)(pa.array([text])).to_pylist() == [
        reference_encoder(vocabulary)(text)
    ]


def test_token_unreachable_by_merges_is_only_used_for_exact_match(spark):
    vocabulary = bpe.Vocabulary.from_tokens(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"cd", b"abcd"]
    )
    rows = (
        bpe.encode(create_df(spark, [(1, "abcd"), (2, "abcdd")]), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == [[259], [97, 256, 100, 100]]
    assert [row.token_ids for row in rows] == [
        reference_encoder(vocabulary)(row.text) for row in rows
    ]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [0], [0, None], [-1], [len(vocabulary.tokens)]]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            enumerate(id_lists), "n int, token_ids array<int>"
        ).coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        None,
        b"",
        b"!",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_tokens([b"a", b"b", b"ab"])


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(create_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_tokenize_documents_digests_match_tiktoken(spark, small_dir, vocabulary):
    reference_encode = reference_encoder(vocabulary)
    expected = []
    for doc in stored(small_dir, "documents"):
        token_ids = reference_encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert sorted(
        map(tuple, queries.tokenize_documents(spark, small_dir).collect())
    ) == sorted(expected)
