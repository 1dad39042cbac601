"""Test random walks and edit distance against reference implementations, and LSH banding recall on synthetic edits."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain, combinations, count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from markbook.llm import edit_embedding as embedding
from tests.llm.corpus import (
    reference_components,
    create_df,
    random_text,
    with_conflicting_columns,
)


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_fingerprint(text):
    symbols = embedding.encode_symbols([text])
    sampler = embedding.ReservoirSampler(0)
    positions = [0] * embedding.NUM_WALKS
    samples = np.zeros((embedding.NUM_WALKS, embedding.SAMPLES_PER_WALK, 1), np.uint8)
    for step, step_bits in enumerate(
        chain.from_iterable(embedding.generate_step_bits(0, block) for block in count())
    ):
        if min(positions) == len(text):
            return embedding.hash_samples_to_bits(samples, 0)[0].tolist()
        for walk, sample in sampler.due(step):
            if positions[walk] < len(text):
                samples[walk, sample] = symbols[positions[walk]]
        positions = [
            pos + int(step_bits[walk, symbols[pos]])
            for walk, pos in enumerate(positions)
        ]


def test_batched_fingerprints_match_single_text_reference():
    texts = [
        "a",
        random_text(200, seed=1),
        "",
        "\0😀 é",
        random_text(30, seed=2),
        "a",
        "b" * 400,
    ]
    assert embedding.fingerprint_texts(pa.array(texts)).tolist() == [
        reference_fingerprint(text) for text in texts
    ]


def test_bounded_edit_distance_matches_reference():
    rng = random.Random(10)
    for _ in range(3_000):
        left, right = (
            "".join(rng.choices("ab", k=rng.randrange(11))) for _ in range(2)
        )
        limit = rng.randrange(7)
        assert embedding.is_within_edit_distance(left, right, limit) == (
            reference_edit_distance(left, right) <= limit
        )


def test_similarity_reflects_edited_fraction_of_full_text(spark):
    text = random_text(500, seed=1)
    long_text = random_text(12_000, seed=2)
    cases = [
        (None, "", 1.0, True),
        (text, text, 1.0, True),
        (text, "#" + text, 1.0, True),
        (text, text + "#" * 17, 1.0, True),
        (text, text + "#" * (len(text) // 18), 0.95, False),
        (text, text[:1_600] + random_text(500, seed=3)[1_600:], 0.5, False),
        (
            long_text,
            long_text[:52_000] + random_text(12_000, seed=4)[52_000:],
            0.67,
            False,
        ),
        (text, random_text(500, seed=5), 0.0, False),
        (text, None, 0.0, False),
    ]
    pairs_df = create_df(
        spark,
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "n long, a string, b string",
    )
    fingerprints_df = pairs_df.withColumns(
        {f"of_{name}": embedding.edit_fingerprint(F.col(name)) for name in "ab"}
    )
    columns = [F.col(name) for name in ("of_a", "of_b", "a", "b")]
    rows = sorted(
        fingerprints_df.select(
            "n",
            embedding.fingerprint_similarity(*columns[:2]),
            embedding.is_near_duplicate(*columns),
        ).collect()
    )
    assert [row[1] for row in rows] == pytest.approx(
        [case[2] for case in cases], abs=0.15
    )
    assert [row[2] for row in rows] == [case[3] for case in cases]


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 10_000])
def test_near_duplicate_groups_match_all_pairs_comparison(spark, chunk_bytes):
    edit_counts = list(enumerate([0, 0, 1, 2, 3, 40]))
    texts = [
        apply_random_edits(random_text(400, text_seed), num_edits, edit_seed)
        for text_seed in range(8)
        for edit_seed, num_edits in edit_counts
    ]
    texts += [texts[0] + "#" * 30]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if embedding.is_within_edit_distance(texts[a], texts[b], 16)
    ]
    rows = embedding.group_by_edit_distance(
        create_df(spark, enumerate(texts)), chunk_bytes=chunk_bytes, edit_share=0
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == reference_components(
        range(len(texts)), edges
    )


def test_edit_distance_threshold_scales_with_text_length(spark):
    texts = []
    for seed, (length, num_edits) in enumerate(
        [(4_000, 200), (4_000, 201), (300, 16), (300, 17)]
    ):
        # Simulate edits by overwriting the end of the text.
        text = random_text(length, seed)[:length]
        texts += [text, text[:-num_edits] + "#" * num_edits]
    rows = (
        embedding.group_by_edit_distance(create_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7]
    pairs_df = create_df(
        spark, zip(texts[::2], texts[1::2], strict=True), "a string, b string"
    )
    fingerprints_df = pairs_df.withColumns(
        {f"of_{name}": embedding.edit_fingerprint(F.col(name)) for name in "ab"}
    )
    result_df = fingerprints_df.select(
        embedding.is_near_duplicate(*map(F.col, ("of_a", "of_b", "a", "b")))
    )
    assert [row[0] for row in result_df.collect()] == [True, False, True, False]


def test_groups_null_empty_and_duplicate_rows(spark):
    docs_df = create_df(
        spark,
        [(2, None), (1, ""), (3, "same"), (3, "same"), (None, "same"), (None, "x")],
    )
    rows = embedding.group_by_edit_distance(with_conflicting_columns(docs_df)).collect()
    assert Counter((row.doc_id, row.component_id) for row in rows) == {
        (2, 1): 1,
        (1, 1): 1,
        (3, 3): 2,
        (None, 3): 1,
        (None, None): 1,
    }
    assert [row.fingerprint for row in rows if row.component_id == 1] == [
        [0] * embedding.NUM_WALKS
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert embedding.group_by_edit_distance(create_df(spark, [])).collect() == []
