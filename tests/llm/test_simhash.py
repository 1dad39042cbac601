"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from markbook.llm import queries, simhash
from markbook.llm.simhash import (
    SimHashOptions,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    reference_components,
    create_df,
    preserves_conflicting_columns,
    random_text,
    stored,
    with_conflicting_columns,
    measure_peak_memory,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_near_duplicate_pairs(fingerprints):
    items = fingerprints.items()
    return [
        (a, b)
        for a, left in items
        for b, right in items
        if a < b and ((left ^ right) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("stretch_bytes", [1, 7, 50])
def test_fingerprint_is_independent_of_text_chunk_boundaries(
    monkeypatch, stretch_bytes
):
    monkeypatch.setattr(simhash, "STRETCH_BYTES", stretch_bytes)
    rng = random.Random(8)
    for size in range(120):
        text = "".join(rng.choices("abCÉé \t\n\x0b\x1c\xa0", k=size))
        assert simhash.fingerprint_of(text.encode(), 4) % 2**64 == reference_simhash(
            text
        )


def test_fingerprint_peak_memory_is_below_input_size_for_long_text():
    text = f"{random_text(1_000, seed=1)} " * 300
    _, peak = measure_peak_memory(simhash.fingerprint_of, text.encode(), 4)
    assert peak < len(text)


def test_job_matches_brute_force_reference(spark, medium_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in stored(medium_dir, "documents")
    }
    groups = reference_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.group_near_duplicates(spark, medium_dir).collect())
    ) == sorted(expected)
    assert len(set(groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    "options", [SimHashOptions(), SimHashOptions(key_blocks=1, chunk_size=16)]
)
def test_components_match_reference_with_skewed_buckets(spark, configure, options):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(4)
    values = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            for _ in range(250)
        }
    signed = {value - 2**63: value - 2**63 for value in values}
    edges = hamming_links(
        create_df(spark, [(value,) for value in signed], "node long"), options
    ).collect()
    expected = reference_components(signed, reference_near_duplicate_pairs(signed))
    assert reference_components(signed, edges) == expected
    assert 4 < len(set(expected.values())) < 0.8 * len(signed)


EDGE_CASE_ROWS = [
    (5, None),
    (4, ""),
    (6, " \t\x0b\n"),
    (7, "Two  WORDS"),
    (7, "Two  WORDS"),
    (None, "two words"),
    (8, "Éa\xa0b"),
    (8, random_text(40_000, seed=1)),
    (9, random_text(40_000, seed=1) + " and more"),
    (None, "only a null id has this text"),
    (None, "only a null id has this text"),
]


def test_assigns_group_to_every_edge_case_row(spark):
    rows = near_duplicate_groups(
        with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    ).collect()
    groups = [4, 4, 4, 7, 7, 7, 8, 8, 8, None, None]
    expected = [
        (doc_id, reference_simhash(text), group)
        for (doc_id, text), group in zip(EDGE_CASE_ROWS, groups, strict=True)
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        EDGE_CASE_ROWS[index] for index in (1, 3, 6, 7, 9)
    )
    assert preserves_conflicting_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []
