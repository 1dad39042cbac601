"""Test the sliding-window search against a pure-Python reference, using synthetic benchmark items."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from markbook.llm import queries, queries_sql
from markbook.llm.decontamination import (
    MatchOptions,
    drop_contaminated,
    find_benchmark_passages,
    flag_contamination,
    joins_within_radius,
    window_fingerprints,
)
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import query_duckdb

ITEMS_SCHEMA = "item_id long, text string"


def reference_similarities(docs, items):
    def shingles(tokens):
        return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}

    item_counts = Counter(shingle for item in items for shingle in shingles(item))
    best_scores = {}
    for item_id, item in enumerate(items):
        weights = {shingle: 1 / item_counts[shingle] for shingle in shingles(item)}
        for doc_id, doc in enumerate(docs):
            for start in (
                range(1 - len(item), len(doc)) if shingles(doc) & weights.keys() else ()
            ):
                window_shingles = shingles(doc[max(start, 0) : start + len(item)])
                shared_weight = sum(
                    weights.get(shingle, 0) for shingle in window_shingles
                )
                similarity = shared_weight / (
                    sum(weights.values()) + len(window_shingles - weights.keys())
                )
                if similarity >= best_scores.get((doc_id, item_id), 0.8):
                    best_scores[doc_id, item_id] = similarity
    return best_scores


@pytest.mark.parametrize("widest", [12, 63])
def test_adder_tree_computes_bitwise_majority(spark, widest):
    rng = random.Random(5)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)]
    windows = [
        (hashes, start, width) for width in range(1, widest + 1) for start in (0, 7)
    ]
    result_df = window_fingerprints(
        spark.createDataFrame(windows, "hashes array<long>, start int, width int"),
        widest,
    )
    for start, width, fingerprint in result_df.collect():
        votes = [
            sum(value >> bit & 1 for value in hashes[start : start + width])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > width
        )


@pytest.mark.parametrize(
    "options", [MatchOptions(), MatchOptions(radius=5, blocks=3, index_rows=50)]
)
def test_index_returns_exactly_the_fingerprints_within_hamming_radius(spark, options):
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), n % 12) for n in range(1_200)]
    probes = [
        (n, 9, (centre ^ sum(1 << bit for bit in bits)) - 2**63)
        for n, bits in enumerate(bit_flips)
    ]
    index_df = create_df(
        spark,
        [(1, 9, centre - 2**63), (2, 10, centre - 2**63)],
        "item long, width long, fingerprint long",
    )
    joined_dfs = joins_within_radius(
        create_df(spark, probes, "probe long, width long, fingerprint long"),
        index_df,
        options,
    )
    expected = {
        (n, 1) for n, bits in enumerate(bit_flips) if len(bits) <= options.radius
    }
    assert {
        (row.probe, row.item) for df in joined_dfs for row in df.collect()
    } == expected


def test_finds_copies_at_any_length_and_offset(spark):
    items = {length: words(length, seed=length) for length in [*range(5, 82), 400]}
    docs, expected = [], []
    for length, item in items.items():
        for prefix_len, suffix_len in (
            (0, 0),
            (length % 17, 3),
            (length * 7 % 16, 0),
            (1, 40),
        ):
            copy = ", ".join(item).upper() if suffix_len else "\n".join(item)
            expected.append((len(docs), length, prefix_len, 1.0))
            docs.append(
                (
                    len(docs),
                    f"{random_text(prefix_len, seed=1000)} {copy} {random_text(suffix_len, seed=1001)}",
                )
            )
    benchmark_df = create_df(
        spark,
        [(length, " ".join(item)) for length, item in items.items()],
        ITEMS_SCHEMA,
    )
    passages_df = find_benchmark_passages(create_df(spark, docs), benchmark_df).drop(
        "row_key"
    )
    assert sorted(map(tuple, passages_df.collect())) == expected


def test_search_matches_brute_force_on_edited_and_truncated_copies(spark):
    items = [words(length, seed=length) for length in (24, 9, 15, 49, 59, 104)]
    items += [words(30, seed=1) + words(8, seed) for seed in (2, 3)] + [
        words(7, seed=4) * 4
    ]
    docs = []
    for item in items:
        # Apply synthetic truncations and edits to each item.
        middle, trim_len = len(item) // 2, len(item) // 8
        copies = [
            item[:-trim_len],
            item[trim_len:],
            [word if i % 35 < 34 else "changed" for i, word in enumerate(item)],
        ]
        copies += [
            item[:middle] + edit + item[middle + 1 :]
            for edit in ([], ["changed"], ["added", item[middle]])
        ]
        for copy, prefix_len, suffix_len in product(copies, range(36), (0, 6)):
            docs.append(
                words(prefix_len, seed=1000) + copy + words(suffix_len, seed=1001)
            )
    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    rows = find_benchmark_passages(
        create_df(spark, enumerate(map(" ".join, docs))), benchmark_df
    ).collect()
    expected = reference_similarities(docs, items)
    assert expected[docs.index(words(33, seed=1000) + items[0][:21]), 0] == 17 / 20
    assert len(rows) == len(expected)
    assert {(row.doc_id, row.item_id): row.similarity for row in rows} == pytest.approx(
        expected
    )


def test_filters_matches_by_weighted_similarity(spark):
    item = words(104, seed=1)
    instruction = words(64, seed=2)
    questions = [instruction + words(10, seed) for seed in (3, 4)]
    docs = [
        (1, " ".join([*item[:90], "changed", *item[91:]])),
        (2, " ".join(item[:70] + words(40, seed=5))),
        (3, " ".join(item[10:])),
        (4, " ".join(instruction + words(10, seed=6))),
        (5, " ".join(words(9, seed=8) + questions[0][:-1] + words(9, seed=7))),
        (6, " ".join(reversed(item))),
    ]
    benchmark_df = create_df(
        spark,
        [(n, " ".join(tokens)) for n, tokens in enumerate([item, *questions])],
        ITEMS_SCHEMA,
    )
    rows = find_benchmark_passages(
        create_df(spark, docs), benchmark_df, MatchOptions(index_rows=4_000)
    ).collect()
    assert len(rows) == 3
    actual = {(row.doc_id, row.item_id): row.similarity for row in rows}
    assert actual == pytest.approx(
        {(1, 0): 95 / 105, (3, 0): 90 / 100, (5, 1): (30 + 9) / (30 + 10 + 1)}
    )


def test_filters_null_duplicate_and_long_rows_independently(spark):
    item = random_text(20, seed=1)
    benchmark_df = create_df(
        spark,
        [(3, item), (2, item), (2, item), (4, None), (5, ""), (6, "too few words")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too few words"),
        (3, "too few words"),
        (None, random_text(30, seed=2)),
    ]
    contaminated_rows = [
        (3, item),
        (3, item),
        (None, item),
        (4, f"{random_text(60_000, seed=3)} {item}"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, clean_rows + contaminated_rows))
    rows = drop_contaminated(docs_df, with_conflicting_columns(benchmark_df)).collect()
    assert Counter(row[:2] for row in rows) == Counter(clean_rows)
    assert preserves_conflicting_columns(rows)


def test_empty_inputs_report_no_contamination(spark):
    text = random_text(20, seed=1)
    assert flag_contamination(
        create_df(spark, [(1, text)]), create_df(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, False, [], 0.0)]
    assert (
        flag_contamination(
            create_df(spark, []), create_df(spark, [(None, text)], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    rows = queries.find_contamination(spark, medium_dir).collect()
    expected = sorted(query_duckdb(medium_dir, queries_sql.BENCHMARK_MATCHES_SQL))
    assert expected
    assert (
        sorted((row.doc_id, item_id) for row in rows for item_id in row.item_ids)
        == expected
    )
    assert {row.doc_id for row in rows if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
    assert [(len(rows),)] == query_duckdb(medium_dir, "SELECT count(*) FROM documents")
