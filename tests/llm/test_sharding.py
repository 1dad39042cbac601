"""Test hierarchical hash sharding: rows are distributed by weight, and layout changes move only the necessary rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from markbook.llm import queries
from markbook.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    uses_python_workers,
    stored,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

NUM_KEYS = 60_000


def count_shard_assignments(spark, *layouts):
    """Count the keys for each combination of shard assignments across the given layouts."""
    shard_cols = [
        shard_for_key(F.col("id"), layout).alias(f"layout{n}")
        for n, layout in enumerate(layouts)
    ]
    return {
        tuple(row[:-1]): row[-1]
        for row in spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distributes_keys_by_weight_across_in_service_shards(spark):
    layout = [
        Shard(0, "north", "a", 1),
        Shard(1, "north", "a", 3),
        Shard(2, "north", "b", 2),
        Shard(3, "north", "b", 9, in_service=False),
        Shard(7, "south", "a", 4),
        Shard(8, "west", "a", 5, in_service=False),
    ]
    key_fractions = {
        shard: count / NUM_KEYS
        for (shard,), count in count_shard_assignments(spark, layout).items()
    }
    assert key_fractions == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 7: 0.4}, abs=0.01)


@pytest.mark.parametrize("count", [1, 4, 11, 12, 14, 40])
def test_adding_shard_moves_keys_proportionally_and_only_to_new_shard(spark, count):
    assignment_counts = count_shard_assignments(
        spark, build_uniform_layout(count), build_uniform_layout(count + 1)
    )
    moved_counts = {
        pair: n for pair, n in assignment_counts.items() if pair[0] != pair[1]
    }
    assert set(moved_counts) == {(shard, count) for shard in range(count)}
    assert sum(moved_counts.values()) == pytest.approx(NUM_KEYS / (count + 1), rel=0.1)


def test_increasing_shard_weight_moves_keys_only_into_its_subtrees(spark):
    old_layout = build_uniform_layout(36)
    new_layout = [
        replace(shard, weight=3) if shard.number == 17 else shard
        for shard in old_layout
    ]
    moves = [
        (old_layout[old], old_layout[new])
        for old, new in count_shard_assignments(spark, old_layout, new_layout)
        if old != new
    ]
    assert moves
    for old, new in moves:
        assert new.region == old_layout[17].region
        assert old.region != new.region or new.rack == old_layout[17].rack
        assert old.rack != new.rack or new.number == 17


def test_null_and_duplicate_keys_get_unique_slots_regardless_of_partitioning(spark):
    input_rows = [(n % 50 or None, f"text {n}") for n in range(200)] + [
        (7, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, input_rows)).withColumn(
        "slot", F.lit("old")
    )
    sharded_dfs = [
        assign_shards(df, build_uniform_layout(5), tie_breakers=["text"])
        for df in (docs_df, docs_df.repartition(7))
    ]
    rows, repartitioned_rows = (df.collect() for df in sharded_dfs)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == 50
    assert_contiguous_slots(rows)
    assert preserves_conflicting_columns(rows)
    assert Counter(rows) == Counter(repartitioned_rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_df(spark, []), build_uniform_layout(3)).collect() == []


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a"), Shard(0, "r", "b")]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)


def test_written_shards_can_be_read_individually(spark, tmp_path):
    sharded_df = assign_shards(
        create_df(spark, [(n, "text") for n in range(60)]), build_uniform_layout(3)
    )
    write_shards(sharded_df, str(tmp_path / "shards"), slots_per_file=8)
    partition_df = spark.read.parquet(str(tmp_path / "shards/shard=1"))
    assert_same_rows(
        partition_df, sharded_df.filter("shard = 1").drop("shard").collect()
    )


def test_job_shards_all_documents_without_python_workers(spark, medium_dir):
    sharded_df = queries.shard_documents(spark, medium_dir)
    rows = sharded_df.collect()
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in stored(medium_dir, "documents")
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()],
    )
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)
    assert not uses_python_workers(sharded_df)
