"""Test order-dependent operators against plain Python references, and check how they handle key skew."""

from __future__ import annotations

from itertools import groupby, pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from markbook.operators.keys import assign_keys
from markbook.operators.numbering import number_rows_per_key
from markbook.operators.ordered import mark_first, with_previous
from markbook.operators.runs import (
    SKEW_THRESHOLD_ROWS,
    RUN_KEY_COLUMNS,
    RUN_BLOCK_BITS,
    label_runs,
)
from markbook.operators.slices import compute_slice_boundaries, in_slice
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df, values

ORDER = ["day", "id"]
HOT_ROWS = 2 * SKEW_THRESHOLD_ROWS
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def events():
    """Sorted (key, day, id, flag) tuples. IDs span many blocks, and one day of the hot key has no flagged rows."""
    rng = Random(3)
    keys = (
        ["hot"] * HOT_ROWS
        + [f"key {rng.randrange(40)}" for _ in range(300)]
        + ["alone"]
    )
    block_edges = range(-8 << RUN_BLOCK_BITS, 8 << RUN_BLOCK_BITS, 2 << RUN_BLOCK_BITS)
    ids = rng.sample(
        [edge + offset for edge in block_edges for offset in range(-400, 400)],
        len(keys),
    )
    days = rng.choices(range(4), k=len(keys))
    return sorted(
        (*event, event[1] != 2 and rng.random() < 0.1)
        for event in zip(keys, days, ids, strict=True)
    )


@pytest.fixture(scope="module")
def rows(spark, events):
    return create_df(
        spark,
        Random(4).sample(events, len(events)),
        key="string",
        day="int",
        id="bigint",
        flag="boolean",
    )


def group_by_key(events):
    return [list(group) for _, group in groupby(events, itemgetter(0))]


def label_runs_by_key(df):
    return label_runs(
        df, df.groupBy("key").agg(F.count("*").alias("size")), ORDER, breaks="flag"
    )


@pytest.mark.parametrize("with_spans", [False, True])
def test_previous_row_is_found_across_blocks(rows, events, with_spans):
    spans = [F.col("day"), F.floor(F.col("day") / 2)] if with_spans else []
    expected = [
        (row[2], group[i - 1][2] if i else None)
        for group in group_by_key(events)
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        with_previous(rows, ["key"], ORDER, F.col("id"), "before", spans).select(
            "id", "before"
        ),
        expected,
    )


def test_previous_row_is_found_even_if_its_value_is_null(rows, events):
    expected = [
        (row[2], previous[2] if previous and previous[3] else None)
        for group in group_by_key(events)
        for previous, row in pairwise([None, *group])
    ]
    result_df = with_previous(
        rows, ["key"], ORDER, F.when(F.col("flag"), F.col("id")), "before"
    )
    assert_same_rows(result_df.select("id", "before"), expected)


def test_rows_are_numbered_within_each_key(rows, events):
    expected = [
        (row[2], number)
        for group in group_by_key(events)
        for number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        number_rows_per_key(rows, ["key"], ORDER, "number").select("id", "number"),
        expected,
    )


@pytest.mark.parametrize(("stored_keys", "first_key"), [([], 1), ([(3,), (90,)], 91)])
def test_surrogate_keys_start_after_max_stored_key(
    spark, configure, rows, events, stored_keys, first_key
):
    configure(NO_COALESCE_SETTINGS)
    sorted_events = sorted(events, key=itemgetter(1, 2))
    keyed_df = assign_keys(
        rows, create_df(spark, stored_keys, sk="bigint"), "sk", ORDER
    )
    assert_same_rows(
        keyed_df.select("id", "sk"),
        [(row[2], key) for key, row in enumerate(sorted_events, first_key)],
    )


def test_mark_first_flags_exactly_one_row_among_duplicates(rows, events):
    marked_df = mark_first(rows.union(rows), ["key"], ORDER, "first")
    assert marked_df.count() == 2 * len(events)
    assert_same_rows(
        marked_df.filter("first").drop("first"),
        [group[0] for group in group_by_key(events)],
    )


def test_runs_continue_across_blocks_and_days(rows, events):
    expected = []
    for group in group_by_key(events):
        runs = [
            list(run) for flagged, run in groupby(group, itemgetter(3)) if not flagged
        ]
        expected += [
            (run[0][0], run[0][2], len(run), run[-1] == group[-1]) for run in runs
        ]
    first_id = F.min_by("id", F.struct(*ORDER))
    runs_df = (
        label_runs_by_key(rows)
        .groupBy("key", *RUN_KEY_COLUMNS)
        .agg(first_id, F.sum("row_count"), F.bool_or("is_last"))
    )
    assert_same_rows(runs_df.drop(*RUN_KEY_COLUMNS), expected)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_previous(df, ["key"], ORDER, F.col("id"), "result"),
        lambda df: number_rows_per_key(df, ["key"], ORDER, "result"),
        lambda df: mark_first(df.repartition(32), ["key"], ORDER, "result"),
        lambda df: label_runs_by_key(df).withColumnRenamed("run_number", "result"),
    ],
    ids=["previous", "numbers", "first", "runs"],
)
def test_hot_key_is_spread_across_partitions_even_if_input_is_partitioned_by_key(
    configure, rows, operator
):
    configure(NO_COALESCE_SETTINGS)
    result_rows = values(
        operator(rows.repartition("key")).select(
            "key", "result", F.spark_partition_id()
        )
    )
    hot_partition_ids = [
        partition_id for key, _, partition_id in result_rows if key == "hot"
    ]
    assert (
        max(map(hot_partition_ids.count, set(hot_partition_ids)))
        < len(hot_partition_ids) / 2
    )


@pytest.mark.parametrize("count", [1, 3, 9])
def test_slices_are_ordered_and_cover_every_row_once(rows, events, count):
    day = F.col("day")
    boundaries = compute_slice_boundaries(rows, day, count)
    slices = [
        sorted(values(rows.filter(in_slice(day, boundaries, i)), "day"))
        for i in range(len(boundaries) + 1)
    ]
    assert len(slices) <= count
    assert [day for days in slices for day in days] == sorted(
        event[1] for event in events
    )
