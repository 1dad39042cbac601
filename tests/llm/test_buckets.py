"""Tests for hot buckets: every edge between components is found, at a cost linear in bucket size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from markbook.llm.buckets import link_within_buckets, iter_tile_pairs
from tests.llm.corpus import reference_components

HOT_BUCKET_SIZE = 3_000
CHUNK_SIZE = 20


def test_hot_bucket_skips_redundant_comparisons_and_preserves_sparse_edges(spark):
    nodes = range(HOT_BUCKET_SIZE + 6)
    sparse_edges = [
        (17, HOT_BUCKET_SIZE),
        (HOT_BUCKET_SIZE, HOT_BUCKET_SIZE + 1),
        (HOT_BUCKET_SIZE + 2, HOT_BUCKET_SIZE + 3),
    ]
    sparse_edge_keys = [src * len(nodes) + dst for src, dst in sparse_edges]
    rows_compared = spark.sparkContext.accumulator(0)

    def compare(rows, union_find):
        rows_compared.add(len(rows))
        node_ids = rows["node"].to_numpy()
        for left, right in iter_tile_pairs(rows):
            is_edge = (node_ids[right] < HOT_BUCKET_SIZE) | np.isin(
                node_ids[left] * len(nodes) + node_ids[right], sparse_edge_keys
            )
            union_find.unite(left[is_edge], right[is_edge])

    members_df = spark.range(len(nodes)).selectExpr("0L AS bucket", "id AS node")
    edges = link_within_buckets(members_df, compare, CHUNK_SIZE, F.lit(1)).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, [*sparse_edges, *((0, node) for node in range(HOT_BUCKET_SIZE))]
    )
    # Building a tile for every pair of chunks would process each node 151 times.
    assert rows_compared.value < 4 * len(nodes)
