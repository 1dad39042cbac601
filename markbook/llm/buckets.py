"""Cluster documents from candidate buckets without materializing each bucket's candidate pairs.

Buckets are split into tiles of bounded size. Each task compares the members of a tile and emits only a
spanning forest of the matching pairs. Connected components then merges the forests.

Oversized buckets take two passes. The first assigns each member to two random tiles, which connects most
of a large cluster of near-duplicates. The second skips comparisons within that largest component and
compares only the remaining members against the whole bucket. No edge between components is lost, and the
cost is proportional to the bucket size times the remaining members, rather than quadratic in the bucket size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.batches import release_memory
from markbook.llm.rows import materialize_lookup
from markbook.operators.components import connected_components
from markbook.operators.joins import splittable_join


class UnionFind:
    """Union-find over the nodes in a batch of rows. Methods take row indices, not node ids."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._node_of_row = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def roots(self, row_indices: np.ndarray | int) -> np.ndarray:
        """Return the root label of each row. Rows whose nodes are connected share a label."""
        return self._root[self._node_of_row[row_indices]]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each row in `left` with the corresponding row in `right`."""
        while (disconnected := self.roots(left) != self.roots(right)).any():
            left = left[disconnected]
            right = right[disconnected]
            pair_roots = self.roots(left), self.roots(right)
            np.minimum.at(self._root, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        non_root = self._root != np.arange(len(self._nodes))
        return pa.record_batch(
            {"node": self._nodes[non_root], "lower": self._nodes[self._root[non_root]]}
        )


def link_within_buckets(
    members: DataFrame,
    compare: Callable[[pa.Table, UnionFind], None],
    chunk_size: int,
    size: Column,
) -> DataFrame:
    """Return edges between the nodes that `compare` unions, given rows with bigint `bucket` and `node` columns.

    The edges form the same components as an all-pairs comparison within each bucket. A bucket is oversized if its
    total `size` exceeds `chunk_size`, and a tile holds at most about two chunks. `compare` receives complete
    tiles, sorted by `tile`, with the other columns of `members`. Note that `members` is scanned several times.
    """
    chunk_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(size) / chunk_size).alias("chunks")
    )
    oversized_buckets = materialize_lookup(
        chunk_counts.filter("chunks > 1"), "crowded-buckets"
    )
    chunk_id = F.pmod(F.xxhash64("bucket", "deal", "node"), F.col("chunks"))
    tiles = (
        members.join(oversized_buckets, "bucket", "left")
        .withColumn(
            "deal", F.explode_outer(F.when(F.isnotnull("chunks"), F.lit([0, 1])))
        )
        .withColumn("tile", F.xxhash64("bucket", "deal", chunk_id))
    )
    compare_cols = ["tile", *members.drop("bucket").columns]
    edges = _compute_spanning_edges(tiles.select(*compare_cols), compare)
    if oversized_buckets.isEmpty():
        return edges
    roots = connected_components(edges)
    oversized_members = (
        members.withColumn("size", size)
        .join(oversized_buckets, "bucket", "left_semi")
        .join(roots, "node", "left")
    )
    cross_group_tiles = _build_cross_group_tiles(
        oversized_members.withColumn("root", F.coalesce("root", "node")), chunk_size
    )
    return _compute_spanning_edges(
        cross_group_tiles.select(*compare_cols), compare
    ).union(roots.select("node", "root"))


def iter_tile_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs within each tile, batched by increasing row offset."""
    tile_ids = table["tile"].to_numpy()
    tile_end = np.searchsorted(tile_ids, tile_ids, side="right")
    left, offset = np.arange(len(tile_ids)), 1
    while len(left := left[left + offset < tile_end[left]]):
        yield left, left + offset
        offset += 1


def label_components(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each row with the representative row of its connected component.

    `docs` must be materialized and have `doc_id`, `row_key` and `node`. Adds `component_id`, the smallest
    `doc_id` in the component (nulls last), and `first_key`, the `row_key` of that row.
    """
    roots = connected_components(edges)
    docs_with_root = docs.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    min_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))
    representatives = docs_with_root.groupBy("root").agg(
        min_row["doc_id"].alias("component_id"), min_row["row_key"].alias("first_key")
    )
    return splittable_join(docs_with_root, representatives, ["root"]).drop("root")


def _build_cross_group_tiles(members: DataFrame, chunk_size: int) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest component (by `root`).

    The largest component and the remaining members are chunked separately, with the latter numbered first.
    """
    largest_component = F.max(F.struct("size", "root"))
    chunk_counts = (
        members.groupBy("bucket", "root")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            largest_component["root"].alias("bulk_root"),
            F.ceil(largest_component["size"] / chunk_size).alias("bulk_chunks"),
            F.ceil((F.sum("size") - largest_component["size"]) / chunk_size).alias(
                "rest_chunks"
            ),
        )
    )
    in_largest = F.col("root") == F.col("bulk_root")
    node_hash = F.xxhash64("node")
    bulk_chunks = F.col("bulk_chunks")
    rest_chunks = F.col("rest_chunks")
    chunk_id = F.when(
        in_largest, rest_chunks + F.pmod(node_hash, bulk_chunks)
    ).otherwise(F.pmod(node_hash, rest_chunks))
    num_paired_chunks = F.when(in_largest, rest_chunks).otherwise(
        rest_chunks + bulk_chunks
    )
    return (
        members.join(
            materialize_lookup(
                chunk_counts.filter("rest_chunks > 0"), "unsettled-buckets"
            ),
            "bucket",
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_chunks - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least(chunk_id, "other"), F.greatest(chunk_id, "other")
            ),
        )
    )


def _compute_spanning_edges(
    tiles: DataFrame, compare: Callable[[pa.Table, UnionFind], None]
) -> DataFrame:
    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_tiles(batches):
            forest = UnionFind(table["node"].to_numpy())
            compare(table, forest)
            yield forest.links()
        release_memory()

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_tiles.mapInArrow(
        build_spanning_forests, "node long, lower long"
    ).distinct()


def _align_batches_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        tile_ids = table["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start:
            yield table.slice(0, last_tile_start)
        pending = table.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
