"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the path length, and the number of edges never
increases. Each edge is represented as a `node` and its `lower` neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.joins import splittable_join
from markbook.scratch import materialize, materialize_and_measure


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = pairs.columns
    links = pairs.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    ).filter("node != lower")
    links = materialize(links, "links")
    while True:
        moved_count = 0
        for step in (_large_star, _small_star):
            updated_links, metrics = materialize_and_measure(
                step(links), "links", moved=F.count_if("moved")
            )
            links = updated_links.drop("moved")
            moved_count = moved_count + metrics["moved"]
        if not moved_count:
            return links.withColumnRenamed("lower", "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `lower` endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "lower")
    return splittable_join(links, min_neighbours, ["lower"], "left").select(
        "node",
        F.coalesce("lowest", "lower").alias("lower"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    is_moved = F.col("lower") != F.col("lowest")
    return (
        splittable_join(links, _find_min_neighbours(links), ["node"])
        .groupBy(F.when(is_moved, F.col("lower")).otherwise(F.col("node")), "lowest")
        .agg(F.bool_or(is_moved))
        .toDF("node", "lower", "moved")
    )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("lowest"))
