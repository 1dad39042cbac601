"""Community detection on a weighted graph by parallel greedy modularity optimization.

At each level, every community selects the neighbour with the highest normalised modularity gain.
Mutually selected pairs merge, along with every community that selected either of them, so a hub
absorbs its leaf nodes in one iteration. The graph is then contracted for the next level, until no
merge increases modularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.joins import splittable_join
from markbook.operators.ordered import first_per_key
from markbook.scratch import materialize, materialize_and_measure


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a `community`, labelled by a member's id. `edges` has `source`, `target` and `weight`."""
    symmetric_edges = edges.unionByName(
        edges.selectExpr("target AS source", "source AS target", "weight")
    )
    graph, graph_metrics = materialize_and_measure(
        _sum_edge_weights(symmetric_edges), "community-graph", volume=F.sum("weight")
    )
    merges_by_level = []
    while graph_metrics["volume"]:
        best_partners, partner_metrics = materialize_and_measure(
            _find_best_partners(graph, graph_metrics["volume"]),
            "choices",
            count=F.count("*"),
        )
        if not partner_metrics["count"]:
            break
        merges = materialize(_select_merges(best_partners), "merges")
        graph = materialize(
            _sum_edge_weights(
                _relabel_communities(
                    _relabel_communities(graph, "source", merges), "target", merges
                )
            ),
            "community-graph",
        )
        merges_by_level.append(merges)

    assignments = nodes.select("node", F.col("node").alias("community"))
    for merges in merges_by_level:
        assignments = _relabel_communities(assignments, "community", merges)
    return assignments


def _find_best_partners(graph: DataFrame, total_volume: int) -> DataFrame:
    """Return each community's best merge partner among those with a positive modularity gain.

    The gain is scaled by its standard deviation under the null model (Noack and Rotta, 2009), which avoids
    a bias towards large communities. The ranking is symmetric, so at least one selection is mutual.
    """
    volumes = graph.groupBy("source").agg(F.sum("weight").cast("double"))
    expected_weight = F.col("source_volume") * F.col("target_volume") / total_volume
    gain = F.col("weight") - expected_weight
    candidates = (
        graph.filter("source != target")
        .transform(splittable_join, volumes.toDF("source", "source_volume"), ["source"])
        .transform(splittable_join, volumes.toDF("target", "target_volume"), ["target"])
        .filter(gain > 0)
    )
    ranking = [
        (gain / F.sqrt(expected_weight)).desc(),
        F.xxhash64("source").bitwiseXOR(F.xxhash64("target")),
        "target",
    ]
    return first_per_key(candidates, ["source"], ranking).select("source", "target")


def _select_merges(best_partners: DataFrame) -> DataFrame:
    """Return (`merged`, `survivor`) for each community whose best partner belongs to a mutual pair."""
    return (
        best_partners.toDF("merged", "partner")
        .join(best_partners.toDF("partner", "other"), "partner")
        .join(best_partners.toDF("other", "partner"), ["other", "partner"], "left_semi")
        .select("merged", F.least("partner", "other").alias("survivor"))
    )


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("merged", column), column, "left")
    return joined.withColumn(column, F.coalesce("survivor", column)).select(*df.columns)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
