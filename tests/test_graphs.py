"""Tests for connected components, PageRank and community detection."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from markbook.operators import page_rank as ranking
from markbook.operators.communities import detect_communities
from markbook.operators.components import connected_components
from markbook.operators.page_rank import page_rank
from markbook.plans.analyses_sql import SCHOOL_TRANSFERS
from markbook.plans.estimates import school_catchments, school_transfer_rank
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.rows import create_df, values

TRANSFERS_SQL = f"SELECT from_school, to_school, sum(student_count) FROM ({SCHOOL_TRANSFERS}) GROUP BY ALL"


def create_graph(spark, nodes, edges):
    return (
        create_df(spark, [(node,) for node in nodes], node="bigint"),
        create_df(spark, edges, source="bigint", target="bigint", weight="bigint"),
    )


def reference_pagerank(nodes, edges, damping):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), 1 - damping),
    ).tolist()


def modularity(membership, edges):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[membership[source]] += weight
        volumes[membership[target]] += weight
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if membership[source] == membership[target]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def reference_communities(edges):
    membership = {school: school for edge in edges for school in edge[:2]}
    while True:
        merges = [
            {
                node: membership[a] if label == membership[b] else label
                for node, label in membership.items()
            }
            for a, b, _ in edges
        ]
        best_merge = max(merges, key=lambda merged: modularity(merged, edges))
        if modularity(best_merge, edges) <= modularity(membership, edges):
            return membership
        membership = best_merge


def test_long_chains_and_hubs_each_form_one_component(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(200, 220)),
        (400, 400),
        (501, 500),
        (500, 501),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 220), 300]),
        (501, 500),
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, a="int", b="int")), expected
    )


def test_page_rank_solves_linear_system_without_broadcasts(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, nodes = Random(2), list(range(12))
    edges = [
        (*pair, rng.randint(1, 5))
        for pair in rng.sample([*permutations(range(9), 2)], 14)
    ] + [(3, 3, 2)]
    scores_df = page_rank(*create_graph(spark, nodes, edges), tolerance=1e-5)
    assert_same_rows(
        scores_df,
        zip(nodes, reference_pagerank(nodes, edges, 0.85), strict=True),
        tolerance=1e-4,
    )


def test_page_rank_converges_quickly_on_oscillating_star_graph(spark, monkeypatch):
    materialize_spy = Mock(wraps=ranking.materialize_and_measure)
    monkeypatch.setattr(ranking, "materialize_and_measure", materialize_spy)
    nodes = list(range(200))
    edges = [edge for leaf in nodes[1:-1] for edge in ((0, leaf, leaf), (leaf, 0, 1))]
    scores_df = page_rank(*create_graph(spark, nodes, edges))
    assert_same_rows(
        scores_df,
        zip(nodes, reference_pagerank(nodes, edges, 0.85), strict=True),
        tolerance=1e-7,
    )
    # Plain power iteration shrinks the oscillation only by the damping factor and would need 16 materializations.
    assert materialize_spy.call_count <= 3


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_transfer_rank_solves_linear_system(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    schools = [
        code for (code,) in query_duckdb(data_dir, "SELECT school_code FROM dim_school")
    ]
    edges = query_duckdb(data_dir, TRANSFERS_SQL)
    transfers_in, transfers_out = Counter(), Counter()
    for source, target, count in edges:
        transfers_out[source] += count
        transfers_in[target] += count
    scores = dict(zip(schools, reference_pagerank(schools, edges, 0.85), strict=True))
    expected = [
        (code, transfers_in[code], transfers_out[code], score)
        for code, score in scores.items()
    ]
    assert_same_rows(school_transfer_rank(spark, data_dir), expected, tolerance=1e-8)


def test_community_detection_recovers_planted_partition(spark):
    groups = [range(6), range(6, 12), range(12, 18)]
    edges = [
        (a, b, 3) for group in groups for a, b in permutations(group, 2) if a < b
    ] + [(0, 6, 1), (7, 12, 1)]
    nodes_by_community = defaultdict(list)
    for node, community in sorted(
        values(detect_communities(*create_graph(spark, range(19), edges)))
    ):
        nodes_by_community[community].append(node)
    assert sorted(nodes_by_community.values()) == [*map(list, groups), [18]]


def test_catchments_contain_most_transfers_and_approach_greedy_modularity(
    spark, medium_dir
):
    schools = school_catchments(spark, medium_dir).collect()
    membership = {school.school_code: school.catchment for school in schools}
    edges = query_duckdb(medium_dir, TRANSFERS_SQL)
    internal_transfers = sum(
        count
        for source, target, count in edges
        if membership[source] == membership[target]
    )
    assert [(len(schools),)] == query_duckdb(
        medium_dir, "SELECT count(*) FROM dim_school"
    )
    assert internal_transfers > sum(count for *_, count in edges) / 2
    assert modularity(membership, edges) >= 0.98 * modularity(
        reference_communities(edges), edges
    )
    assert internal_transfers == sum(
        {school.catchment: school.internal_transfers for school in schools}.values()
    )
