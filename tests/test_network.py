"""Test graph algorithms on topologies that are rare in the catalogue: long chains, cycles and hubs."""

from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from starlens.network import distances
from starlens.network.components import connected_components
from starlens.network.distances import compute_hop_distances
from starlens.network.hierarchy import find_roots, title_root_parents
from starlens.network.influence import compute_person_scores
from starlens.sources.scratch import materialize
from tests.comparison import get_max_partition_share, collect_rows
from tests.tables import (
    NO_SKEW_MITIGATION_CONF,
    columns,
    settings,
    make_source_tables,
    title,
)


def pairs(spark, rows, *column_names):
    return columns(spark, **dict(zip(column_names, zip(*rows))))


def test_long_chain_and_hub_each_form_one_component(spark):
    chain, spokes = range(600), range(1001, 4000)
    edges = [*pairwise(chain), *((1000, spoke) for spoke in spokes), (-1, -2)]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(pairs(spark, edges, "a", "b"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        [*chain],
        [1000, *spokes],
    ]


def test_hop_distances_are_measured_from_nearest_source(spark):
    ring = [(person % 9, title) for title in range(9) for person in (title, title + 1)]
    edges = materialize(pairs(spark, [*ring, (50, 50)], "person", "title"))
    actual = dict(
        collect_rows(compute_hop_distances(edges, columns(spark, person=[0, 2, 99])))
    )
    assert actual == {0: 0, 1: 1, 2: 0, 3: 1, 4: 2, 5: 3, 6: 3, 7: 2, 8: 1, 99: 0}


def test_bfs_over_long_chain_with_large_hub_needs_few_scans(spark, monkeypatch):
    chain_edges = [
        (person, title) for title in range(120) for person in (title, title + 1)
    ]
    hub_edges = [(person, 60) for person in range(1000, 4000)]
    step_spy = Mock(wraps=distances._step)
    monkeypatch.setattr(distances, "_step", step_spy)
    monkeypatch.setattr(distances, "MAX_PARTS", 4)
    edges = materialize(pairs(spark, chain_edges + hub_edges, "person", "title"))
    actual = sorted(
        collect_rows(compute_hop_distances(edges, columns(spark, person=[0])))
    )
    assert actual == [
        *zip(range(121), range(121)),
        *((person, 61) for person, _ in hub_edges),
    ]
    assert step_spy.call_count < 10


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_person_scores_match_synchronous_pagerank(spark, iterations):
    edges = sorted(
        {(0, title) for title in range(600)} | {(n % 7, n % 11) for n in range(40)}
    )
    adjacency = np.zeros((607, 607))
    for person, title in edges:
        adjacency[person, 7 + title] = adjacency[7 + title, person] = 1
    expected = np.full(607, 1 / 607)
    for _ in range(iterations):
        expected = 0.15 / 607 + 0.85 * adjacency @ (expected / adjacency.sum(axis=0))

    graph = materialize(pairs(spark, edges, "person", "title"))
    scores_df = compute_person_scores(graph, iterations).orderBy("person")
    assert [score for (score,) in collect_rows(scores_df, "score")] == pytest.approx(
        expected[:7], rel=1e-12
    )


def test_find_roots_resolves_long_chains_and_reports_cycles(spark):
    chain = [(node + 1, node) for node in range(100)]
    cycles = [
        (200, 200),
        (301, 302),
        (302, 303),
        (303, 301),
        *pairwise(range(320, 302, -1)),
    ]
    resolved_df, cyclic_df = find_roots(
        pairs(spark, chain + cycles, "node", "ancestor")
    )
    assert sorted(collect_rows(resolved_df)) == [
        (node, 0, node) for node in range(1, 101)
    ]
    assert sorted(collect_rows(cyclic_df)) == sorted((node,) for node, _ in cycles)


def test_root_with_many_descendants_does_not_skew_partitions(spark):
    inner_edges = [(f"inner{n}", "root") for n in range(1000)]
    leaf_edges = [(f"leaf{n}", f"inner{n % 1000}") for n in range(30_000)]
    sources = make_source_tables(
        spark, episode=inner_edges + leaf_edges, title_basics=[title("root")]
    )
    with settings(spark, NO_SKEW_MITIGATION_CONF):
        assert (
            get_max_partition_share(title_root_parents(sources).filter("root_known"))
            < 0.25
        )
