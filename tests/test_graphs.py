"""Tests comparing the graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import count, pairwise

import numpy as np
import pytest

from habitline.operators import graphs, skew
from habitline.operators.page_rank import page_rank
from habitline.plans import hosts
from habitline.plans.terms import with_common_ctes
from tests.comparing import query, rows

EDGE_SCHEMA = "source STRING, target STRING, weight BIGINT"


def reference_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(200):
        scores = scores @ transition_matrix
    return dict(zip(nodes, scores))


def reference_label_propagation(edges, seeds):
    labels, propagated = dict(seeds), {}
    for hops in count(1):
        votes = defaultdict(Counter)
        for a, b, weight in edges:
            for source, target in ((a, b), (b, a)):
                if source in labels and target not in labels:
                    votes[target][labels[source]] += weight
        if not votes:
            return propagated
        for node, label_weights in votes.items():
            labels[node] = min(
                (-weight, label) for label, weight in label_weights.items()
            )[1]
            propagated[node] = (labels[node], hops)


def test_pagerank_handles_hub_dangling_nodes_and_closed_cycles(spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(40)]
    edges += [(f"leaf{n}", "hub", 1) for n in range(20)] + [("leaf0", "", 500)]
    edges += [("", "x", 1), ("x", "y", 1), ("y", "", 1)]
    edges += [("p", "q", 3), ("q", "p", 1), ("r", "p", 1)]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    scores = dict(rows(page_rank(edges_df, edges_per_lane=7)))
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_host_pagerank_matches_reference(spark, small_dir):
    edges_sql = """
        SELECT referrer_host, host, count(DISTINCT uid)
        FROM clicks WHERE referrer_host <> host GROUP BY ALL
    """
    expected = reference_pagerank(query(small_dir, with_common_ctes(edges_sql)))
    assert dict(rows(hosts.host_rank(spark, small_dir))) == pytest.approx(
        expected, rel=1e-3
    )


def test_connected_components_handles_long_path_and_skewed_hubs(spark):
    path = random.Random(0).sample(range(100), 100)
    hubs = (500, 999_999)
    leaves = range(1000, 1000 + 2 * skew.MIN_HOT_ROWS)
    edges = [
        *pairwise(path),
        (400, 500),
        hubs,
        *[(hubs[leaf % 2], leaf) for leaf in leaves],
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source INT, target INT")
    )
    expected = dict.fromkeys(path, 0) | dict.fromkeys([400, *hubs, *leaves], 400)
    assert rows(components_df) == sorted(expected.items())


def test_label_propagation_sums_edge_weights_and_never_relabels(spark):
    seeds = [("a1", "a"), ("a2", "a"), ("b1", "b")]
    edges = [("a1", "sum", 2), ("sum", "a2", 2), ("b1", "sum", 3)]
    edges += [("a1", "tie", 1), ("b1", "tie", 1)]
    edges += [
        ("b1", "near", 1),
        ("near", "sum", 99),
        ("near", "far", 1),
        ("lost", "apart", 1),
    ]
    propagated_df = graphs.propagate_labels(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame(seeds, "node STRING, label STRING"),
    )
    assert rows(propagated_df) == [
        ("far", "b", 2),
        ("near", "b", 1),
        ("sum", "a", 1),
        ("tie", "a", 1),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_host_category_propagation_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges_sql = """
        SELECT least(host, referrer_host), greatest(host, referrer_host), count(DISTINCT uid)
        FROM clicks WHERE referrer_host <> host GROUP BY ALL
    """
    edges = query(data_dir, with_common_ctes(edges_sql))
    seeds = dict(
        query(data_dir, with_common_ctes("SELECT host, category FROM winners"))
    )
    propagated = reference_label_propagation(edges, seeds)
    unclassified_hosts = sorted(
        {host for edge in edges for host in edge[:2]} - seeds.keys()
    )
    assert rows(hosts.host_category_propagation(spark, data_dir)) == [
        (host, *propagated.get(host, (None, None))) for host in unclassified_hosts
    ]


def test_resolve_roots_handles_shallow_and_deep_trees(spark):
    rng = random.Random(8)
    parents, expected = {}, {}
    for node in range(3000):
        is_root = node == 0 or rng.random() < (0.4 if node < 1500 else 0.002)
        parents[node] = None if is_root else max(0, node - rng.randint(1, 4))
        root, depth = expected.get(parents[node], (node, -1))
        expected[node] = (root, depth + 1)
    assert max(depth for _, depth in expected.values()) > 2 ** (
        2 * graphs.STEPS_PER_PRUNE
    )
    forest_df = spark.createDataFrame(list(parents.items()), "node INT, parent INT")
    assert rows(graphs.resolve_roots(forest_df)) == [
        (node, *expected[node]) for node in parents
    ]
