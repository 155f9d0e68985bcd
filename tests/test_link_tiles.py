import random
from collections import Counter

import pytest

from tallyfold.operators import link_tiles
from tallyfold.operators.pagerank import pagerank
from tallyfold.sources.storage import materialize
from tests.support import assert_rows_equal, make_df, collect_rows


def make_bidirectional_edges(to_node_id):
    """Return weighted bidirectional edges for a graph with a hub node, random edges and one self-loop."""
    rng = random.Random(1)
    pairs = [(0, n) for n in range(1, 30)] + [
        rng.sample(range(30), 2) for _ in range(150)
    ]
    edges = [
        (to_node_id(a), to_node_id(b), 1 + (a + b) % 3)
        for pair in pairs
        for a, b in (pair, pair[::-1])
    ]
    return [*edges, (to_node_id(4), to_node_id(4), 2)]


@pytest.mark.parametrize(
    ("kind", "name", "blocks"), [("bigint", int, 3), ("string", str, 20)]
)
def test_tiled_flows_computes_weighted_neighbour_sums(spark, kind, name, blocks):
    edges = make_bidirectional_edges(name)
    node_values = {name(n): n - 7.5 for n in range(30)}
    expected = Counter()
    for node, target, weight in edges:
        expected[target] += weight * node_values[node]
    nodes = materialize(
        make_df(spark, f"node {kind}, probe double", node_values.items())
    )
    with link_tiles.tiled_flows(
        make_df(spark, f"node {kind}, target {kind}, weight int", edges), nodes, blocks
    ) as compute_flows:
        assert_rows_equal(compute_flows(nodes), expected.items())


def test_pagerank_avoids_edge_joins_on_large_graphs(spark, monkeypatch):
    edges = materialize(
        make_df(
            spark, "node int, target int, weight int", make_bidirectional_edges(int)
        )
    )
    join_based_ranks = collect_rows(pagerank(edges))
    monkeypatch.setattr(link_tiles, "_TILE_LINKS", 1)
    monkeypatch.delattr("tallyfold.operators.pagerank.repeated_lookup")
    assert_rows_equal(pagerank(edges), join_based_ranks)
