import random
from collections import defaultdict, deque
from unittest.mock import patch

import pytest

from tagflow.operators import graph
from tagflow.operators.graph import connected_components, descendants
from tagflow.session import settings
from tests.helpers import assert_rows_equal, table


@pytest.fixture(scope="module")
def links():
    rng = random.Random(1)
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [("hub", f"spoke{n}") for n in range(200)]
    random_edges = [
        (f"t{rng.randrange(60)}", f"t{rng.randrange(60)}") for _ in range(60)
    ]
    rootless_cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("z", "tail")]
    rooted_cycle = [("source", "p"), ("p", "q"), ("q", "p"), ("source", "p")]
    shortcuts = [("chain0", "chain200"), ("chain250", "chain100")]
    special_cases = [("self", "self"), (None, "orphan"), ("barren", None), ("Æ", "🙂")]
    all_edges = (
        chain
        + star
        + random_edges
        + rootless_cycle
        + rooted_cycle
        + shortcuts
        + special_cases
    )
    return rng.sample(all_edges, len(all_edges))


def get_valid_edges(edges):
    return {(src, dst) for src, dst in edges if src and dst and src != dst}


def compute_shortest_distances(start, edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def test_connected_components_match_bfs_from_every_node(spark, links):
    undirected_edges = get_valid_edges(links) | {
        (dst, src) for src, dst in get_valid_edges(links)
    }
    components = {
        node: compute_shortest_distances(node, undirected_edges)
        for node, _ in undirected_edges
    }
    edges_df = table(spark, "parent string, child string", links)
    # Use small Arrow batches so that components span many batches, as they do in a large table.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result_df = connected_components(edges_df)
    assert_rows_equal(
        result_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_descendants_match_bfs_from_every_root(spark, links):
    edges = get_valid_edges(links)
    roots = {src for src, _ in edges} - {dst for _, dst in edges}
    expected = [
        (root, *node_depth)
        for root in roots
        for node_depth in compute_shortest_distances(root, edges).items()
        if node_depth[1]
    ]
    assert_rows_equal(
        descendants(table(spark, "parent string, child string", links)), expected
    )


@pytest.mark.parametrize(
    ("blends", "growth"), [(200, 8), (6, 0)], ids=["doubling", "single steps"]
)
def test_descendants_of_diamond_chain_converge_in_few_iterations(
    spark, monkeypatch, blends, growth
):
    edges = [(f"b{n}", f"{branch}{n}") for n in range(blends) for branch in "xy"]
    edges += [(f"{branch}{n}", f"b{n + 1}") for n in range(blends) for branch in "xy"]
    monkeypatch.setattr(graph, "_JUMP_GROWTH", growth)
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        result_df = descendants(table(spark, "parent string, child string", edges))
    assert materialize_spy.call_count < 30
    assert_rows_equal(
        result_df,
        [
            ("b0", *node_depth)
            for node_depth in compute_shortest_distances("b0", edges).items()
            if node_depth[1]
        ],
    )
