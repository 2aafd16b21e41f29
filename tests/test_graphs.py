import random
from collections import defaultdict

import pytest

from cardmill.operators.components import connected_components
from cardmill.operators.reach import reach
from cardmill.scratch import materialize
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_edge_case_graph():
    """Return edges for a long shuffled path, a cycle, a hub and a random subgraph, plus duplicate, self-loop and null edges."""
    rng = random.Random(2)
    path = rng.sample(range(70), 70)
    return [
        *zip(path, path[1:]),
        *((100 + n, 100 + (n + 1) % 5) for n in range(5)),
        *((200, 201 + n) for n in range(90)),
        *((300 + n, 200) for n in range(40)),
        *((rng.randrange(400, 440), rng.randrange(400, 440)) for _ in range(45)),
        *[(500, 501), (500, 501), (600, 600), (601, None), (None, 602)],
    ]


def bfs_distances(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        if None not in (source, target) and source != target:
            adjacency[source].add(target)
    for start in list(adjacency):
        distances, queue = {start: 0}, [start]
        for node in queue:
            for neighbor in adjacency[node].difference(distances):
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
        yield start, distances


def test_connected_components_match_bfs(spark):
    edges = make_edge_case_graph()
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component[component].append(node)
    expected = {
        tuple(sorted(distances))
        for _, distances in bfs_distances(edges + [edge[::-1] for edge in edges])
    }
    assert sorted(
        tuple(sorted(nodes)) for nodes in nodes_by_component.values()
    ) == sorted(expected)


def make_connected_hubs(seed):
    """Return edges for four chained hub clusters, plus random edges that can bypass the hubs or form cycles."""
    rng = random.Random(seed)
    clusters = {hub: range(100 * hub, 100 * hub + 70) for hub in (1, 2, 3, 4)}
    nodes = [node for cluster in clusters.values() for node in cluster[:8]]
    return [
        *((hub, node) for hub, cluster in clusters.items() for node in cluster[3:]),
        *((cluster[0], hub) for hub, cluster in clusters.items()),
        *[(105, 2), (2, 3), (305, 400)],
        *((rng.choice(nodes), rng.choice(nodes)) for _ in range(15 * seed)),
    ]


@pytest.mark.parametrize(
    "links",
    [make_edge_case_graph(), make_connected_hubs(0), make_connected_hubs(3)],
    ids=["mixed", "row", "tangle"],
)
def test_reach_equals_a_search(spark, links):
    expected = [
        (
            start,
            list(distances.values()).count(1),
            len(distances) - 1,
            max(distances.values()),
        )
        for start, distances in bfs_distances(links)
    ]
    assert_same_rows(reach(make_df(spark, links, "a long, b long")), expected)


def test_reach_counts_ten_billion_hub_pairs_without_materializing_them(spark):
    spokes_df = spark.range(1, 100_001)
    reach_df = reach(
        spokes_df.selectExpr("id", "0L").union(spokes_df.selectExpr("0L", "id"))
    )
    distribution_df = reach_df.groupBy("direct", "reached", "steps").count()
    assert_same_rows(
        distribution_df, [(100_000, 100_000, 1, 1), (1, 100_000, 2, 100_000)]
    )


def test_reach_matches_bfs_on_well_connected_graph(spark):
    rng = random.Random(5)
    edges = [(node, rng.randrange(1_600)) for node in range(1_600) for _ in range(3)]
    test_reach_equals_a_search(spark, edges)


def test_reach_does_not_materialize_hub_pairs_when_most_edges_are_unrelated(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("cardmill.operators.reach.materialize", materialize_spy)
    spokes_df = spark.range(1, 3_001)
    disjoint_edges_df = spark.range(10_000, 210_000, 2).selectExpr("id", "id + 1")
    reach_df = reach(
        spokes_df.selectExpr("id", "0L")
        .union(spokes_df.selectExpr("0L", "-id"))
        .union(disjoint_edges_df)
    )
    distribution_df = reach_df.groupBy("direct", "reached", "steps").count()
    assert_same_rows(
        distribution_df,
        [(3_000, 3_000, 1, 1), (1, 3_001, 2, 3_000), (1, 1, 1, 100_000)],
    )
    assert sum(df.count() for df in materialized_dfs) < 3 * 106_000


def test_empty_graph_returns_empty_results(spark):
    edges_df = make_df(spark, [], "a long, b long")
    assert connected_components(edges_df).isEmpty()
    assert reach(edges_df).isEmpty()
