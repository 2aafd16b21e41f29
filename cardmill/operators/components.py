"""Connected components of a graph, in a number of iterations logarithmic in the size of the largest component."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    stack,
    xxhash64,
)

from cardmill.operators.groups import aggregate_by, with_group_aggregates
from cardmill.operators.joins import join_on
from cardmill.operators.shaping import project
from cardmill.operators.skew import HotKeys, find_hot_keys
from cardmill.running import run_concurrently
from cardmill.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another in the undirected, two-column ``edge_list``.

    The component id is an arbitrary node of the component. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): every node merges into the node with the lowest
    hash among itself and its neighbours, which shrinks any graph by a constant factor per iteration.
    """
    bidirectional = stack(lit(2), "one", "another", "another", "one").alias(
        "node", "other"
    )
    edges = _simplify_edges(edge_list.toDF("one", "another").select(bidirectional))
    components = project(edges, "node", component="node").limit(0)
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while not edges.isEmpty():
        leaders, hot_keys = run_concurrently(
            edges.sparkSession,
            partial(_elect_leaders, edges, seed=len(contractions)),
            partial(find_hot_keys, edges, "node"),
        )
        contractions.append((leaders, hot_keys))
        for _endpoint in ("node", "other"):
            edges = project(
                join_on(edges, leaders, "node", hot_left=hot_keys),
                node="other",
                other="leader",
            )
        edges = _simplify_edges(edges)

    for leaders, hot_keys in reversed(contractions):
        joined = join_on(
            leaders,
            components.withColumnRenamed("node", "leader"),
            "leader",
            "left",
            hot_left=hot_keys,
        )
        components = project(joined, "node", component=coalesce("component", "leader"))
    return components


def label_components(nodes: DataFrame, edge_list: DataFrame) -> DataFrame:
    """Label each node with its component's ``lowest`` node and ``size``. ``nodes`` is one column of distinct ids."""
    components = materialize(connected_components(edge_list))
    component_stats = with_group_aggregates(
        components, "component", lowest=F.min("node"), size=count("*")
    )
    joined = nodes.toDF("node").join(component_stats, "node", "left")
    return project(
        joined, "node", lowest=coalesce("lowest", "node"), size=coalesce("size", lit(1))
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("other")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = project(edges, "node", candidate=explode(array("node", "other")))
    leader = min_by("candidate", xxhash64(lit(seed), "candidate"))
    return materialize(aggregate_by(candidates, "node", leader=leader))
