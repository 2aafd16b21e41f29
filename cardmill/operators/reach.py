"""Count the nodes reachable from each node of a directed graph, and the distance to the farthest one.

Exact counts require the transitive closure. Two optimizations keep it far smaller than a list of node pairs:

- Nodes are indexed so that well-connected ones are adjacent, and reachable nodes are stored as 64-bit bitsets.
- A hub, such as a placeholder with thousands of incoming and outgoing edges, would pair every upstream node with
  every downstream node. Traversal therefore stops at hubs. Their downstream nodes are computed once, and only
  the counts are joined to each upstream node.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardmill.functions.columns import sum_counts
from cardmill.operators.groups import aggregate_by
from cardmill.operators.joins import join_dimension, join_on
from cardmill.operators.ordering import OrderedRows
from cardmill.operators.shaping import add_literal_columns, project, union_by_name
from cardmill.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot_key,
    salt_bucket_count,
)
from cardmill.running import run_concurrently
from cardmill.scratch import materialize
from cardmill.session import get_shuffle_partitions

BITSET_WIDTH = 64

# A node is a hub if its in-degree times its out-degree is at least this many times its total degree.
MIN_PAIRS_PER_HUB_LINK = 50

# Hubs are inlined in query plans, so their number is capped. The rest are traversed normally: still exact, but slower.
HUBS_PER_PARTITION = 8

# An iteration advances several hops at once if that joins at most this many times the rows that single hops would.
MAX_EXPANSION_COST = 1.5


def reach(links: DataFrame) -> DataFrame:
    """Count the ``direct`` neighbours and all ``reached`` nodes for each ``source`` in a two-column directed edge list.

    ``steps`` is the shortest-path distance to the farthest node. A node never counts as reaching itself.
    """
    links = materialize(
        links.toDF("source", "target").filter(col("source") != col("target")).distinct()
    )
    nodes, *endpoint_hot_keys = run_concurrently(
        links.sparkSession,
        partial(_index_nodes, links),
        *(partial(find_hot_keys, links, endpoint) for endpoint in links.columns),
    )
    for endpoint, hot_keys in zip(links.columns, endpoint_hot_keys):
        indexed = join_on(
            links,
            project(nodes, "number", **{endpoint: "node"}),
            endpoint,
            hot_left=hot_keys,
        )
        links = indexed.withColumn(endpoint, col("number")).drop("number")
    hubs = _find_hubs(nodes, {**endpoint_hot_keys[0], **endpoint_hot_keys[1]})
    bitsets = _build_reachability_bitsets(links, hubs)
    levels = project(bitsets, "source", "steps", nodes=bit_count("members"))
    if hubs:
        levels = aggregate_by(
            union_by_name(
                [levels, _hub_count_adjustments(_bitsets_to_paths(bitsets), hubs)]
            ),
            "source",
            "steps",
            nodes=F.sum("nodes"),
        )
    counts = aggregate_by(
        levels.filter(col("nodes") > 0),
        col("source").alias("number"),
        direct=sum_counts("nodes", where=col("steps") == 1),
        reached=sum_counts("nodes"),
        steps=F.max("steps"),
    )
    return counts.join(nodes, "number").select(
        col("node").alias("source"), "direct", "reached", "steps"
    )


def _index_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree (``links``), in-degree times out-degree (``pairs``) and index (``number``)."""
    endpoints = links.unpivot([], ["source", "target"], "end", "node")
    out_degree = count_if(col("end") == "source")
    in_degree = count_if(col("end") == "target")
    nodes = aggregate_by(
        endpoints, "node", pairs=out_degree.cast("double") * in_degree, links=count("*")
    )
    return OrderedRows(nodes, ["pairs", "node"]).numbered("number")


def _find_hubs(nodes: DataFrame, hot_keys: HotKeys) -> HotKeys:
    """Return the nodes that are hot keys or connect far more pairs than they have edges, keyed by hashed index."""
    is_hub = is_hot_key("node", hot_keys) | (
        col("pairs") >= MIN_PAIRS_PER_HUB_LINK * col("links")
    )
    hubs = project(
        nodes.filter(is_hub),
        "pairs",
        key=xxhash64("number"),
        pieces=salt_bucket_count(["node"], hot_keys),
    )
    max_hubs = HUBS_PER_PARTITION * get_shuffle_partitions(nodes.sparkSession)
    return {
        hub.key: hub.pieces
        for hub in hubs.orderBy(desc("pieces"), desc("pairs"), "key").take(max_hubs)
    }


def _build_reachability_bitsets(links: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return ``(source, block, steps, members)`` bitsets of the nodes at each distance, without crossing any hub.

    Once all shortest paths of up to n hops are known, the next ones are a known path followed by one of exactly n
    hops. Each iteration extends only the latter and materializes only newly reached nodes. Along chains it doubles
    n; where paths branch, and long ones would reach the same node repeatedly, it advances one hop.
    """
    block, bitmask = _block_and_bitmask("target")
    deltas = [
        materialize(
            aggregate_by(
                links,
                "source",
                block.alias("block"),
                steps=lit(1),
                members=bit_or(bitmask),
            )
        )
    ]
    depth, step_size = 1, 1
    while True:
        bitsets = union_by_name(deltas)
        frontier = _as_path_suffixes(
            deltas[-1].filter((col("steps") == depth) & ~is_hot_key("source", hubs))
        )
        prefixes = _as_path_prefixes(
            _bitsets_to_paths(bitsets.filter(col("steps") <= 2 * step_size)).filter(
                ~is_hot_key("target", hubs)
            )
        )
        step_size, prefix_hot_keys, frontier_hot_keys = run_concurrently(
            links.sparkSession,
            partial(_choose_step_size, prefixes, frontier),
            partial(find_hot_keys, prefixes, "via"),
            partial(find_hot_keys, frontier, "via"),
        )
        if not step_size:
            return bitsets
        prefixes = prefixes.filter(col("steps_before") <= step_size)
        joined = join_on(
            prefixes,
            frontier,
            "via",
            hot_left=prefix_hot_keys,
            hot_right=frontier_hot_keys,
        )
        extended = project(
            joined,
            "source",
            "block",
            "members",
            steps=col("steps_before") + col("steps"),
        )
        deltas.append(materialize(_exclude_visited(extended, bitsets)))
        depth += step_size


def _exclude_visited(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """Remove the source itself and any node reached in fewer hops from the candidate bitsets."""
    combined = union_by_name([candidates, add_literal_columns(visited, steps=0)])
    levels = aggregate_by(
        combined, "source", "block", "steps", members=bit_or("members")
    )
    preceding_levels = (
        Window.partitionBy("source", "block")
        .orderBy("steps")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    source_block, source_bit = _block_and_bitmask("source")
    source_mask = when(col("block") == source_block, source_bit).otherwise(0)
    visited_mask = coalesce(bit_or("members").over(preceding_levels), lit(0)).bitwiseOR(
        source_mask
    )
    unvisited = levels.withColumn(
        "members", col("members").bitwiseAND(bitwise_not(visited_mask))
    )
    return unvisited.filter((col("steps") > 0) & (col("members") != 0))


def _choose_step_size(lead_ins: DataFrame, frontier: DataFrame) -> int:
    """Choose how many hops to advance next, based on the resulting join size. Return 0 if no path can be extended."""
    length_bucket = ceil(log2("steps_before")).alias("octave")
    prefix_counts = aggregate_by(
        lead_ins, "via", length_bucket, arriving=count("*"), steps=F.max("steps_before")
    )
    joined_counts = prefix_counts.join(
        aggregate_by(frontier, "via", leaving=count("*")), "via"
    )
    join_size = F.sum(col("arriving").cast("double") * col("leaving"))
    costs = sorted(
        aggregate_by(
            joined_counts, "octave", steps=F.max("steps"), rows=join_size
        ).collect()
    )
    step_size, total_rows = 0, 0
    for cost in costs:
        total_rows += cost.rows
        if total_rows > MAX_EXPANSION_COST * cost.steps * costs[0].rows:
            break
        step_size = cost.steps
    return step_size


def _block_and_bitmask(node: str) -> tuple[Column, Column]:
    bit_index = (col(node) % BITSET_WIDTH).cast("int")
    return expr(f"{node} DIV {BITSET_WIDTH}"), call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index
    )


def _bitsets_to_paths(bitsets: DataFrame) -> DataFrame:
    """Explode bitsets into ``(source, target, steps)`` rows."""
    exploded = bitsets.withColumn(
        "place", explode(sequence(lit(0), lit(BITSET_WIDTH - 1)))
    )
    members = exploded.filter(bit_get("members", "place") == 1)
    return project(
        members, "source", "steps", target=col("block") * BITSET_WIDTH + col("place")
    )


def _shortest_paths_from_hubs(paths: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return the shortest paths that start at a hub, including those through other hubs."""
    paths = paths.filter(is_hot_key("source", hubs))
    for _ in range(math.ceil(math.log2(len(hubs)))):
        hub_to_hub = _as_path_prefixes(paths.filter(is_hot_key("target", hubs)))
        extended = _concat_paths(
            join_dimension(_as_path_suffixes(paths), hub_to_hub, "via")
        )
        paths = materialize(
            aggregate_by(
                union_by_name([paths, extended]),
                "source",
                "target",
                steps=F.min("steps"),
            )
        )
    return paths


def _hub_count_adjustments(paths: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return ``(source, steps, nodes)`` adjustments to each source's count per distance for paths through hubs.

    The ``gates`` column lists the few hubs a source reaches, each with its extra distance beyond the nearest hub.
    Sources with equal ``gates`` reach the same downstream nodes at the same distances from their nearest hub.
    """
    entry_hubs = transform(
        sort_array(collect_list(struct("target", "steps"))),
        lambda path: struct(
            path["target"].alias("via"),
            (path["steps"] - F.min("steps")).alias("detour"),
        ),
    )
    upstream = materialize(
        aggregate_by(
            paths.filter(is_hot_key("target", hubs)),
            "source",
            nearest=F.min("steps"),
            gates=entry_hubs,
        )
    )
    exploded_hubs = upstream.select("gates").distinct().select("gates", inline("gates"))
    hub_paths = join_dimension(
        _as_path_suffixes(_shortest_paths_from_hubs(paths, hubs)), exploded_hubs, "via"
    )
    downstream = materialize(
        aggregate_by(
            hub_paths, "gates", "target", further=F.min(col("detour") + col("steps"))
        )
    )
    distance_via_hub = col("nearest") + col("further")
    added_counts = join_dimension(
        upstream,
        aggregate_by(downstream, "gates", "further", nodes=count("*")),
        "gates",
    )

    # These counts can include the source itself and nodes it also reaches without a hub. Subtract the longer path.
    self_paths = project(upstream, "source", target="source", steps=lit(0))
    hub_free_paths = join_on(
        union_by_name([paths, self_paths]), upstream, "source", hot_left=hubs
    )
    double_counted = join_on(
        hub_free_paths,
        downstream,
        ["gates", "target"],
        hot_left=find_hot_keys(hub_free_paths, "gates", "target"),
    )
    return union_by_name(
        [
            project(added_counts, "source", "nodes", steps=distance_via_hub),
            project(
                double_counted,
                "source",
                nodes=lit(-1),
                steps=greatest("steps", distance_via_hub),
            ),
        ]
    )


def _as_path_prefixes(paths: DataFrame) -> DataFrame:
    return project(paths, "source", via="target", steps_before="steps")


def _as_path_suffixes(paths: DataFrame) -> DataFrame:
    return paths.withColumnRenamed("source", "via")


def _concat_paths(joined: DataFrame) -> DataFrame:
    extended = project(
        joined, "source", "target", steps=col("steps_before") + col("steps")
    )
    return extended.filter(col("source") != col("target"))
