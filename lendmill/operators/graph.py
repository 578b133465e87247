"""Graph algorithms over an edge table (``src`` to ``dst``), processing many independent graphs at once.

The ``graph`` column identifies each graph. Edges must connect two distinct, non-null nodes. Every iteration is
materialized to the shared workspace, so query plans stay short and a lost executor costs at most one iteration. The
traversals cover multiple hops per iteration, which keeps long paths efficient.

Per-node aggregates are also materialized before they are joined to the edges. Spark splits the skewed partition of a
high-degree node only if both sides of the join come directly from a shuffle, which an aggregate on the join key does
not.

Cycle detection forces sort-merge joins. Otherwise, Spark would broadcast every intermediate table whose files are
small, collecting it on the driver in each iteration.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.operators.relational import BROADCAST_ROW_LIMIT, union_all
from lendmill.workspace import materialize, materialize_and_test

NODE_KEYS = ["graph", "node"]


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint, with the ``node``, its ``neighbour``, and an ``outgoing`` flag."""
    return edges.selectExpr(
        "graph",
        "stack(2, src, dst, true, dst, src, false) as (node, neighbour, outgoing)",
    )


def _join_endpoint_values(edges: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    """Inner join both edge endpoints to ``nodes``, adding their ``value`` as ``at_src`` and ``at_dst``."""
    for endpoint in ("src", "dst"):
        endpoint_values = nodes.selectExpr(
            "graph", f"node as {endpoint}", f"{value} as at_{endpoint}"
        )
        edges = edges.join(endpoint_values.hint("merge"), ["graph", endpoint])
    return edges


def with_component_summary(members: DataFrame) -> DataFrame:
    """Replace each node's arbitrary ``component`` label with that component's ``smallest`` node and ``size``."""
    group_keys = ["graph", "component"]
    members = materialize(members)
    summaries = materialize(
        members.groupBy(*group_keys).agg(
            F.expr("min(node) as smallest"), F.expr("count(*) as size")
        )
    )
    return members.join(summaries.hint("merge"), group_keys).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every ``node``, treating edges as undirected.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash
    among itself and its neighbours. This shrinks every component by a constant factor, regardless of its topology.
    """
    mappings = []
    edges, has_edges = materialize(edges), True
    while has_edges:
        component_expr = f"min(least({_random_order_key('node', len(mappings))}, {_random_order_key('neighbour', len(mappings))})).node as component"
        mappings.append(
            materialize(
                to_bidirectional_edges(edges)
                .groupBy(*NODE_KEYS)
                .agg(F.expr(component_expr))
            )
        )
        contracted = (
            _join_endpoint_values(edges, mappings[-1], "component")
            .filter("at_src != at_dst")
            .selectExpr(
                "graph",
                "least(at_src, at_dst) as src",
                "greatest(at_src, at_dst) as dst",
            )
        )
        edges, has_edges = materialize_and_test(
            contracted.distinct(), F.lit(True), replaces=edges
        )

    members = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = members.selectExpr(
            "graph", "node as component", "component as merged_into"
        )
        members = mapping.join(next_mapping, ["graph", "component"], "left").selectExpr(
            *NODE_KEYS, "coalesce(merged_into, component) as component"
        )
    return members


def _random_order_key(node: str, seed: int) -> str:
    """Build a SQL sort key that orders nodes pseudo-randomly, with a different order for each seed."""
    return f"struct(xxhash64({seed}, {node}) as ticket, {node} as node)"


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` of every ``node`` on a cycle; some other nodes may also appear.

    Two nodes share a component if they are mutually reachable. Uses divide and conquer: edges that cannot be on a cycle
    are trimmed, and each node is labelled with its minimum ancestor and descendant. If these are the same node, it
    identifies the component. All nodes on a cycle have the same label pair, so only edges whose endpoints have matching
    pairs are kept for the next iteration. Nodes are first assigned numeric IDs, unique across graphs, to reduce the
    shuffle size of every iteration.
    """
    edges = materialize(edges.select("graph", "src", "dst").distinct())
    nodes = materialize(
        _nodes_with_in_and_out_edges(edges).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    indexed_edges = _join_endpoint_values(edges, nodes, "id").selectExpr(
        "0 as graph", "at_src as src", "at_dst as dst"
    )
    members = _split_into_components(
        materialize(indexed_edges, replaces=edges)
    ).selectExpr("node as id", "component")
    return nodes.join(members.hint("merge"), "id").select(*NODE_KEYS, "component")


def _nodes_with_in_and_out_edges(edges: DataFrame) -> DataFrame:
    """Return the nodes that have both an incoming and an outgoing edge."""
    nodes = (
        to_bidirectional_edges(edges)
        .groupBy(*NODE_KEYS)
        .agg(F.expr("min(outgoing) != max(outgoing) as passable"))
    )
    return nodes.filter("passable")


def _split_into_components(edges: DataFrame) -> DataFrame:
    """Extract strongly connected components from a materialized edge table until no unresolved edges remain."""
    components = []
    for iteration in itertools.count():
        adjacency = materialize(
            to_bidirectional_edges(
                _join_endpoint_values(
                    edges, materialize(_nodes_with_in_and_out_edges(edges)), "passable"
                )
            )
        )
        labels = materialize(
            _min_reachable_labels(adjacency, iteration), replaces=adjacency
        )
        components.append(
            labels.filter("ancestor = descendant").selectExpr(
                *NODE_KEYS, "ancestor as component"
            )
        )
        labelled_edges = _join_endpoint_values(
            edges,
            labels.filter("ancestor != descendant"),
            "struct(ancestor, descendant)",
        )
        unresolved_edges = labelled_edges.filter("at_src = at_dst").select(
            "graph", "src", "dst"
        )
        edges, has_edges = materialize_and_test(
            unresolved_edges, F.lit(True), replaces=edges
        )
        if not has_edges:
            return union_all(components)


def _min_reachable_labels(steps: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum ``ancestor`` and ``descendant``, including itself, in the seeded random order.

    ``steps`` is the output of ``to_bidirectional_edges``. Each node takes labels from both its neighbours and its
    current minimum node (pointer jumping), which speeds up convergence on long paths.
    """
    label_keys = [*NODE_KEYS, "outgoing"]
    labels = materialize(
        steps.selectExpr(
            *label_keys, f"{_random_order_key('node', seed)} as lowest"
        ).distinct()
    )
    improved = True
    while improved:
        links = steps.unionByName(
            labels.selectExpr(*label_keys, "lowest.node as neighbour")
        )
        neighbour_labels = labels.withColumnRenamed("node", "neighbour")
        candidate_labels = links.join(
            neighbour_labels.hint("merge"), ["graph", "neighbour", "outgoing"]
        )
        merged = (
            union_all([candidate_labels, labels.selectExpr("*", "lowest as before")])
            .groupBy(*label_keys)
            .agg(
                F.expr("min(lowest) as lowest"),
                F.expr("min(lowest) < min(before) as improved"),
            )
        )
        labels, improved = materialize_and_test(
            merged, F.col("improved"), replaces=labels
        )
    return labels.groupBy(*NODE_KEYS).agg(
        F.expr("max(if(outgoing, null, lowest.node)) as ancestor"),
        F.expr("max(if(outgoing, lowest.node, null)) as descendant"),
    )


def earliest_arrivals(edges: DataFrame) -> DataFrame:
    """Return the earliest arrival time, ``reached_at``, at each ``node`` over time-respecting paths.

    A path starts with an edge marked ``usable`` and follows edges with non-decreasing numeric ``time``. A candidate
    path segment (``way``) is accepted if its ``src`` is reached by its departure time (``leaves``), and pruned once
    nothing can arrive there by then. In both cases it is not evaluated again. A node's earliest pending segment is also
    its ``shortcut``, which is extended by its source's shortcut in every iteration and so doubles in length along a
    chain (path doubling).
    """
    segments = edges.selectExpr(
        "graph",
        "dst as node",
        "struct(time as arrives, time as leaves, src) as way",
        "usable",
    )
    initial_aggs = (
        "min(if(usable, way.arrives, null)) as reached_at",
        "min(if(usable, null, way)) as shortcut",
    )
    arrivals = materialize(segments.groupBy(*NODE_KEYS).agg(*map(F.expr, initial_aggs)))
    improved = True
    evaluated = segments.selectExpr(
        *NODE_KEYS, "way", "not usable as is_open", "false as is_shortcut"
    )
    while improved:
        pending = evaluated.filter("is_open and not is_shortcut").select(
            *NODE_KEYS, "way", "is_shortcut"
        )
        shortcuts = arrivals.filter("shortcut is not null").selectExpr(
            *NODE_KEYS, "shortcut", "true"
        )
        sources = arrivals.selectExpr(
            "graph", "node as src", "reached_at", "shortcut as earlier"
        )
        candidates = (
            pending.union(shortcuts)
            .withColumn("src", F.col("way.src"))
            .join(sources, ["graph", "src"])
        )
        feasible = candidates.filter(
            "least(reached_at, earlier.arrives) <= way.leaves"
        ).selectExpr(
            *NODE_KEYS,
            "if(is_shortcut, struct(way.arrives, earlier.leaves, earlier.src), way) as way",
            "(reached_at <= way.leaves) is not true as is_open",
            "is_shortcut",
        )
        evaluated = materialize(feasible, replaces=evaluated)
        merged = (
            union_all(
                [
                    evaluated,
                    arrivals.filter("reached_at is not null").selectExpr(
                        *NODE_KEYS, "reached_at as before"
                    ),
                ]
            )
            .groupBy(*NODE_KEYS)
            .agg(
                F.expr(
                    "min(least(before, if(is_open, null, way.arrives))) as reached_at"
                ),
                F.expr(
                    "min(if(is_open, struct(way.arrives, not is_shortcut, way), null)).way as shortcut"
                ),
                F.expr("min(before) as before"),
            )
        )
        arrivals, improved = materialize_and_test(
            merged, F.expr("reached_at is distinct from before"), replaces=arrivals
        )
    return arrivals.filter("reached_at is not null").select(*NODE_KEYS, "reached_at")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's PageRank ``score``, weighted by edge ``weight``, over a fixed number of iterations.

    Scores start uniform. Any score not propagated along an edge, including that of dangling nodes, is redistributed
    evenly over the graph, so each graph's scores always sum to 1. Nodes are first assigned numeric IDs to reduce the
    shuffle size of every iteration.
    """
    edges = materialize(edges)
    weights = edges.selectExpr(
        "graph", "stack(2, src, weight, dst, 0 * weight) as (node, weight)"
    )
    out_weights = weights.groupBy(*NODE_KEYS).agg(F.expr("sum(weight) as sent"))
    nodes = materialize(out_weights.withColumn("id", F.monotonically_increasing_id()))
    transitions = materialize(
        _join_endpoint_values(edges, nodes, "struct(id, sent)").selectExpr(
            "at_src.id",
            "at_dst.id as target",
            f"{damping}D * weight / at_src.sent as share",
        )
    )

    can_broadcast = nodes.select("graph").distinct().count() <= BROADCAST_ROW_LIMIT

    def compute_scores(inflow: DataFrame) -> DataFrame:
        redistributed = inflow.groupBy("graph").agg(
            F.expr("(1 - sum(received)) / count(*) as spread")
        )
        joined = inflow.join(
            F.broadcast(redistributed) if can_broadcast else redistributed, "graph"
        )
        return joined.selectExpr("graph", "id", "received + spread as score")

    zero_inflow = nodes.selectExpr("graph", "id", "0D as received")
    inflow = zero_inflow
    for _ in range(iterations):
        contributions = transitions.join(compute_scores(inflow), "id").selectExpr(
            "graph", "target", "score * share"
        )
        summed = (
            zero_inflow.union(contributions)
            .groupBy("graph", "id")
            .agg(F.expr("sum(received) as received"))
        )
        inflow = materialize(summed, replaces=inflow)
    return (
        compute_scores(inflow).join(nodes, ["graph", "id"]).select(*NODE_KEYS, "score")
    )
