"""Level-by-level splitting of chosen-path trees below their roots, until every node is small.

The sets in a large node are too similar for their own MinHash tokens to separate them well. Each is therefore stored
as ``tokens``, its symmetric difference with the node's *centre*. This is lossless: two sets are linked if and only if
their shared token count times a fixed ``unit`` is at least the sum of their required overlaps (``need``).

At every level, each large node is recentred by a majority vote of its members. Members that are then linked without
sharing a token are all connected to a single hub, regardless of their number. Every other link requires a shared
token, and the sets containing a token form a child node at most half the parent's size. If that child is small, a tree
samples the token with a probability that gives a linked pair one shared child on average. Among tokens that lead to
large children, each tree follows the one with the minimum hash, seeded per tree and node. A set is therefore never in
more large nodes than it has trees, and the depth is at most log2 of the largest node's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm.arrays import is_run_start
from lendmill.operators.relational import broadcast_if_small, union_all
from lendmill.operators.skew import salted_join
from lendmill.workspace import materialize, materialize_and_test

LINKS_SCHEMA = "src long, dst long"
MEMBER_COLUMNS = ["node", "set_id", "trees", "load", "need", "tokens"]

# Maximum number of shared tokens held in a dense matrix at once when comparing a block.
COMPARISON_BLOCK_COLUMNS = 4096


def find_subtree_links(level: DataFrame, unit: int, node_limit: int) -> DataFrame:
    """Return ``src``/``dst`` links connecting the matches found below ``level``, a DataFrame of ``MEMBER_COLUMNS``."""
    hub_links, leaves, has_branches = [], [], True
    level = materialize(level)
    while has_branches:
        node_sizes = level.groupBy("node").agg(
            F.expr("count(*) as size"), F.expr(f"sum(load) > {node_limit} as is_large")
        )
        nodes, has_large_nodes = materialize_and_test(
            node_sizes.filter("size > 1"), F.col("is_large")
        )
        leaves.append(level.join(nodes.filter("not is_large"), "node", "left_semi"))
        if not has_large_nodes:
            break
        members = materialize(_recentre_nodes(level, nodes.filter("is_large"), unit))
        members = materialize(_with_hubs(members), replaces=members)
        hub_links.append(
            members.filter("need + hub.need <= 0 and set_id != hub.set_id").selectExpr(
                "set_id", "hub.set_id"
            )
        )
        assignments, has_branches = materialize_and_test(
            _with_child_nodes(members, unit, node_limit), F.expr("size(branches) > 0")
        )
        leaves.append(assignments.withColumn("node", F.explode("leaves")))
        branches = assignments.selectExpr(
            "set_id", "load", "need", "common as tokens", "inline(branches)"
        )
        level = materialize(branches) if has_branches else branches

    def compare_leaf(leaf: pa.Table) -> pa.Table:
        tokens = leaf["tokens"]
        required_overlap = leaf["need"].to_numpy()
        overlaps = intersection_sizes(
            pc.list_flatten(tokens).to_numpy(), pc.list_value_length(tokens).to_numpy()
        )
        return build_spanning_forest(
            leaf["set_id"].to_numpy(),
            unit * overlaps >= required_overlap[:, None] + required_overlap,
        )

    leaf_members = union_all(
        df.select("node", "set_id", "need", "tokens") for df in leaves
    )
    return union_all(
        [
            leaf_members.groupBy("node").applyInArrow(compare_leaf, LINKS_SCHEMA),
            *(df.toDF("src", "dst") for df in hub_links),
        ]
    )


def _recentre_nodes(level: DataFrame, nodes: DataFrame, unit: int) -> DataFrame:
    """Recentre ``nodes`` on their majority tokens and return their members with updated ``need`` and ``tokens``."""
    token_counts = (
        level.selectExpr("node", "explode(tokens) as token")
        .groupBy("node", "token")
        .count()
    )
    majority_tokens = (
        token_counts.filter("count > 2")
        .join(broadcast_if_small(nodes), "node")
        .filter("2 * count > size")
    )
    majority_by_node = majority_tokens.groupBy("node").agg(
        F.collect_list("token").alias("majority")
    )
    centre_updates = nodes.join(majority_by_node, "node", "left").selectExpr(
        "node", "coalesce(majority, array()) as majority"
    )
    updated_columns = {
        "need": F.expr(
            f"need + {unit // 2}L * (size(majority) - 2 * size(array_intersect(tokens, majority)))"
        ),
        "tokens": F.expr(
            "array_except(tokens, majority) || array_except(majority, tokens)"
        ),
    }
    return (
        salted_join(level, centre_updates, ["node"])
        .withColumns(updated_columns)
        .select(*MEMBER_COLUMNS)
    )


def _with_hubs(members: DataFrame) -> DataFrame:
    """Add each node's ``hub``, the member with the lowest ``need``.

    Any two members that are linked without sharing a token are also linked to the hub.
    """
    return salted_join(
        members,
        members.groupBy("node").agg(F.expr("min(struct(need, set_id)) as hub")),
        ["node"],
    )


def _with_child_nodes(members: DataFrame, unit: int, node_limit: int) -> DataFrame:
    """Assign members that may have more links to small child nodes (``leaves``) and large ones (``branches``).

    A token is eligible only if it occurs in multiple sets, at least one of which is not linked to the hub. A member is
    pruned if it has too few eligible tokens to match any other. Tokens that occur in the same sets map to one child.
    """
    member_tokens = members.selectExpr(
        "node",
        "set_id",
        "load",
        "need + hub.need > 0 as outside",
        "explode(tokens) as token",
    )
    children = materialize(
        member_tokens.groupBy("node", "token")
        .agg(
            F.expr("count(*) > 1 and bool_or(outside) as counts"),
            F.expr(f"sum(load) <= {node_limit} as is_small"),
            F.expr("xxhash64(node, bit_xor(xxhash64(set_id))) as child"),
        )
        .filter("counts")
    )
    candidate_paths = (
        salted_join(member_tokens, children, ["node", "token"])
        .groupBy("node", "set_id")
        .agg(
            F.expr(
                "collect_list(struct(token, child)) filter (where is_small) as to_small"
            ),
            F.expr(
                "collect_list(struct(token, child)) filter (where not is_small) as to_large"
            ),
        )
    )
    min_partner_need = "if(need + hub.need > 0, hub.need, 1 - hub.need)"
    is_sampled = "way -> exists(trees, tree -> pmod(xxhash64(tree, node, way.token), greatest(wanting, 1)) = 0)"
    minhash_child = "tree -> array_min(transform(to_large, way -> struct(xxhash64(tree, node, way.token), way.child))).child"
    to_branch = "child -> struct(child as node, filter(trees, (tree, place) -> followed[place] = child) as trees)"
    return (
        members.drop("tokens")
        .join(candidate_paths, ["node", "set_id"])
        .withColumn(
            "wanting",
            F.expr(
                f"(need + {min_partner_need} + {unit - 1}) div {unit} - size(to_large)"
            ),
        )
        .filter("wanting <= size(to_small)")
        .withColumn(
            "followed",
            F.expr(f"if(wanting <= 0, transform(trees, {minhash_child}), array())"),
        )
        .selectExpr(
            "set_id",
            "load",
            "need",
            "to_large.token as common",
            "to_small.token || to_large.token as tokens",
            f"array_distinct(filter(to_small, {is_sampled}).child) as leaves",
            f"transform(array_distinct(followed), {to_branch}) as branches",
        )
    )


def intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are meaningful.

    ``elements`` holds the concatenated sets, and ``sizes`` their lengths.
    """
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, COMPARISON_BLOCK_COLUMNS):
        chunk = slice(
            *np.searchsorted(columns, [start, start + COMPARISON_BLOCK_COLUMNS])
        )
        incidence = np.zeros(
            (len(sizes), min(COMPARISON_BLOCK_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def build_spanning_forest(ids: np.ndarray, adjacency: np.ndarray) -> pa.Table:
    """Link each non-root ``src`` to the first id in its component, ``dst``, given a symmetric adjacency matrix."""
    labels = np.arange(len(ids))
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    is_non_root = ids != ids[labels]
    return pa.table({"src": ids[is_non_root], "dst": ids[labels][is_non_root]})
