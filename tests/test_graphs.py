"""Test the graph algorithms against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from lendmill.graphs import wallets
from lendmill.operators import graph
from lendmill.settings import ZERO_ADDRESS
from lendmill.sources.tables import SourceFolder
from tests.compare import values
from tests.rows import MARKET, at, make_market, transfer

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NON_PEER_TRANSFERS = [
    transfer("w000", "w000", at(1)),
    transfer("w000", None, at(1)),
    transfer(MARKET, "w001", at(1)),
    transfer("w002", ZERO_ADDRESS, at(1)),
    transfer("w000", "w999", at(1), amount=0.0),
    transfer("w000", "w999", at(1), contract_address="0xunlisted"),
]


def generate_random_edges(
    seed: int, wallet_count: int, edge_count: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        tuple(f"w{i:03}" for i in rng.sample(range(wallet_count), 2))
        for _ in range(edge_count)
    ]


def path(prefix: str, node_count: int) -> list[tuple[str, str]]:
    return list(itertools.pairwise(f"{prefix}{i:04}" for i in range(node_count)))


def compute_reachability(edges: list[tuple[str, str]]) -> dict[str, set[str]]:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in {wallet for edge in edges for wallet in edge}:
        reachable[start], frontier = {start}, {start}
        while (
            frontier := set().union(*(successors[wallet] for wallet in frontier))
            - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable


@pytest.fixture
def peers(spark, source_dir):
    def load_peer_transfers(transfers: list[dict]):
        input_dir = source_dir(
            markets=[make_market(), make_market()],
            token_transfers=transfers + NON_PEER_TRANSFERS,
        )
        return wallets.get_peer_transfers(SourceFolder(spark, input_dir))

    return load_peer_transfers


def test_clusters_span_long_paths_but_do_not_merge_through_hubs(peers):
    edges = generate_random_edges(1, 80, 50) + path("p", 300)
    hub_edges = [
        ("hub", wallet) for wallet in ["p0000", *(f"w{i:03}" for i in range(50))]
    ]
    clusters_df = wallets.cluster_wallets(
        peers([transfer(*edge, at(1)) for edge in edges + hub_edges + edges[:5]])
    )

    components = compute_reachability(edges + [(dst, src) for src, dst in edges])
    components |= {
        wallet: {wallet}
        for edge in hub_edges
        for wallet in edge
        if wallet not in components
    }
    expected = sorted(
        (wallet, wallet == "hub", min(members), len(members))
        for wallet, members in components.items()
    )
    assert (
        values(clusters_df, "address", "is_hub", "cluster_id", "cluster_size")
        == expected
    )


def test_rings_are_strongly_connected_components(peers):
    long_ring = [*path("r", 60), ("r0059", "r0000")]
    linked_pairs = [
        *path("q", 8),
        *((f"q{i + 1:04}", f"q{i:04}") for i in (0, 2, 6)),
        ("r0003", "q0000"),
    ]
    edges = generate_random_edges(2, 30, 42) + long_ring + linked_pairs
    rings_df = wallets.find_transfer_rings(
        peers([transfer(*edge, at(1)) for edge in edges])
    )

    reachable = compute_reachability(edges)
    components = {
        wallet: {target for target in targets if wallet in reachable[target]}
        for wallet, targets in reachable.items()
    }
    expected = sorted(
        (wallet, min(ring), len(ring))
        for wallet, ring in components.items()
        if len(ring) > 1
    )
    assert values(rings_df, "address", "ring_id", "ring_size") == expected


def test_ring_size_can_exceed_recursion_limit(peers):
    rings_df = wallets.find_transfer_rings(
        peers(
            [transfer(*edge, at(1)) for edge in [*path("r", 3_000), ("r2999", "r0000")]]
        )
    )
    assert set(values(rings_df, "ring_id", "ring_size")) == {("r0000", 3_000)}


def test_ring_detection_does_not_broadcast(spark, spark_options, plans_run):
    spark_options({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    edges = [
        ("bnb", "a", "b"),
        ("bnb", "b", "a"),
        ("bnb", "b", "c"),
        ("base", "c", "b"),
        ("base", "b", "a"),
    ]
    transfers_df = spark.createDataFrame(edges, ["chain", "src", "dst"]).selectExpr(
        "struct(chain) market", "src", "dst"
    )
    actual = []
    plans = plans_run(
        lambda: actual.extend(
            values(
                wallets.find_transfer_rings(transfers_df), "chain", "address", "ring_id"
            )
        )
    )
    assert actual == [("bnb", "a", "a"), ("bnb", "b", "a")]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_earliest_arrivals_converges_in_few_iterations_on_long_path(spark, monkeypatch):
    materialize_spy = Mock(wraps=graph.materialize_and_test)
    monkeypatch.setattr(graph, "materialize_and_test", materialize_spy)
    edges_df = spark.range(500).selectExpr(
        "0 graph", "id src", "id + 1 dst", "id div 2 as time", "id = 0 as usable"
    )
    assert values(graph.earliest_arrivals(edges_df), "node", "reached_at") == [
        (hop + 1, hop // 2) for hop in range(500)
    ]
    assert materialize_spy.call_count <= 11


def test_earlier_and_later_incoming_edges_do_not_slow_convergence_on_long_path(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=graph.materialize_and_test)
    monkeypatch.setattr(graph, "materialize_and_test", materialize_spy)
    in_edges_expr = (
        "stack(3, id, 10 + id, 1000 + id, 1L, 2000 + id, 11 + id) as (src, time)"
    )
    edges_df = (
        spark.range(500)
        .selectExpr("0 graph", "id + 1 dst", in_edges_expr)
        .selectExpr("*", "src = 0 as usable")
    )
    assert values(graph.earliest_arrivals(edges_df), "node", "reached_at") == [
        (hop + 1, 10 + hop) for hop in range(500)
    ]
    assert materialize_spy.call_count <= 12


def test_wallet_reachability_follows_only_time_respecting_paths(spark, peers):
    rng = random.Random(3)
    edges = [
        (*edge, at(rng.randint(1, 8))) for edge in generate_random_edges(3, 40, 110)
    ]
    edges += [(*edge, at(9)) for edge in [("w000", "p0000"), *path("p", 40)]]
    origins = [
        ("bnb", "w000"),
        ("bnb", "w000"),
        ("bnb", "w001"),
        ("base", "w002"),
        ("bnb", None),
    ]
    reachable_df = wallets.find_reachable_wallets(
        peers([transfer(*edge) for edge in edges]),
        spark.createDataFrame(origins, ["chain", "user_address"]),
    )

    arrival_times = {"w000": at(0), "w001": at(0)}
    for _, (src, dst, time) in itertools.product(edges, edges):
        if src in arrival_times and arrival_times[src] <= time:
            arrival_times[dst] = min(time, arrival_times.get(dst, time))
    direct_recipients = {dst for src, dst, _ in edges if src in ("w000", "w001")}
    expected = sorted(
        (wallet, time, wallet in direct_recipients)
        for wallet, time in arrival_times.items()
        if time > at(0)
    )
    assert values(reachable_df, "address", "first_reached_at", "direct") == expected


def test_pagerank_weights_edges_by_distinct_transactions(peers):
    edges = generate_random_edges(4, 25, 45)
    transfers = [transfer(*edge, at(1)) for edge in edges + edges[:8]]
    actual = dict(
        values(
            wallets.compute_wallet_pagerank(peers(transfers + transfers[10:20])),
            "address",
            "score",
        )
    )

    weights = Counter(edges + edges[:8])
    out_degree = Counter(src for src, _ in edges + edges[:8])
    nodes = {wallet for edge in edges for wallet in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for wallet, score in scores.items() if not out_degree[wallet]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_degree[src]
        scores = {
            wallet: 0.15 / len(nodes) + 0.85 * contributions[wallet] for wallet in nodes
        }
    assert actual == pytest.approx(scores, rel=1e-10)
