"""Wallet clustering, ring detection, PageRank and reachability on the receipt-token transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators import graph
from lendmill.plans.labels import multisig_wallets
from lendmill.sources.logs import filter_to_listed_markets, is_holder
from lendmill.sources.tables import SourceFolder, Sources
from lendmill.workspace import materialize

HUB_DEGREE_THRESHOLD = 50


def get_peer_transfers(sources: Sources) -> DataFrame:
    """Return receipt-token transfers with a positive amount from one holder (``src``) to another (``dst``)."""
    between_holders = is_holder("from_address") & is_holder("to_address")
    transfers = (
        sources["token_transfers"]
        .filter("amount > 0 and from_address != to_address")
        .filter(between_holders)
    )
    return filter_to_listed_markets(transfers, sources["markets"]).selectExpr(
        "chain",
        "struct(chain, contract_address) as market",
        "from_address as src",
        "to_address as dst",
        "block_time",
        "tx_hash",
    )


def cluster_wallets(
    transfers: DataFrame, hub_threshold: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Cluster each chain's wallets by connected component, using the smallest address as the cluster ID.

    Wallets with more than ``hub_threshold`` neighbors are hubs. These are services rather than owners, so their edges
    are excluded to avoid merging unrelated clusters.
    """
    edges = materialize(
        transfers.selectExpr(
            "chain as graph", "least(src, dst) as src", "greatest(src, dst) as dst"
        ).distinct()
    )
    wallets = materialize(
        graph.to_bidirectional_edges(edges)
        .groupBy(*graph.NODE_KEYS)
        .agg(F.expr(f"count(*) > {hub_threshold} as is_hub"))
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            wallets.filter("is_hub").withColumnRenamed("node", endpoint),
            ["graph", endpoint],
            "left_anti",
        )
    components = wallets.join(
        graph.connected_components(edges), graph.NODE_KEYS, "left"
    )
    return graph.with_component_summary(
        components.withColumn("component", F.coalesce("component", "node"))
    ).selectExpr(
        "graph as chain",
        "node as address",
        "is_hub",
        "smallest as cluster_id",
        "size as cluster_size",
    )


def wallet_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster wallets that transfer receipt tokens to each other and so are likely to share an owner."""
    return cluster_wallets(get_peer_transfers(SourceFolder(spark, source_dir)))


def find_transfer_rings(transfers: DataFrame) -> DataFrame:
    """Return the wallets in each market's transfer rings: strongly connected components of two or more wallets."""
    components = graph.strongly_connected_components(
        transfers.withColumnRenamed("market", "graph")
    )
    return (
        graph.with_component_summary(components)
        .filter("size > 1")
        .selectExpr(
            "graph.*", "node as address", "smallest as ring_id", "size as ring_size"
        )
    )


def transfer_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of wallets with circular receipt-token transfers, a sign of wash activity."""
    return find_transfer_rings(get_peer_transfers(SourceFolder(spark, source_dir)))


def compute_wallet_pagerank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute wallet PageRank per chain, weighting each edge by its distinct transaction count."""
    edges = transfers.groupBy(F.col("chain").alias("graph"), "src", "dst").agg(
        F.expr("count(distinct tx_hash) as weight")
    )
    return graph.page_rank(edges, iterations, damping).toDF("chain", "address", "score")


def wallet_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank wallets by PageRank over receipt-token transfers. Routers and custodians rank highest."""
    return compute_wallet_pagerank(get_peer_transfers(SourceFolder(spark, source_dir)))


def find_reachable_wallets(transfers: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the non-origin wallets reachable from ``origins`` in each market, with the earliest arrival time.

    ``direct`` is true if the wallet ever received a transfer directly from an origin.
    """
    origins = materialize(origins.distinct())
    edges = materialize(
        transfers.drop("tx_hash")
        .distinct()
        .join(
            origins.selectExpr("chain", "user_address as dst"),
            ["chain", "dst"],
            "left_anti",
        )
        .join(
            origins.selectExpr("chain", "user_address as src", "true as is_origin"),
            ["chain", "src"],
            "left",
        )
        .selectExpr(
            "market as graph",
            "src",
            "dst",
            "unix_micros(block_time) as time",
            "is_origin is true as usable",
        )
    )
    direct_recipients = (
        edges.filter("usable").selectExpr("graph", "dst as node", "usable").distinct()
    )
    return (
        graph.earliest_arrivals(edges)
        .join(direct_recipients, graph.NODE_KEYS, "left")
        .withColumn("first_reached_at", F.timestamp_micros("reached_at"))
        .selectExpr(
            "graph.*", "node as address", "first_reached_at", "usable is true as direct"
        )
    )


def multisig_funding_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find wallets that could have received receipt tokens originating from a multisig, with the earliest time."""
    sources = SourceFolder(spark, source_dir)
    return find_reachable_wallets(
        get_peer_transfers(sources), multisig_wallets(sources["account_events"])
    )
