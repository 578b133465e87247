"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is represented by its set of word shingles. Several independent trees each bucket the sets into nodes by
a few of their MinHash tokens. Only ids and tokens pass through the trees. Text is fetched only for sets that share a
node with another set, and every link (near-duplicate pair) is verified on the full sets.

Small nodes are compared pairwise, and large nodes are split recursively until their children are small; see
``path_trees``. Large nodes with the same *anchor*, their most central member, contain mostly the same sets, so their
trees are processed together from there. Each member's text is read once to compute its symmetric difference with the
anchor.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.llm.arrays import (
    is_run_start,
    to_binary_array,
    to_flat_bytes,
    hash_ngrams,
    hash_words,
    is_space,
    to_list_array,
    generate_odd_multipliers,
    lengths_to_offsets,
    to_struct_array,
)
from lendmill.llm.corpus import (
    document_key,
    deduplicate_by_key,
    pack_documents,
    sanitize_text,
)
from lendmill.llm.path_trees import (
    LINKS_SCHEMA,
    intersection_sizes,
    find_subtree_links,
    build_spanning_forest,
)
from lendmill.llm.tasks import chunks, apply_text_udf
from lendmill.operators.graph import connected_components
from lendmill.operators.relational import broadcast_if_small, bloom_semi_join
from lendmill.workspace import materialize, materialize_and_test

# Number of MinHash tokens that a tree's root branches on. Four separate most texts that only share boilerplate.
ROOT_TOKENS = 4
TOKEN_BYTES = 2

# A set adds one extra unit of load per this many shingles, so the node limit also bounds a node's text size.
SHINGLES_PER_LOAD = 2048

# Assumed probability that a tree keeps a linked pair together below a large root node. Used to set the number of trees.
SUBTREE_RETENTION_RATE = 0.3

DIFFERENCES_SCHEMA = (
    "node long, set_id long, trees array<int>, load long, need long, tokens array<long>"
)


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        threshold: The minimum Jaccard similarity for two documents to be linked.
        shingle_words: The number of words per shingle. Words are split on ASCII whitespace, and A-Z are lowercased.
        recall: The target recall for pairs at the threshold, even in large nodes. It determines the number of trees.
            In small nodes, the defaults miss fewer than one such pair in 10**9.
        node_limit: The maximum load at which a node is compared pairwise. A set of typical size has a load of 1.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    node_limit: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words >= 1
            and self.node_limit >= 4
        ):
            raise ValueError(f"A setting is out of range: {self}")

    @property
    def trees(self) -> int:
        collision_probability = self.threshold**ROOT_TOKENS * SUBTREE_RETENTION_RATE
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_probability))

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        data, offsets = to_flat_bytes(pc.ascii_lower(texts))
        shingles, offsets = hash_ngrams(
            *hash_words(data, ~is_space(data), offsets), self.shingle_words
        )
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in itertools.pairwise(offsets.tolist())
        )
        return [hashes[is_run_start(hashes)] for hashes in sorted_shingles]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``tokens`` for all trees."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        permutations = (
            generate_odd_multipliers(self.trees * ROOT_TOKENS, seed=2)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        minhashes = [
            np.minimum.reduceat(shingles * factor + shift, starts)
            for factor, shift in permutations
        ]
        tokens = np.zeros((len(sets), len(permutations)), f"<u{TOKEN_BYTES}")
        tokens[sizes > 0] = np.transpose(minhashes)
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
            ),
            tokens=to_binary_array(
                tokens.ravel(), np.arange(len(sets) + 1) * tokens[0].nbytes
            ).cast(pa.binary()),
        )

    def compare(self, block: pa.Table) -> pa.Table:
        """Compare all pairs of texts in a block of bounded size and return a spanning forest of their links."""
        (numerator, denominator), sets = self.ratio, self._sets_of(block)
        sizes = np.array([len(hashes) for hashes in sets])
        overlaps = intersection_sizes(np.concatenate(sets), sizes)
        adjacency = denominator * overlaps >= numerator * (
            sizes[:, None] + sizes - overlaps
        )
        return build_spanning_forest(block["set_id"].to_numpy(), adjacency)

    def differences(self, block: pa.Table) -> pa.Table:
        """Compute each set's symmetric difference with the ``anchor`` (``tokens``) and required overlap (``need``).

        With a threshold of p / q, two sets are linked if q * |intersection| - p * |union| >= 0. The left side equals
        (q - p) * |anchor|, minus p for each token either set adds to the anchor, minus q for each token either set is
        missing, plus p + q for each difference they share. After doubling, the first three terms split evenly between
        the two sets' ``need`` values.
        """
        (numerator, denominator), sets = self.ratio, self._sets_of(block)
        anchor = sets[pc.index(block["set_id"], block["anchor"][0]).as_py()]
        diffs = [np.setxor1d(hashes, anchor, assume_unique=True) for hashes in sets]
        diff_sizes = np.array([len(diff) for diff in diffs])
        n_added = (diff_sizes + [len(hashes) for hashes in sets] - len(anchor)) // 2
        cost = numerator * n_added + denominator * (diff_sizes - n_added)
        return pa.table(
            {
                "node": block["anchor"],
                "set_id": block["set_id"],
                "trees": block["trees"].cast(pa.list_(pa.int32())),
                "load": block["load"],
                "need": 2 * cost - (denominator - numerator) * len(anchor),
                "tokens": to_list_array(
                    np.concatenate(diffs).view(np.int64), lengths_to_offsets(diff_sizes)
                ),
            }
        )

    def _sets_of(self, block: pa.Table) -> list[np.ndarray]:
        texts = block["text"].combine_chunks()
        return [
            hashes
            for chunk in chunks(texts)
            for hashes in self.shingle_sets(texts[chunk])
        ]


def find_near_duplicate_groups(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    Documents with null text or no words are never linked. Duplicate rows are linked and get the same result. Null ids
    sort last, so ``component_id`` is null only if no member has an id.
    """
    return _with_canonical_keys(docs, config).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id as component_id",
        "key.doc_id <=> keeper.doc_id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, even if that row has exact duplicates."""
    key_counts = (
        _with_canonical_keys(docs, config)
        .groupBy("key", F.expr("key = keeper as stays"))
        .count()
    )
    duplicate_keys, has_kept_duplicates = materialize_and_test(
        key_counts.filter("not stays or count > 1"), F.col("stays")
    )
    deduplicated = pack_documents(docs).join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    if has_kept_duplicates:
        kept_duplicates = pack_documents(docs).join(
            broadcast_if_small(duplicate_keys.filter("stays")), "key", "left_semi"
        )
        deduplicated = deduplicated.union(deduplicate_by_key(kept_duplicates))
    return deduplicated.select("row.*")


def _compute_sketches(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    sketch = apply_text_udf(
        config.sketch, "n_shingles long, digest binary, tokens binary"
    )
    return docs.select(document_key(), sketch.alias("sketch")).select("key", "sketch.*")


def _explode_root_branches(config: ChosenPathConfig) -> Column:
    """Generate one row per ``tree``, with the first-level ``node`` that the set's ``tokens`` hash to."""
    width = ROOT_TOKENS * TOKEN_BYTES
    node_exprs = ", ".join(
        f"xxhash64({tree}, substr(tokens, {tree * width + 1}, {width}))"
        for tree in range(config.trees)
    )
    return F.expr(f"posexplode(array({node_exprs})) as (tree, node)")


def _with_canonical_keys(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the key of its group's canonical document as ``keeper``."""
    sketches = materialize(_compute_sketches(docs, config))
    min_key = F.expr("min_by(key, struct(key.doc_id is null, key))")

    # Deduplicate identical sets so that each passes through the trees only once.
    sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            min_key.alias("key"),
            F.first("tokens").alias("tokens"),
            F.expr("count(*) as copies"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
        .withColumn(
            "load",
            F.expr(
                f"least(1 + n_shingles div {SHINGLES_PER_LOAD}, {config.node_limit // 4})"
            ),
        )
    )
    components = _find_set_components(docs, sets, config)
    duplicate_sets = materialize(
        sets.join(components, "set_id", "left")
        .filter("copies > 1 or component is not null")
        .selectExpr("digest", "key", "coalesce(component, set_id) as component")
    )
    canonical_keys = materialize(
        duplicate_sets.groupBy("component").agg(min_key.alias("keeper"))
    )
    return sketches.join(
        duplicate_sets.drop("key").join(canonical_keys, "component"), "digest", "left"
    ).selectExpr("key", "n_shingles", "coalesce(keeper, key) as keeper")


def _find_set_components(
    docs: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the connected ``component`` of each linked ``set_id``, labeled with the id of one of its sets."""
    members = _drop_singleton_nodes(
        sets.select("set_id", "load", _explode_root_branches(config))
    )
    nodes, has_large_nodes = materialize_and_test(
        _assign_anchors(members, config.node_limit), F.col("is_large")
    )
    assignments = members.join(nodes, "node")
    texts = _get_representative_texts(docs, sets.join(members, "set_id", "left_semi"))
    bins = (
        assignments.filter("not is_large")
        .selectExpr("xxhash64(anchor, bin) as block", "set_id")
        .distinct()
    )
    if not has_large_nodes:
        return _label_components(_verify_links(bins, texts, config))

    # Force a sort-merge join: near duplicates compress so well that the planner would otherwise broadcast their texts.
    texts = materialize(texts).hint("merge")
    anchor_diffs = _compute_anchor_differences(
        assignments.filter("is_large"), texts, config
    )
    subtree_links = find_subtree_links(
        anchor_diffs, unit=2 * sum(config.ratio), node_limit=config.node_limit
    )
    return _label_components(_verify_links(bins, texts, config).union(subtree_links))


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add each set's ``centrality``, the total size of its remaining nodes."""
    node_sizes = materialize(
        members.groupBy("node").agg(F.expr("count(*) as size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("set_id")).alias("centrality")
    return materialize(
        members.join(node_sizes, "node").select(
            "node", "tree", "set_id", "load", centrality
        )
    )


def _assign_anchors(members: DataFrame, node_limit: int) -> DataFrame:
    """Return each node's ``anchor``, ``is_large`` flag, ``bin`` and number of ``slices``.

    Nodes with the same anchor contain mostly the same sets, found by different trees. Small ones are packed into bins
    so that each text is shuffled once for several nodes; large ones are all split into the same number of slices. A
    set anchors at most one node per tree.
    """
    nodes = members.groupBy("node").agg(
        F.expr("max(struct(centrality, set_id)).set_id as anchor"),
        F.expr("sum(load) as node_load"),
        F.expr(f"sum(load) > {node_limit} as is_large"),
    )
    partition_clause = "partition by anchor, is_large"
    return nodes.selectExpr(
        "node",
        "anchor",
        "is_large",
        f"(sum(node_load) over ({partition_clause} order by node) - 1) div {node_limit} as bin",
        f"ceil(sum(node_load) over ({partition_clause}) / {node_limit}) as slices",
    )


def _compute_anchor_differences(
    members: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Diff each member against its anchor once. Members are hashed into slices, with the anchor replicated to each."""
    with_anchor = (
        "stack(2, set_id, tree, load, anchor, null, null) as (set_id, tree, load)"
    )
    slices = (
        members.selectExpr(
            "anchor", "pmod(xxhash64(set_id), slices) as slice", with_anchor
        )
        .groupBy("anchor", "slice", "set_id")
        .agg(F.collect_list("tree").alias("trees"), F.max("load").alias("load"))
    )
    blocks = slices.join(texts, "set_id").groupBy("anchor", "slice")
    return blocks.applyInArrow(
        lambda block: config.differences(block), DIFFERENCES_SCHEMA
    ).filter("load is not null")


def _get_representative_texts(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one ``text`` per ``set_id``. A Bloom filter discards nearly all other texts during the scan."""
    set_keys = materialize(sets.select("key", "set_id"))
    matched = bloom_semi_join(
        docs.select(document_key(), "text"), set_keys, ["key"]
    ).join(set_keys, "key")
    return matched.select("set_id", sanitize_text().alias("text")).dropDuplicates(
        ["set_id"]
    )


def _verify_links(
    blocks: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare the texts within each block and return a spanning forest of their links."""
    return (
        blocks.join(texts, "set_id")
        .groupBy("block")
        .applyInArrow(lambda block: config.compare(block), LINKS_SCHEMA)
    )


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(links.withColumn("graph", F.lit(0))).selectExpr(
        "node as set_id", "component"
    )
