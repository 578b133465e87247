"""Spelling variant grouping: map each rare word to a much more frequent word at edit distance 1.

Pairs at edit distance 1 are found by traversing a trie stored as an edge table. A search *state* consists of a word,
the ``position`` consumed so far, the current ``node``, and the number of ``edits`` used. Each iteration joins all
states with their nodes' outgoing edges, advancing them one level. A state has found a neighbour when it has consumed
its whole word with one edit and is at another word's terminal node. Words are never compared pairwise.

The trie is path-compressed (a radix tree): nodes exist only where words branch or end, and each edge is labeled with
the letters in between. This loses no pairs, because a single edit can always be applied where two words first differ,
which is a node. The iteration count therefore depends on the branch points along the deepest path, not on word length.

A web crawl can contain "aaaah" in a thousand lengths, making one path a thousand levels deep. States still active after
``STEPWISE_TRIE_LEVELS`` iterations therefore search all remaining levels in one pass, with identical results.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm.corpus import sanitize_text
from lendmill.operators.ordered import range_partition_and_sort, previous_non_null
from lendmill.operators.relational import union_all
from lendmill.operators.skew import salted_join
from lendmill.workspace import materialize, materialize_and_test

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"

# Exceeds the trie depth of a natural-language vocabulary.
STEPWISE_TRIE_LEVELS = 20


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for which words are eligible, and when one counts as a misspelling of another.

    Attributes:
        least_letters: Minimum word length in code points. Most short words are one edit from an unrelated word.
        least_count: Minimum number of occurrences in the whole corpus.
        dominance: Minimum ratio of a neighbour's frequency to the word's for it to be the word's canonical form.
    """

    least_letters: int = 6
    least_count: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.least_letters < 1 or self.dominance <= 1:
            raise ValueError(f"A setting is out of range: {self}")


def extract_word_occurrences(
    docs: DataFrame, letter_pattern: str = LETTER_PATTERN, least_letters: int = 1
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for every run of letters in each full text, lowercasing only A to Z.

    Null or empty text produces no rows. Duplicate rows and rows with a null id are processed like any other. If short
    words are excluded downstream anyway, pass ``least_letters`` to skip them during the scan.
    """
    word_pattern = f"{letter_pattern}{{{least_letters},}}"
    raw_words = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(sanitize_text(), F.lit(word_pattern), 0)).alias(
            "run"
        ),
    )
    ascii_lowercased = F.translate(
        "run", string.ascii_uppercase, string.ascii_lowercase
    )
    lowercased = F.when(
        F.length("run") == F.octet_length("run"), F.lower("run")
    ).otherwise(ascii_lowercased)
    return raw_words.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return each distinct eligible ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word at edit distance 1, or null if that word is not frequent enough; ties go to the
    first in code point order. ``root`` is found by following ``form`` transitively, so all words in a group share it.
    Null words and other columns are ignored, and empty input gives an empty result.
    """
    # Spark would push a length filter below the projection that computes the words, evaluating each word twice.
    word_counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= rules.least_letters).alias("n")
    )
    vocabulary = materialize(
        word_counts.filter(F.col("n") >= max(rules.least_count, 1))
    )
    neighbour_stats = (
        find_one_edit_pairs(vocabulary)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) as (word, near, near_n)"
        )
        .groupBy("word")
        .agg(
            F.expr("count(*) as n_near"),
            F.expr("min(struct(-near_n, near, near_n)) as best"),
        )
    )
    dominant_neighbour = F.when(
        F.col("best.near_n") >= rules.dominance * F.col("n"), F.col("best")
    )
    forms = materialize(
        vocabulary.join(neighbour_stats, "word", "left")
        .withColumn("best", dominant_neighbour)
        .selectExpr(
            "word",
            "best.near as form",
            "n",
            "zeroifnull(n_near) as n_near",
            "best.near_n as form_n",
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) as root", "n", "n_near", "form_n"
    )


def build_trie_edges(vocabulary: DataFrame) -> DataFrame:
    """Build the trie's edge table from distinct words: ``node``, ``label``, ``child``, and ``child_n`` if terminal.

    A node is identified by its prefix. The longest common prefixes of adjacent sorted words give every branch node.
    With all nodes sorted, a node's parent is its longest common prefix with the previous node.
    """
    words = vocabulary.selectExpr("word as child", "n as child_n")
    branch_nodes = (
        _with_branching_node(words).selectExpr("node as child").filter("child != ''")
    )
    nodes = (
        union_all([words, branch_nodes])
        .groupBy("child")
        .agg(F.max("child_n").alias("child_n"))
    )
    return _with_branching_node(nodes).selectExpr(
        "node", "substr(child, length(node) + 1) as label", "child", "child_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, stepwise_levels: int = STEPWISE_TRIE_LEVELS
) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point, exactly once.

    ``vocabulary`` must have one row per non-empty ``word``, with its count ``n``. The matching word and its count are
    returned as ``other`` and ``other_n``. ``stepwise_levels`` caps the iteration count without affecting the result.
    """
    if stepwise_levels < 1:
        raise ValueError("At least one level must be walked")
    trie = materialize(build_trie_edges(vocabulary))
    next_letters = F.expr("concat_ws('', collect_list(left(label, 1))) as next_letters")
    next_letters_by_node = trie.groupBy(F.col("node").alias("child")).agg(next_letters)
    edges = materialize(
        trie.join(next_letters_by_node, "child", "left").withColumn(
            "depth", F.length("node")
        ),
        replaces=trie,
    )
    initial_states = vocabulary.selectExpr(
        "word",
        "n",
        "0 as position",
        "'' as node",
        "0 as edits",
        "bigint(null) as node_n",
    )
    levels = [materialize(initial_states)]
    deep_matches = []
    while True:
        frontier = levels[-1].filter("position < length(word)").drop("node_n")
        min_depth, max_depth = frontier.selectExpr(
            "min(length(node))", "max(length(node))"
        ).first()
        if min_depth is None:
            break
        if len(levels) > stepwise_levels:
            deep_matches.append(_search_remaining_levels(frontier, edges, min_depth))
            break
        levels.append(
            materialize(
                _one_level_down(
                    frontier, edges.filter(F.col("depth").between(min_depth, max_depth))
                )
            )
        )
    matches = union_all(
        [union_all(levels).filter("position = length(word)"), *deep_matches]
    )
    return matches.selectExpr("word", "n", "node as other", "node_n as other_n")


def _with_branching_node(nodes: DataFrame) -> DataFrame:
    """Add ``node``, the longest common prefix of each ``child`` and its predecessor in code point order."""
    char_matches = (
        "zip_with(split(child, ''), split(before, ''), (one, other) -> one <=> other)"
    )
    ordered = (
        range_partition_and_sort(nodes, [], ["child"])
        .scan(before=previous_non_null("child"))
        .rows
    )
    return ordered.selectExpr(
        "*",
        f"coalesce(left(child, int(array_position({char_matches}, false)) - 1), '') as node",
    )


def _one_level_down(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance the frontier by one edge, keeping states that have input left or have found a neighbour.

    Each pair is searched in one direction only: from the longer word, or for equal lengths the one that sorts later.
    Most states have already used their edit. These join only with the edge that starts with their next letter, and are
    pruned before materialization unless that letter is in the ``next_letters`` of the node they have reached.
    """

    def build_label_match_sql(word_offset: int, label_offset: int) -> str:
        word_slice = f"substr(word, position + {word_offset} + 1, length(label) - {label_offset})"
        return f"{word_slice} = substr(label, {label_offset} + 1)"

    word_char = "substr(word, position + 1, 1)"
    label_char = "left(label, 1)"
    end = "position + length(label)"
    transitions = f"""
        stack(
            4,
            {build_label_match_sql(0, 0)}, {end}, edits,
            edits = 0 and {word_char} > {label_char} and {build_label_match_sql(1, 1)}, {end}, 1,
            edits = 0 and {word_char} != {label_char} and {build_label_match_sql(1, 0)}, {end} + 1, 1,
            edits = 0 and {end} + 1 = length(word) and {build_label_match_sql(0, 0)}, {end} + 1, 1
        ) as (possible, position, edits)
    """
    can_continue = f"position < length(word) and (edits = 0 or contains(next_letters, {word_char}))"
    keyed_states = frontier.selectExpr("*", f"if(edits = 0, '', {word_char}) as letter")
    keyed_edges = edges.selectExpr("*", f"explode(array('', {label_char})) as letter")
    return (
        salted_join(keyed_states, keyed_edges, ["node", "letter"])
        .selectExpr(
            "word",
            "n",
            "child as node",
            "child_n as node_n",
            "next_letters",
            transitions,
        )
        .filter(
            f"possible and ({can_continue} or position = length(word) and edits = 1 and node_n is not null)"
        )
        .drop("possible", "next_letters")
    )


def _search_remaining_levels(
    frontier: DataFrame, edges: DataFrame, min_depth: int
) -> DataFrame:
    """Find the remaining neighbours (``node``, ``node_n``) of states at least ``min_depth`` letters deep.

    Nodes are identified by their prefix, so a state's edit-free path is known without traversal. A state with an unused
    edit is expanded to every branch node on its word's path at once, and applies the edit there or to its last letter.
    The rest of the word then determines the only node at which it can end.
    """
    prefix_sql = f"left(child, {min_depth}) as stem"
    branch_nodes = edges.filter(
        f"length(next_letters) > 1 and length(child) >= {min_depth}"
    )
    branch_depths = branch_nodes.groupBy(F.expr(prefix_sql)).agg(
        F.expr("collect_set(length(child)) as depths")
    )
    unedited_states = frontier.filter("edits = 0").withColumn(
        "stem", F.left("node", F.lit(min_depth))
    )
    branch_positions_sql = "explode(filter(depths, depth -> depth >= position and depth < length(word))) as position"
    branch_states = salted_join(unedited_states, branch_depths, ["stem"]).selectExpr(
        "word", "n", branch_positions_sql, "edits"
    )
    branch_states = materialize(
        branch_states.withColumn("node", F.left("word", "position"))
    )
    next_states = _one_level_down(branch_states, edges.filter(f"depth >= {min_depth}"))

    diverged_states = union_all([frontier, next_states]).filter(
        "not startswith(word, node)"
    )
    completed_candidates = diverged_states.selectExpr(
        "word", "n", "concat(node, substr(word, position + 1)) as node"
    )
    truncated_candidates = unedited_states.filter(
        "position < length(word) - 1"
    ).selectExpr("word", "n", "left(word, length(word) - 1)")
    terminal_nodes = edges.filter("child_n is not null").selectExpr(
        "child as node", "child_n as node_n"
    )
    return completed_candidates.union(truncated_candidates).join(terminal_nodes, "node")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts strictly increase along each chain, so there are no cycles.
    """
    links = forms.filter("form is not null").selectExpr("word", "form as root")
    any_changed = True
    while any_changed:
        next_hops = links.selectExpr("word as root", "root as further")
        updated_links = salted_join(links, next_hops, ["root"], "left").selectExpr(
            "word", "coalesce(further, root) as root", "further is not null as moved"
        )
        links, any_changed = materialize_and_test(
            updated_links, F.col("moved"), replaces=links
        )
    return links.drop("moved")
