"""An inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries.

Each query term has a cursor into its posting list. In each iteration, every query finds its *pivot*: the first entry
that could reach the threshold given the per-term maximum weights. It then checks the maximum weights of only the blocks
around the pivot. If their sum is below the threshold, the cursors skip those blocks; otherwise the pivot is scored.
"""

from __future__ import annotations

import numpy as np

from lendmill.llm.arrays import is_run_start, spans

BLOCK_POSTINGS = 16

# Weights are stored as fixed-point integers, so sums are exact and rounding cannot push an upper bound below a score.
WEIGHT_UNIT = 2**24

# Size of the membership filter that rejects most unknown terms before the binary search.
FILTER_SLOTS = 2**22


class BlockMaxIndex:
    """Maps each 64-bit term to a posting list of 0-based entry ids with positive weights."""

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> None:
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._filter = np.zeros(FILTER_SLOTS, bool)
        self._filter[self._terms % FILTER_SLOTS] = True

        # End each posting list with a zero-weight sentinel past the last entry, so cursors stay within their list.
        self._end = int(entries.max(initial=-1)) + 1
        keys = np.append(
            self._key(term_ids, entries),
            self._key(np.arange(len(self._terms)), self._end),
        )
        scaled_weights = np.append(
            np.ceil(weights * WEIGHT_UNIT), np.zeros(len(self._terms))
        ).astype(np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = scaled_weights[order]
        posting_terms, self._entries = np.divmod(self._keys, self._end + 1)

        self._list_starts = np.flatnonzero(is_run_start(posting_terms))
        self._list_max = np.maximum.reduceat(self._weights, self._list_starts)
        block_starts = np.flatnonzero(
            spans(0, np.diff(self._list_starts, append=len(keys))) % BLOCK_POSTINGS == 0
        )
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last_key = np.maximum.reduceat(self._keys, block_starts)

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the ``terms`` present in the index."""
        positions = np.flatnonzero(self._filter[terms & (FILTER_SLOTS - 1)])
        term_ids = np.minimum(
            np.searchsorted(self._terms, terms[positions]), len(self._terms) - 1
        )
        is_match = self._terms[term_ids] == terms[positions]
        return positions[is_match], term_ids[is_match]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` whose score reaches ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays of query ids and term ids; duplicate pairs count once. A score
        is the sum of the query terms' weights in the entry.
        """
        min_score = max(int(threshold * WEIGHT_UNIT), 1)
        pairs = np.sort(queries * len(self._terms) + terms)
        queries, terms = np.divmod(pairs[is_run_start(pairs)], max(len(self._terms), 1))
        cursors = self._entries[self._list_starts[terms]]
        results = []
        while len(queries):
            order = np.argsort(self._key(queries, cursors), kind="stable")
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            is_group_start = is_run_start(queries)
            group_starts = np.flatnonzero(is_group_start)
            groups = np.cumsum(is_group_start) - 1

            upper_bounds = np.cumsum(self._list_max[terms])
            upper_bounds -= (
                upper_bounds[group_starts] - self._list_max[terms[group_starts]]
            )[groups]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= min_score, cursors, self._end), group_starts
            )
            has_pivot = (pivots < self._end)[groups]
            past_pivot = cursors > pivots[groups]
            advancing = np.flatnonzero(has_pivot & ~past_pivot)
            advancing_groups = groups[advancing]
            pivot_keys = self._key(terms[advancing], pivots[groups[advancing]])

            blocks = np.searchsorted(self._block_last_key, pivot_keys)
            is_candidate = (
                np.bincount(
                    advancing_groups, self._block_max[blocks], len(group_starts)
                )
                >= min_score
            )
            should_score = is_candidate[advancing_groups]
            postings = np.searchsorted(self._keys, pivot_keys[should_score])
            weights = self._weights[postings] * (
                self._keys[postings] == pivot_keys[should_score]
            )
            scores = np.bincount(
                advancing_groups[should_score], weights, len(group_starts)
            )
            hits = np.flatnonzero(scores >= min_score)
            results += zip(
                queries[group_starts[hits]].tolist(),
                pivots[hits].tolist(),
                (scores[hits] / WEIGHT_UNIT).tolist(),
            )

            # If the pivot was pruned, no entry can qualify until one of these blocks ends or the next cursor is reached.
            skip_targets = np.minimum.reduceat(
                np.where(past_pivot, cursors, self._end), group_starts
            )
            np.minimum.at(
                skip_targets,
                advancing_groups,
                self._block_last_key[blocks] % (self._end + 1) + 1,
            )
            targets = np.where(is_candidate, pivots + 1, skip_targets)[advancing_groups]
            cursors[advancing] = self._entries[
                np.searchsorted(self._keys, self._key(terms[advancing], targets))
            ]
            is_active = has_pivot & (cursors < self._end)
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
        return results

    def _key(self, group_ids: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        """Build a composite integer key that sorts by group (term or query id), then by entry."""
        return group_ids.astype(np.int64) * (self._end + 1) + entries
