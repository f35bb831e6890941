"""Retrieve all items scoring at or above a threshold using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks aligned on item ids (Dimopoulos, Nepomnyachiy and Suel, 2013), and
each block stores its maximum impact. Because the threshold is fixed, blocks are independent: those whose
maxima sum to less than it are pruned without being read, and WAND is vectorized across the rest.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ridemill.llm import ragged

BLOCK_ITEMS = 8
_MAX_CURSORS_PER_BATCH = 1 << 19
# Prevents rounding error in summed upper bounds from pruning an item that is exactly at the threshold.
_SCORE_TOLERANCE = 1e-7


class Hits(NamedTuple):
    query: np.ndarray
    item: np.ndarray
    score: np.ndarray


class BlockMaxIndex:
    """An inverted index built from parallel arrays of term ids, item ids and positive impacts."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray):
        keys = terms.astype(np.int64) << 32 | items
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = items[order]
        self._impacts = impacts[order]
        starts = np.flatnonzero(ragged.run_starts(self._keys // BLOCK_ITEMS))
        self._block_offsets = np.append(starts, len(keys))
        self._block_numbers = self._items[starts] // BLOCK_ITEMS
        self._block_maxima = np.maximum.reduceat(self._impacts, starts)
        self._term_offsets = ragged.lengths_to_offsets(
            np.bincount(self._keys[starts] >> 32)
        )
        self._n_blocks = self._block_numbers.max() + 1

    def search(self, terms: np.ndarray, offsets: np.ndarray, threshold: float) -> Hits:
        """Return the items whose summed impacts reach `threshold` for each query, a list of distinct terms."""
        blocks_per_term = np.diff(self._term_offsets)[terms]
        blocks_per_query = ragged.reduce_lists(np.add, blocks_per_term, offsets)
        results = [Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query_slice in ragged.batch_slices(
            blocks_per_query + self._n_blocks, _MAX_CURSORS_PER_BATCH
        ):
            term_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
            blocks = ragged.concat_ranges(
                self._term_offsets[terms[term_slice]], blocks_per_term[term_slice]
            )
            query_indices = ragged.parent_indices(
                ragged.lengths_to_offsets(blocks_per_query[query_slice])
            )
            group_keys = query_indices * self._n_blocks + self._block_numbers[blocks]
            candidates = np.flatnonzero(
                (
                    np.bincount(group_keys, self._block_maxima[blocks])
                    >= threshold - _SCORE_TOLERANCE
                )[group_keys]
            )
            for hits in self._pivot_through(
                group_keys[candidates], blocks[candidates], threshold
            ):
                results.append(hits._replace(query=hits.query + query_slice.start))
        return Hits(*map(np.concatenate, zip(*results)))

    def _pivot_through(
        self, group_keys: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND with one cursor per block. `group_keys` groups the blocks by query and item range."""
        cursors = self._block_offsets[blocks]
        while len(cursors):
            order = np.argsort(
                group_keys * BLOCK_ITEMS + self._items[cursors] % BLOCK_ITEMS,
                kind="stable",
            )
            group_keys = group_keys[order]
            blocks = blocks[order]
            cursors = cursors[order]
            is_first = ragged.run_starts(group_keys)
            maxima = self._block_maxima[blocks]
            group = np.cumsum(is_first) - 1
            cum_bound = np.cumsum(maxima)

            # The pivot is the first item whose cumulative upper bound reaches the threshold. No earlier item can match.
            eligible = np.flatnonzero(
                cum_bound - (cum_bound - maxima)[is_first][group]
                >= threshold - _SCORE_TOLERANCE
            )
            eligible = eligible[ragged.run_starts(group[eligible])]
            pivots = np.full(group[-1] + 1, -1)
            pivots[group[eligible]] = self._items[cursors[eligible]]
            pivot = pivots[group]
            lagging = np.flatnonzero(self._items[cursors] < pivot)
            cursors[lagging] = np.searchsorted(
                self._keys, self._keys[cursors[lagging]] >> 32 << 32 | pivot[lagging]
            )

            block_ends = self._block_offsets[blocks + 1]
            on_pivot = (cursors < block_ends) & (
                self._items.take(cursors, mode="clip") == pivot
            )
            scores = np.bincount(
                group[on_pivot], self._impacts[cursors[on_pivot]], len(pivots)
            )
            is_hit = scores >= threshold
            yield Hits(
                group_keys[is_first][is_hit] // self._n_blocks,
                pivots[is_hit],
                scores[is_hit],
            )

            cursors += on_pivot
            is_active = (pivot >= 0) & (cursors < block_ends)
            group_keys = group_keys[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
