"""Sample distinct paths through a lattice by A* search over Gumbel-perturbed scores.

Adding Gumbel noise to every path's log-probability and taking the k highest keys samples k paths
without replacement. The noise is drawn top-down (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and
Welling, 2019): a prefix gets the highest key among its completions, which is an exact heuristic.
One child, sampled by conditional probability, inherits that key, so a prefix popped from the frontier
extends to a complete path without backtracking. Sibling edges along it enter the frontier with lower keys.
"""

from typing import NamedTuple

import numpy as np

from ridemill.llm import ragged
from ridemill.llm.piece_lattice import Lattice
from ridemill.llm.words import Words

# Upper bound on a Gumbel variate generated from 52 random bits.
_MAX_NOISE = 37.0
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_EDGE_STRIDE = np.int64(1 << 40)


class Sample(NamedTuple):
    """One sampled path for each of `texts`, with its `edges` (delimited by `offsets`) and perturbed `key`."""

    texts: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    log_prob: np.ndarray
    key: np.ndarray


class _Prefixes(NamedTuple):
    """Prefixes that follow their text's sample at index `parent` to `position`, then take `edge` (-1 at the root)."""

    text: np.ndarray
    key: np.ndarray
    parent: np.ndarray
    position: np.ndarray
    edge: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Prefixes":
        return _Prefixes(*(values[indexer] for values in self))

    def best(self, k: int) -> "_Prefixes":
        """Return the top `k` prefixes per text, sorted by text and then by descending key."""
        order = np.lexsort((-self.key, self.text))
        return self.take(order[ragged.concat_ranges(0, np.bincount(self.text)) < k])


class GumbelSearch:
    """Vectorized search over all texts in a batch. Positions are character offsets from the start of the batch."""

    def __init__(self, lattice: Lattice, parts: Words, seeds: np.ndarray):
        self._lattice, self._seeds = lattice, seeds
        self._part_offsets = parts.offsets
        self._part_nodes = lattice.word_offsets[parts.codes]
        self._part_starts = ragged.lengths_to_offsets(
            np.diff(lattice.word_offsets)[parts.codes]
        )
        self._text_starts = self._part_starts[parts.offsets]
        self._degrees = np.diff(lattice.edge_offsets)
        self._has_siblings = np.repeat(self._degrees > 1, self._degrees)

    def top(self, k: int) -> tuple[list[Sample], np.ndarray]:
        """Return the top `k` paths per text and the next highest key (-inf if a text has no more paths)."""
        texts = np.arange(len(self._seeds))
        sentinel = np.full(len(texts), -1)
        starts = self._text_starts[:-1]
        frontier = _Prefixes(
            texts, _gumbel(self._counters(0, texts, starts)), sentinel, starts, sentinel
        )
        samples: list[Sample] = []
        paths: list[np.ndarray] = []
        while len(samples) < k and len(frontier.text):
            is_best = ragged.run_starts(frontier.text)
            prefixes = frontier.take(is_best)
            paths.append(self._complete(prefixes, paths))
            remaining = k - len(samples)
            sample, siblings = self._expand(
                prefixes, paths[-1], len(samples), remaining
            )
            samples.append(sample)
            frontier = _Prefixes(
                *map(np.concatenate, zip(frontier.take(~is_best), siblings))
            ).best(remaining)
        next_keys = np.full(len(texts), -np.inf)
        np.maximum.at(next_keys, frontier.text, frontier.key)
        return samples, next_keys

    def _complete(
        self, prefixes: _Prefixes, previous_paths: list[np.ndarray]
    ) -> np.ndarray:
        """Sample the rest of each path, vectorized across parts. Return the edge taken at each position, or -1."""
        lattice = self._lattice
        path = np.full(self._text_starts[-1], -1, np.int32)
        for rank, parent in enumerate(previous_paths):
            children = prefixes.take(prefixes.parent == rank)
            shared = ragged.concat_ranges(
                self._text_starts[children.text],
                children.position - self._text_starts[children.text],
            )
            path[shared] = parent[shared]
        branches = prefixes.take(prefixes.edge >= 0)
        path[branches.position] = branches.edge
        branches = branches.take(~lattice.ends_word[branches.edge])

        first_part = np.searchsorted(
            self._part_starts, prefixes.position + (prefixes.edge >= 0)
        )
        counts = self._part_offsets[prefixes.text + 1] - first_part
        parts = ragged.concat_ranges(first_part, counts)
        advance = lattice.length[branches.edge]
        position = np.append(self._part_starts[parts], branches.position + advance)
        node = np.append(
            self._part_nodes[parts], lattice.source[branches.edge] + advance
        )
        text = np.append(np.repeat(prefixes.text, counts), branches.text)
        counter = self._counters(2 * len(previous_paths) + 1, text, position)
        while len(node):
            edge = self._draw_edges(node, _uniform(counter))
            path[position] = edge
            active = np.flatnonzero(~lattice.ends_word[edge])
            advance = lattice.length[edge[active]]
            position = position[active] + advance
            node = node[active] + advance
            counter = counter[active] + advance
        return path

    def _draw_edges(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self._lattice.edge_offsets[nodes]
        active = np.flatnonzero(draws > self._lattice.cumulative[edges])
        while len(active):
            edges[active] += 1
            active = active[draws[active] > self._lattice.cumulative[edges[active]]]
        return edges

    def _expand(
        self, prefixes: _Prefixes, path: np.ndarray, rank: int, k: int
    ) -> tuple[Sample, _Prefixes]:
        """Return the completed sample and the branches off its new steps that could rank in the top `k`."""
        lattice = self._lattice
        positions = np.flatnonzero(path >= 0)
        edges = path[positions].astype(np.int64)
        offsets = np.append(
            np.searchsorted(positions, self._text_starts[prefixes.text]), len(positions)
        )
        cum_nll = ragged.lengths_to_offsets(-lattice.log_prob[edges], np.float64)
        branch_points = np.flatnonzero(self._has_siblings[edges])
        first = np.searchsorted(
            branch_points,
            np.searchsorted(positions, prefixes.position + (prefixes.edge >= 0)),
        )
        available = np.searchsorted(branch_points, offsets[1:]) - first

        def get_branches(counts: np.ndarray) -> tuple[np.ndarray, _Prefixes]:
            """Return sibling edges at each path's first `counts` branch points; keys are not yet capped at the path's."""
            steps = branch_points[ragged.concat_ranges(first, counts)]
            nodes = lattice.source[edges[steps]]
            n_siblings = self._degrees[nodes] - 1
            edge = ragged.concat_ranges(lattice.edge_offsets[nodes], n_siblings)
            steps = np.repeat(steps, n_siblings)
            path_ids = np.repeat(
                ragged.parent_indices(ragged.lengths_to_offsets(counts)), n_siblings
            )
            edge += edge >= edges[steps]
            text = prefixes.text[path_ids]
            position = positions[steps]
            noise = _gumbel(
                self._counters(2 * rank + 2, text, position)
                + lattice.length[edge] * _EDGE_STRIDE
            )
            key = (
                cum_nll[offsets[path_ids]]
                - cum_nll[steps]
                + lattice.log_prob[edge]
                + noise
            )
            return path_ids, _Prefixes(
                text, key, np.full(len(edge), rank), position, edge
            )

        # The first branch points yield enough candidates to set a threshold; prune later ones that no noise can raise to it.
        path_ids, initial_branches = get_branches(np.minimum(available, k))
        threshold = np.zeros(len(first))
        np.minimum.at(threshold, path_ids, initial_branches.key)
        cutoff = np.searchsorted(
            cum_nll, cum_nll[offsets[:-1]] + _MAX_NOISE - threshold
        )
        path_ids, candidates = get_branches(
            np.clip(np.searchsorted(branch_points, cutoff) - first, 0, available)
        )
        selected = np.flatnonzero(candidates.key >= threshold[path_ids])
        keys = -np.logaddexp(
            -prefixes.key[path_ids[selected]], -candidates.key[selected]
        )
        sample = Sample(
            prefixes.text,
            edges,
            offsets,
            -np.diff(cum_nll[offsets]) + 0.0,
            prefixes.key,
        )
        return sample, candidates.take(selected)._replace(key=keys)

    def _counters(
        self, stream: int, text: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Return RNG counters for `stream`. They depend only on the text's seed and the position within that text."""
        return (
            ragged.mix64(self._seeds + np.uint64(stream)).view(np.int64)
            - self._text_starts[:-1]
        )[text] + position


def log_inclusion(log_prob: np.ndarray, next_key: np.ndarray) -> np.ndarray:
    """Return the log-probability that a path's key exceeds `next_key`: log(1 - exp(-exp(gap)))."""
    gap = log_prob - next_key
    return np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(np.clip(gap, -30, 30)))))


def _uniform(counters: np.ndarray) -> np.ndarray:
    return (
        (ragged.mix64(counters.view(np.uint64) * _STRIDE) >> 12).view(np.int64) + 0.5
    ) * 2.0**-52


def _gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(counters)))
