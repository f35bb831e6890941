"""Normalize leetspeak, spaced-out letters and repeated letters with noisy-channel decoding.

Each input character can be kept, replaced by a letter that it resembles, or deleted. These candidates
form a lattice. The Viterbi algorithm finds the path with the lowest cost in bits: the channel cost of
its edits plus the cost of its words under a character-level language model of the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridemill.llm import ragged, words
from ridemill.llm.batches import Columns, add_text_columns, map_text_batches
from ridemill.llm.context_trees import (
    ContextTree,
    build_tree,
    count_nodes,
    encode_ngrams,
    suffix_mask,
)
from ridemill.llm.frames import column

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*~/"
# Characters that incur no cost before or after a word.
_PUNCTUATION = " \t\r\n.,;:!?\"'()"

# Channel costs, in bits.
_SUBSTITUTION_COST = 3.0
_DROP_SEPARATOR_COST = 2.0
_DROP_DOUBLE_COST = 9.0
_DROP_REPEAT_COST = 1.0
_KEEP_SPACE_COST = 4.0
_KEEP_SYMBOL_COST = 9.0

# Longer runs without whitespace are not real words and are decoded in spans of this length.
_SPAN_BYTES = 96
_LATTICE_CHARACTERS = 1 << 18
# Number of buckets for non-ASCII letters. With a-z and the two word boundaries, the alphabet has 39 symbols.
_LETTER_CLASSES = 11
_WORD_END = 0
_NO_CHAR = -1
_SUBSTITUTES = np.array(
    [
        [*map(ord, LEETSPEAK.get(chr(c), "")), _NO_CHAR, _NO_CHAR][:2]
        for c in range(128)
    ],
    np.int32,
)


def fit_character_model(
    docs: DataFrame, *, order: int = 3, text_col: str = "text"
) -> ContextTree:
    """Fit a character-level language model on every alphabetic word in the corpus.

    Each letter is conditioned on up to `order` (1 to 3) preceding letters. Contexts are not pruned: the
    alphabet size alone keeps the model under 2.4 million nodes, regardless of corpus size.
    """
    if not 1 <= order <= 3:
        raise ValueError("the order must be from 1 to 3")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = words.plain_words(batch["text"])
            is_alpha = pc.utf8_is_alpha(tokens.distinct).to_numpy(zero_copy_only=False)
            code_points, offsets = _append_end_marker(tokens.distinct.filter(is_alpha))
            codes, ngrams = pd.factorize(
                encode_ngrams(_symbols(code_points), offsets, order)
            )
            counts = np.bincount(
                codes, np.repeat(np.bincount(tokens.codes)[is_alpha], np.diff(offsets))
            )
            yield {
                "name": pa.repeat("words", len(ngrams)),
                "gram": ngrams,
                "n": counts.astype(np.int64),
            }

    texts = docs.select(column(text_col).alias("text"))
    nodes = count_nodes(
        map_text_batches(texts, count_ngrams, "name string, gram long, n long"), order
    )
    return build_tree(nodes.drop("name").toArrow().to_pandas(), order)


def deobfuscate(
    docs: DataFrame, model: ContextTree, text_col: str = "text"
) -> DataFrame:
    """Add `restored_text`, the most likely decoding of the full lowercased text (empty for null input).

    Spans with no letters, such as numbers, are left unchanged. Does not shuffle.
    """
    schema = "restored_text string"
    return add_text_columns(
        docs, text_col, lambda texts: {"restored_text": restore(texts, model)}, schema
    )


def restore(texts: pa.Array, model: ContextTree) -> pa.Array:
    """Return each text's most likely decoding. Spans are independent, so each distinct span is decoded once."""
    spans = _spans(pc.utf8_lower(texts))
    sizes = pc.binary_length(spans.distinct).to_numpy()
    decoded = [
        _decode(spans.distinct[batch], model)
        for batch in ragged.batch_slices(sizes, _LATTICE_CHARACTERS)
    ]
    return spans._replace(
        distinct=pa.concat_arrays(decoded or [spans.distinct])
    ).joined()


def _spans(texts: pa.Array) -> words.Words:
    """Split texts into words with trailing whitespace, merging three or more consecutive one-character words."""
    data, offsets = words.to_bytes(texts)
    is_start = words.starts_word(data, offsets)
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(data))
    widths = 1 + np.digitize(data[starts], (0xC0, 0xE0, 0xF0))
    after = data.take(starts + widths, mode="clip")
    isolated = (
        (lengths == widths)
        | _is_one_of(after, " \t\r\n")
        | (lengths <= widths + 2) & _is_one_of(after, ".,;:!?")
    )
    mergeable = np.append(
        isolated & np.roll((lengths == widths + 1) & (after == ord(" ")), 1), False
    )
    mergeable[np.searchsorted(starts, offsets)] = False
    is_start[
        starts[(mergeable & (np.roll(mergeable, 1) | np.roll(mergeable, -1)))[:-1]]
    ] = False
    return words.split_texts(data, offsets, is_start, _SPAN_BYTES)


def _decode(spans: pa.Array, model: ContextTree) -> pa.Array:
    code_points, offsets = _append_end_marker(spans)
    candidates, costs = lattice(code_points, offsets)
    has_alternatives = ragged.reduce_lists(
        np.logical_or, np.isfinite(costs[1:]).any(axis=0), offsets
    )
    is_ambiguous = has_alternatives & ragged.reduce_lists(
        np.logical_or, _is_letter(code_points), offsets
    )
    arcs = _viterbi(
        candidates,
        costs,
        offsets[:-1][is_ambiguous],
        np.diff(offsets)[is_ambiguous],
        model,
    )
    decoded = candidates[arcs, np.arange(len(code_points))]
    decoded[offsets[1:] - 1] = _NO_CHAR
    keep_mask = decoded != _NO_CHAR
    return words.from_code_points(
        decoded[keep_mask], ragged.lengths_to_offsets(keep_mask)[offsets]
    )


def lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoding candidates for each character and their costs (infinite where not allowed).

    The four rows are the original character, two letter substitutions, and deletion.
    """
    is_letter = _is_letter(code_points)
    span_ids = ragged.parent_indices(offsets)
    substitutes = _SUBSTITUTES.take(code_points, axis=0, mode="clip").T
    is_punct = _is_one_of(code_points, _PUNCTUATION)
    is_run_start = ragged.run_starts(code_points)
    is_run_start[offsets[:-1]] = True
    run_offsets = np.append(np.flatnonzero(is_run_start), len(code_points))
    run_ids = np.cumsum(is_run_start) - 1
    run_start = run_offsets[run_ids]
    run_stop = run_offsets[run_ids + 1]
    run_length = run_stop - run_start
    cum_letters = ragged.lengths_to_offsets(
        is_letter | (substitutes[0] != _NO_CHAR) & ~is_punct
    )
    in_word = (cum_letters[run_start] > cum_letters[offsets[:-1]][span_ids]) & (
        cum_letters[run_stop] < cum_letters[offsets[1:]][span_ids]
    )

    keep_cost = np.select(
        [is_letter | is_punct & ~in_word, code_points == ord(" ")],
        [0.0, _KEEP_SPACE_COST],
        _KEEP_SYMBOL_COST / run_length,
    )
    drop_cost = np.select(
        [
            in_word & _is_one_of(code_points, SEPARATORS),
            is_run_start | ~(is_letter | in_word),
            run_length == 2,
        ],
        [_DROP_SEPARATOR_COST, np.inf, _DROP_DOUBLE_COST],
        _DROP_REPEAT_COST / run_length,
    )
    candidates = np.vstack(
        [code_points, substitutes, np.full_like(code_points, _NO_CHAR)]
    )
    return candidates, np.vstack(
        [
            keep_cost,
            np.where(substitutes == _NO_CHAR, np.inf, _SUBSTITUTION_COST),
            drop_cost,
        ]
    )


def _viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    model: ContextTree,
) -> np.ndarray:
    """Return the lattice row on the minimum-cost path for each character, or 0 outside the given spans.

    Decoding is vectorized across spans. A state holds the last letters of the current word, and only the
    minimum-cost path into each state is kept. The end marker reduces each span to a single path.
    """
    initial_state = suffix_mask(model.order)
    span = np.arange(len(starts))
    state = np.full(len(starts), initial_state)
    cost = np.zeros(len(starts))
    backpointers = []
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths[span] > step)
        path, arc = np.nonzero(np.isfinite(costs[:, starts[span[active]] + step].T))
        parent = active[path]
        span, state = span[parent], state[parent]
        candidate = candidates[arc, starts[span] + step]
        symbol = _symbols(np.maximum(candidate, 0))
        ngram = state << 8 | symbol
        is_scored = (candidate != _NO_CHAR) & (
            (symbol != _WORD_END) | (state != initial_state)
        )
        cost = cost[parent] + costs[arc, starts[span] + step]
        cost[is_scored] += model.bits(ngram[is_scored])
        state = np.where(
            is_scored,
            np.where(symbol == _WORD_END, initial_state, ngram & initial_state),
            state,
        )
        best = _argmin_by_key(span << 8 * model.order | state, cost)
        span = span[best]
        state = state[best]
        cost = cost[best]
        backpointers.append(
            (
                span.astype(np.int32),
                parent[best].astype(np.int32),
                arc[best].astype(np.int8),
            )
        )

    arcs = np.zeros(candidates.shape[1], np.int8)
    paths = np.zeros(0, np.int64)
    for step, (span, parent, arc) in reversed(list(enumerate(backpointers))):
        paths = np.append(paths, np.flatnonzero(lengths[span] == step + 1))
        arcs[starts[span[paths]] + step] = arc[paths]
        paths = parent[paths]
    return arcs


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    is_group_start = ragged.run_starts(keys[order])
    costs = costs[order]
    group_ids = np.cumsum(is_group_start) - 1
    min_indices = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_indices[ragged.run_starts(group_ids[min_indices])]]


def _append_end_marker(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = words.to_code_points(spans)
    return np.insert(code_points, offsets[1:], ord("\n")), offsets + np.arange(
        len(offsets)
    )


def _symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to the model's alphabet: ASCII letters, non-ASCII letter buckets, and end of word."""
    letters = np.where(
        code_points < 128, code_points, 128 + code_points % _LETTER_CLASSES
    )
    return np.where(_is_letter(code_points), letters, _WORD_END).astype(np.uint8)


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    return np.char.isalpha(code_points.view("<U1"))


def _is_one_of(code_points: np.ndarray, ascii_characters: str) -> np.ndarray:
    return np.array([chr(code) in ascii_characters for code in range(128)]).take(
        code_points, mode="clip"
    )
