"""Build lattices of all possible segmentations of a text under a SentencePiece vocabulary."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ridemill.llm import ragged, words

WORD_MARK = "▁"
# Force a piece boundary after this many bytes without a safe split point; such a run is not a real word.
MAX_PART_LENGTH = 1024
_POINT_BITS = 21
# Log-probabilities are quantized to multiples of this, so their sums are exact and independent of batching.
_PRECISION = 2.0**-24


class Lattice(NamedTuple):
    """A segmentation lattice. Node `i` is the position before character `i`; its edges span `edge_offsets[i:i + 2]`.

    An edge's `log_prob` is conditional on its source node, marginalized over all continuations, and
    `cumulative` is the running sum of those probabilities over a node's edges. A negative `piece` is the
    bitwise complement of an out-of-vocabulary code point.
    """

    word_offsets: np.ndarray
    edge_offsets: np.ndarray
    source: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    ends_word: np.ndarray
    log_prob: np.ndarray
    cumulative: np.ndarray


@dataclass(frozen=True)
class PieceVocabulary:
    """A trie of a model's pieces. State `n` is reached by `transitions[n - 1]` and maps to piece id `piece_at[n]`."""

    processor: SentencePieceProcessor
    transitions: pd.Index
    piece_at: np.ndarray
    log_probs: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray | None
    joinable: np.ndarray

    @classmethod
    def from_model(cls, model: bytes) -> "PieceVocabulary":
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            i: processor.id_to_piece(i).replace(WORD_MARK, " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }

        states: dict[int, int] = {}
        terminal_states = []
        joinable = np.zeros((256, 256), bool)
        for piece in pieces.values():
            state, data = 0, piece.encode()
            for character in piece:
                state = states.setdefault(
                    state << _POINT_BITS | ord(character), len(states) + 1
                )
            terminal_states.append(state)
            for pair in zip(data, data[1:]):
                joinable[pair] = True
        piece_at = np.full(len(states) + 1, -1, np.int32)
        piece_at[terminal_states] = list(pieces)

        byte_ids = [i for i in ids if processor.is_byte(i)]
        surfaces = {i: piece.encode() for i, piece in pieces.items()} | {
            i: bytes([b]) for b, i in enumerate(byte_ids)
        }
        return cls(
            processor,
            pd.Index(list(states)),
            piece_at,
            _log_probs(np.array([processor.get_score(i) for i in ids]), list(pieces)),
            pa.array(
                [surfaces.get(i) or processor.decode([i]).encode() for i in ids],
                pa.large_binary(),
            ),
            np.array(byte_ids) if byte_ids else None,
            joinable,
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, replacing each word boundary marker with a space."""
        normalized = (
            self.processor.normalize(text).replace(WORD_MARK, " ")
            for text in texts.to_pylist()
        )
        return pa.array(normalized, pa.large_string())

    def split(self, normalized: pa.Array) -> words.Words:
        """Split texts at boundaries no piece can span. A text's lattice is the concatenation of its parts' lattices."""
        data, offsets = words.to_bytes(normalized)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return words.split_texts(
            data,
            offsets,
            words.starts_character(data) & ~self.joinable.take(byte_pairs),
            MAX_PART_LENGTH,
        )

    def lattice(self, parts: pa.Array, alpha: float) -> Lattice:
        """Build the lattices of `parts`, weighting each path by its pieces' probabilities raised to `alpha`."""
        code_points, word_offsets = words.to_code_points(parts)
        remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
            len(code_points)
        )
        edge_offsets, length, piece = self._matches(code_points, word_offsets)
        degrees = np.diff(edge_offsets)
        source = np.repeat(np.arange(len(code_points), dtype=np.int32), degrees)
        ends_word = length == np.repeat(remaining.astype(np.int32), degrees)
        target = np.where(ends_word, len(code_points), source + length)
        log_prob = (alpha * np.append(self.log_probs.min(), self.log_probs)).take(
            piece + 1, mode="clip"
        )

        # Backward algorithm, vectorized over all nodes at the same distance from the end of their part.
        log_beta = np.zeros(len(code_points) + 1)
        nodes = np.flatnonzero(remaining == 1)
        while len(nodes):
            edges = ragged.concat_ranges(edge_offsets[nodes], counts := degrees[nodes])
            edge_scores = log_prob[edges] + log_beta.take(target[edges])
            log_beta[nodes] = log_norm = np.logaddexp.reduceat(
                edge_scores, ragged.lengths_to_offsets(counts)[:-1]
            )
            log_prob[edges] = _quantize(edge_scores - np.repeat(log_norm, counts))
            nodes = nodes[remaining[nodes - 1] > 1] - 1

        prefix_sums = ragged.lengths_to_offsets(
            _quantize(np.exp(log_prob, dtype=np.float32)), np.float64
        )
        cumulative = (
            prefix_sums[1:] - np.repeat(prefix_sums[edge_offsets[:-1]], degrees)
        ).astype(np.float32)
        cumulative[edge_offsets[1:] - 1] = 1
        return Lattice(
            word_offsets,
            edge_offsets,
            source,
            length,
            piece,
            ends_word,
            log_prob,
            cumulative,
        )

    def piece_ids(
        self, pieces: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode out-of-vocabulary characters as byte pieces, or as the unknown piece if there is no byte fallback."""
        if self.byte_ids is None:
            return np.where(pieces < 0, self.processor.unk_id(), pieces), offsets
        oov_indices = np.flatnonzero(pieces < 0)
        data, byte_offsets = words.to_bytes(
            words.from_code_points(
                ~pieces[oov_indices], np.arange(len(oov_indices) + 1)
            )
        )
        ids = np.insert(
            pieces, np.repeat(oov_indices, np.diff(byte_offsets)), self.byte_ids[data]
        )
        n_oov_before = np.searchsorted(oov_indices, offsets)
        return ids[ids >= 0], offsets + byte_offsets[n_oov_before] - n_oov_before

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to its normalized text, as bytes."""
        return words.Words(self.surfaces, ids, offsets).joined().cast(pa.large_binary())

    def _matches(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return offsets, lengths and ids of the pieces at each position, from longest down to the single character."""
        states = self.transitions.get_indexer(code_points.astype(np.int64)) + 1
        char_pieces = self.piece_at[states]
        # Mark part boundaries with a sentinel that no transition accepts, so matches cannot cross into the next part.
        masked_points = np.append(code_points, 0)
        masked_points[word_offsets] = (1 << _POINT_BITS) - 1

        nodes = np.flatnonzero(states)
        degrees = np.ones(len(code_points), np.int16)
        multichar_matches = []
        states = states[nodes]
        while len(nodes):
            states = self.transitions.get_indexer(
                states << _POINT_BITS
                | masked_points[nodes + (len(multichar_matches) + 1)]
            )
            active = np.flatnonzero(states >= 0)
            nodes, states = nodes[active], states[active] + 1
            matched = np.flatnonzero((pieces := self.piece_at[states]) >= 0)
            starts = nodes[matched]
            degrees[starts] = rank = degrees[starts] + 1
            multichar_matches.append((starts, rank, pieces[matched]))

        offsets = ragged.lengths_to_offsets(degrees)
        length = np.ones(offsets[-1], np.int16)
        piece = np.repeat(np.where(char_pieces < 0, ~code_points, char_pieces), degrees)
        for match_length, (starts, rank, pieces) in enumerate(multichar_matches, 2):
            edges = offsets[1:][starts] - rank
            length[edges], piece[edges] = match_length, pieces
        return offsets, length, piece


def _log_probs(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    """Return piece log-probabilities: unigram scores as they are, or BPE rank scores converted using Zipf's law."""
    values = scores[normal_ids]
    if np.array_equal(values, values.round()):
        weights = 1 / (np.arange(len(normal_ids)) + 10)
        values = np.log(weights / weights.sum())
    log_probs = np.full(len(scores), values.min())
    log_probs[normal_ids] = values
    return log_probs


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _PRECISION) * _PRECISION
