"""A static, interleaved rANS (range asymmetric numeral systems) entropy coder (Duda, 2013; Giesen, 2014).

Ids are split into independent blocks. Within a block they are assigned round-robin to `LANES` 63-bit
coder states, which share one stream of 32-bit words. A checkpoint stores the states and the stream
offset every `CHECKPOINT_INTERVAL` ids, so each segment can be decoded independently.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ridemill.llm import ragged

SCALE_BITS = 20
LANES = 64
CHECKPOINT_INTERVAL = 512 * LANES
BLOCK_SIZE = 2 * CHECKPOINT_INTERVAL
CHECKPOINT = np.dtype([("word", "<u4"), ("ids_crc32", "<u4"), ("states", "<i8", LANES)])

_TOTAL_FREQUENCY = 1 << SCALE_BITS
_MIN_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class Block(NamedTuple):
    """An encoded block. `crc32` covers the stored bytes; each checkpoint also has a checksum of its decoded ids."""

    n_ids: int
    checkpoints: bytes
    words: bytes
    crc32: int


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to sum to 2**SCALE_BITS, giving every observed id a frequency of at least 1."""
    observed = counts > 0
    if observed.sum() > _TOTAL_FREQUENCY:
        raise ValueError(f"a frequency table holds at most {_TOTAL_FREQUENCY} ids")
    frequencies = observed + (
        counts / max(counts.sum(), 1) * (_TOTAL_FREQUENCY - observed.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


class Coder:
    def __init__(self, frequencies: np.ndarray):
        # Add a padding id for the last block. It spans the full range, so encoding it leaves the state unchanged.
        self._frequencies = np.append(frequencies, _TOTAL_FREQUENCY)
        self._starts = np.append(ragged.lengths_to_offsets(frequencies)[:-1], 0)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, ids: np.ndarray) -> list[Block]:
        """Encode `ids` in reverse order, vectorized across all blocks and lanes."""
        n_blocks = -(-len(ids) // BLOCK_SIZE)
        n_steps = min(BLOCK_SIZE, len(ids) + LANES - 1) // LANES
        padded = np.full(n_blocks * BLOCK_SIZE, len(self._frequencies) - 1)
        padded[: len(ids)] = ids
        if not self._frequencies[padded].all():
            raise ValueError("an id is missing from the frequency table")
        padded = padded.reshape(n_blocks, BLOCK_SIZE // LANES, LANES)

        states = np.full((n_blocks, LANES), _MIN_STATE)
        low_words = np.zeros(padded.shape, "<u4")
        emit_mask = np.zeros(padded.shape, bool)
        checkpoints = np.zeros(
            (n_blocks, BLOCK_SIZE // CHECKPOINT_INTERVAL), CHECKPOINT
        )
        for step in reversed(range(n_steps)):
            frequency = self._frequencies[padded[:, step]]
            low_words[:, step], emit_mask[:, step] = (
                states,
                states >> 63 - SCALE_BITS >= frequency,
            )
            quotient, remainder = np.divmod(
                states >> 32 * emit_mask[:, step], frequency
            )
            states = (
                (quotient << SCALE_BITS) + remainder + self._starts[padded[:, step]]
            )
            if step * LANES % CHECKPOINT_INTERVAL == 0:
                checkpoints["states"][:, step * LANES // CHECKPOINT_INTERVAL] = states
        return [
            _block(
                ids[block_index * BLOCK_SIZE : (block_index + 1) * BLOCK_SIZE], *parts
            )
            for block_index, parts in enumerate(zip(checkpoints, low_words, emit_mask))
        ]

    def decode(self, blocks: Sequence[Block]) -> np.ndarray:
        """Decode `blocks` to ids, vectorized across all checkpoints, and verify the checksums."""
        if not blocks:
            return np.zeros(0, "<u4")
        if any(
            zlib.crc32(block.checkpoints + block.words) != block.crc32
            for block in blocks
        ):
            raise CorruptBlockError(
                "the bytes of a block are not those that were written"
            )
        checkpoints = np.frombuffer(
            b"".join(block.checkpoints for block in blocks), CHECKPOINT
        )
        stream = np.frombuffer(
            b"".join([*(block.words for block in blocks), bytes(4)]), "<u4"
        )
        segments = [
            (i, min(CHECKPOINT_INTERVAL, b.n_ids - start))
            for i, b in enumerate(blocks)
            for start in range(0, b.n_ids, CHECKPOINT_INTERVAL)
        ]
        block_indices, lengths = np.array(segments).T
        block_offsets = ragged.lengths_to_offsets(
            [len(block.words) // 4 for block in blocks]
        )

        states = checkpoints["states"]
        positions = (block_offsets[block_indices] + checkpoints["word"] - 1)[:, None]
        ids = np.empty((len(checkpoints), CHECKPOINT_INTERVAL // LANES, LANES), "<u4")
        # Lanes past the end of their segment keep reading. They read last, so valid lanes are unaffected.
        for step in range(-(-lengths.max() // LANES)):
            slots = states & _TOTAL_FREQUENCY - 1
            ids[:, step] = symbols = self._id_of_slot[slots].astype(np.int64)
            states = (
                self._frequencies[symbols] * (states >> SCALE_BITS)
                + slots
                - self._starts[symbols]
            )
            needs_renorm = states < _MIN_STATE
            positions = positions[:, -1:] + needs_renorm.cumsum(axis=1)
            states = (
                states << 32 * needs_renorm
                | stream.take(positions, mode="clip") * needs_renorm
            )

        decoded = [segment.ravel()[:length] for segment, length in zip(ids, lengths)]
        if [zlib.crc32(segment) for segment in decoded] != checkpoints[
            "ids_crc32"
        ].tolist():
            raise CorruptBlockError(
                "a block decodes to other ids than were written; is this its frequency table?"
            )
        return np.concatenate(decoded)


def _block(
    ids: np.ndarray,
    checkpoints: np.ndarray,
    low_words: np.ndarray,
    emit_mask: np.ndarray,
) -> Block:
    starts = range(0, len(ids), CHECKPOINT_INTERVAL)
    checkpoints = checkpoints[: len(starts)]
    checkpoints["word"] = [
        np.count_nonzero(emit_mask[: start // LANES]) for start in starts
    ]
    checkpoints["ids_crc32"] = [
        zlib.crc32(ids[start : start + CHECKPOINT_INTERVAL].astype("<u4"))
        for start in starts
    ]
    header = checkpoints.tobytes()
    words = low_words[emit_mask].tobytes()
    return Block(len(ids), header, words, zlib.crc32(header + words))
