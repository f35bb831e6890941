"""Convert texts to sets of 64-bit word shingle hashes and compute their MinHash LSH band keys."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridemill.llm import ragged, words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingles of each text."""

    shingles: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.shingles[self.offsets[text_index] : self.offsets[text_index + 1]]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct hashed shingles of `width` words; a shorter text forms a single shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    tokenized = words.whitespace_words(pc.ascii_lower(texts))
    lengths = np.diff(tokenized.offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(
        words.hashes(tokenized.distinct)[tokenized.codes],
        np.repeat(tokenized.offsets[1:], width),
        0,
    )
    window_hashes = np.zeros(max(0, len(padded) - width), np.uint64)
    for position in range(width):
        window_hashes = (window_hashes ^ window_hashes >> 29) * _MULTIPLIER + padded[
            position : position + len(window_hashes)
        ]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = ragged.mix64(
        window_hashes[
            ragged.concat_ranges(
                tokenized.offsets[:-1] + width * np.arange(len(texts)), counts
            )
        ]
    )

    offsets = ragged.lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    distinct_mask = ragged.run_starts(shingles)
    distinct_mask[ragged.first_element_indices(offsets)] = True
    return ShingleSets(
        shingles[distinct_mask], ragged.lengths_to_offsets(distinct_mask)[offsets]
    )


def minhash_collections(sets: ShingleSets, n_bands: int, band_size: int) -> np.ndarray:
    """Compute one LSH key per text and band, each combining that band's `band_size` MinHash values."""
    shingles = sets.shingles.astype(np.uint32)
    seeds = ragged.mix64(
        np.arange(1, n_bands * band_size + 1, dtype=np.uint64) * _MULTIPLIER
    ).reshape(n_bands, band_size)
    keys = np.zeros((len(sets.offsets) - 1, n_bands), np.uint64)
    for (band, _), seed in np.ndenumerate(seeds):
        permuted = (shingles ^ np.uint32(seed >> 32)) * np.uint32(seed & 0xFFFFFFFF | 1)
        minhashes = ragged.reduce_lists(np.minimum, permuted, sets.offsets)
        keys[:, band] = ragged.mix64(keys[:, band] + seed + minhashes)
    return keys.view(np.int64)
