"""Split a batch of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridemill.llm import ragged

IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_PUNCTUATION_AS_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text `i` consists of `distinct[code]` for each code in `codes[offsets[i]:offsets[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def joined(self) -> pa.Array:
        """Concatenate each text's words without a separator."""
        data, word_offsets = to_bytes(self.distinct.take(self.codes))
        return from_bytes(data, word_offsets[self.offsets])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    return code_points, ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data = np.frombuffer(
        code_points.astype("<i4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return from_bytes(
        data, np.append(np.flatnonzero(starts_character(data)), len(data))[offsets]
    )


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def starts_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of each text's first byte and each non-whitespace byte that follows whitespace."""
    is_space = IS_SPACE[data]
    is_start = np.roll(is_space, 1) & ~is_space
    is_start[ragged.first_element_indices(offsets)] = True
    return is_start


def split_texts(
    data: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    max_word_bytes: int | None = None,
) -> Words:
    """Split texts before each byte flagged in `split_mask`.

    Oversized words are also split at character boundaries about every `max_word_bytes` bytes.
    Splitting is lossless, so `joined` reconstructs the original texts.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    if max_word_bytes is not None:
        oversized = np.flatnonzero(np.diff(starts) > max_word_bytes)
        split_counts = (starts[oversized + 1] - starts[oversized] - 1) // max_word_bytes
        split_points = np.repeat(
            starts[oversized], split_counts
        ) + max_word_bytes * ragged.concat_ranges(1, split_counts)
        while not starts_character(data[split_points]).all():
            split_points -= ~starts_character(data[split_points])
        starts = np.insert(starts, np.repeat(oversized + 1, split_counts), split_points)
    return _dictionary_encode(
        from_bytes(data, starts), np.searchsorted(starts, offsets)
    )


def whitespace_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = to_bytes(texts)
    non_space = ~IS_SPACE[data]
    continues_word = non_space & np.roll(non_space, 1)
    continues_word[ragged.first_element_indices(offsets)] = False
    starts = np.flatnonzero(non_space & ~continues_word)
    ends = np.flatnonzero(non_space & ~np.roll(continues_word, -1))
    return _dictionary_encode(
        from_bytes(data[non_space], ragged.lengths_to_offsets(ends + 1 - starts)),
        np.searchsorted(starts, offsets),
    )


def plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    # Handle ASCII with a lookup table first, so the much slower regex has little left to replace.
    cleaned = from_bytes(_PUNCTUATION_AS_SPACE[data], offsets)
    return whitespace_words(pc.replace_substring_regex(cleaned, r"[^\pL\pM\pN ]", " "))


def hashes(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )
