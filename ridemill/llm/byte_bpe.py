"""Encode texts with a byte-level BPE tokenizer from the `tokenizers` library, caching each distinct word.

These tokenizers pre-tokenize with a fixed regex and never merge across its boundaries. Texts are split
into segments at guaranteed boundaries, and only segments missing from the worker's cache are sent to the
library. The token ids are identical to those from encoding the whole text, in a fraction of the time.
"""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ridemill.llm import ragged, words
from ridemill.llm.tokenizer_files import read_tokenizer_file

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Above this size, a worker evicts all cached segments that the current batch does not use.
_CACHE_BYTES = 64 << 20
_PARTS_PER_CALL = 4096
_PARTS_PER_RUN = 64


def load_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file; by default `byte_bpe_50k.json` in TOKENIZER_DIR."""
    return read_tokenizer_file(path, "byte_bpe_50k.json").decode()


class TextEncoder:
    """A caching tokenizer wrapper. Tokenizers other than plain byte-level BPE fall back to encoding whole texts."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(tokenizer)
        self._added = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.encode()) for token_id, token in self._added.items()
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._known = pa.table(
            {
                "part": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and each text's offset into it."""
        if not self._may_cut:
            return self._library_ids(texts)
        data, offsets = words.to_bytes(texts)
        can_split = np.ones(len(texts), bool)
        for token in self._added.values():
            can_split &= ~pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        segments = words.split_texts(
            data,
            offsets,
            _safe_split_points(data) & np.repeat(can_split, np.diff(offsets)),
        )
        packed, starts = words.to_bytes(
            self._packed_ids(segments.distinct).take(segments.codes)
        )
        return packed.view(np.uint32), starts[segments.offsets] // 4

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        cached_entries = self._known.filter(pc.is_in(self._known["part"], segments))
        uncached = segments.filter(
            pc.invert(pc.is_in(segments, cached_entries["part"]))
        )
        new_entries = [
            self._learn(uncached[i : i + _PARTS_PER_CALL])
            for i in range(0, len(uncached), _PARTS_PER_CALL)
        ]
        batch_entries = pa.concat_tables(
            [cached_entries, *new_entries]
        ).combine_chunks()
        if self._known.nbytes > _CACHE_BYTES:
            self._known = batch_entries
        elif new_entries:
            self._known = pa.concat_tables(
                [self._known, pa.concat_tables(new_entries).combine_chunks()]
            )
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(pc.index_in(segments, batch_entries["part"]))
        )

    def _learn(self, segments: pa.Array) -> pa.Table:
        """Encode segments, concatenating them at guaranteed pre-tokenizer boundaries to reduce library calls."""
        data, offsets = words.to_bytes(segments)
        is_continuation = np.append(
            (_safe_split_points(data) & (data == ord(" ")))[offsets[:-1]], False
        )
        is_continuation[::_PARTS_PER_RUN] = False
        ids, _ = self._library_ids(words.from_bytes(data, offsets[~is_continuation]))
        starts = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.table(
            {
                "part": segments,
                "ids": words.from_bytes(ids, 4 * starts).cast(pa.large_binary()),
            }
        )

    def _library_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), ragged.lengths_to_offsets(list(map(len, ids)))


def encoder_per_worker(
    spark: SparkSession, definition: str
) -> Callable[[], TextEncoder]:
    """Return a function that lazily creates one encoder per Python worker, shared by that worker's tasks in the job."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> TextEncoder:
        # Each worker has its own copy of the broadcast value, which persists across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that texts are split only by the standard ByteLevel regex and every byte belongs to exactly one token."""
    model = tokenizer.model
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            getattr(model, attr, None)
            for attr in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added
        )
    )


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag bytes that can safely start a segment: an ASCII non-letter after a letter, or space after non-whitespace."""
    is_letter = _IS_LETTER.take(data)
    previous = np.roll(data, 1)
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_multibyte_nonspace = (
        (previous > 127)
        & (np.roll(data, 2) != 0xC2)
        & (np.roll(data, 3) - np.uint8(0xE1) > 2)
    )
    after_nonspace = (previous > 32) & (previous < 128) | after_multibyte_nonspace
    return np.roll(is_letter, 1) & ~is_letter & (data < 128) | after_nonspace & (
        data == 32
    )
