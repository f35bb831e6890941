"""SentencePiece encoding and decoding, with multiple distinct sampled segmentations per text.

Training on varied segmentations of a text regularizes a model (subword regularization). Sampling without
replacement avoids duplicates, and the inclusion probabilities keep estimates over segmentations unbiased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm import ragged
from ridemill.llm.batches import Columns, map_text_batches
from ridemill.llm.frames import column, id_field, select_id_and_text
from ridemill.llm.gumbel_search import GumbelSearch, log_inclusion
from ridemill.llm.piece_lattice import WORD_MARK, PieceVocabulary
from ridemill.llm.tokenizer_files import read_tokenizer_file

# Building and searching a lattice takes about 100x the memory of the input text.
_BATCH_BYTES = 1 << 20
_SAMPLE_FIELDS = (
    "sample int, piece_ids array<int>, n_pieces long, log_prob double, perturbed_log_prob double, "
    "log_inclusion double, decodes_back boolean"
)


def load_piece_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Load a unigram or BPE SentencePiece model. Defaults to `piece_bpe_32k.model` in TOKENIZER_DIR."""
    return PieceVocabulary.from_model(read_tokenizer_file(path, "piece_bpe_32k.model"))


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw `samples` segmentations of each full text without replacement, returning one row per sample.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    `alpha`: 0 is uniform, and larger values favour shorter segmentations. Output columns besides the id:

    - `sample`: the zero-based sample index, in descending order of `perturbed_log_prob`;
    - `piece_ids`, `n_pieces`, and `log_prob` (normalized over all segmentations of the text);
    - `log_inclusion`: the log inclusion probability, given the largest unsampled Gumbel key. Weights of
      exp(log_prob - log_inclusion) make a sum over the samples an unbiased estimate of the expectation;
    - `decodes_back`: whether the ids decode to the normalized text; always true with byte fallback.

    Sampling is deterministic given the id, text and `seed`, so duplicate rows get the same samples; a null
    id is treated like any other. A text with fewer segmentations returns all of them, each with inclusion
    probability 1. A null or empty text has one empty segmentation. In an unbroken run such as a row of
    dashes, all samples have a piece boundary every 1,024 bytes. Does not shuffle.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _sample_batch(batch, vocabulary, samples, alpha)

    seeded_df = select_id_and_text(docs, id_col, text_col).withColumn(
        "seed", F.xxhash64(F.lit(seed), F.expr("string(id)"))
    )
    sampled_df = map_text_batches(
        seeded_df,
        sample_partition,
        f"{id_field(seeded_df)}, {_SAMPLE_FIELDS}",
        batch_bytes=_BATCH_BYTES,
    )
    return sampled_df.withColumnRenamed("id", id_col)


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a new `decoded_text` column; null lists decode to null.

    Control pieces are skipped, null or out-of-range ids map to the unknown piece, and byte pieces
    that are invalid UTF-8 become U+FFFD. As usual in SentencePiece, U+2581 decodes to a space.
    """
    processor = vocabulary.processor
    dummy_prefix = " " if processor.normalize("a").startswith(WORD_MARK) else ""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for row_slice in ragged.batch_slices(lengths, 1 << 20):
                ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
                ids = np.where(
                    (ids >= 0) & (ids < processor.vocab_size()), ids, processor.unk_id()
                )
                decoded_bytes = vocabulary.spell(
                    ids, ragged.lengths_to_offsets(lengths[row_slice])
                ).to_pylist()
                texts = [
                    data.decode(errors="replace").removeprefix(dummy_prefix)
                    for data in decoded_bytes
                ]
                yield pa.array(texts, pa.string(), mask=id_lists[row_slice].is_null())

    return df.withColumn("decoded_text", F.arrow_udf(decode, "string")(column(ids_col)))


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, n_samples: int, alpha: float
) -> Iterator[Columns]:
    normalized = vocabulary.normalize(batch["text"])
    chunks = vocabulary.split(normalized)
    lattice = vocabulary.lattice(chunks.distinct, alpha)
    samples, threshold_keys = GumbelSearch(
        lattice, chunks, batch["seed"].to_numpy().view(np.uint64)
    ).top(n_samples)
    for sample_index, sample in enumerate(samples):
        ids, offsets = vocabulary.piece_ids(lattice.piece[sample.edges], sample.offsets)
        expected = normalized.take(sample.texts).cast(pa.large_binary())
        yield {
            "id": batch["id"].take(sample.texts),
            "sample": np.full(len(sample.texts), sample_index),
            "piece_ids": ragged.to_arrow(ids, offsets),
            "n_pieces": np.diff(offsets),
            "log_prob": sample.log_prob,
            "perturbed_log_prob": sample.key,
            "log_inclusion": log_inclusion(
                sample.log_prob, threshold_keys[sample.texts]
            ),
            "decodes_back": pc.equal(vocabulary.spell(ids, offsets), expected),
        }
