"""Toxicity scoring that is robust to obfuscated spelling.

Each text is deobfuscated (see `deobfuscation`) and then scored by logistic regression on its words
and word stems. Term weights are non-negative, so padding with benign text does little to evade detection.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm import ragged, words
from ridemill.llm.batches import Columns, add_text_columns, map_text_batches
from ridemill.llm.context_trees import ContextTree
from ridemill.llm.deobfuscation import deobfuscate, fit_character_model, restore
from ridemill.llm.training import Parameters, labelled_sample, minimize, sigmoid
from ridemill.scratch import materialize

_STEM_LENGTHS = (4, 5, 6, 7)
# Smoothing term added to each text's word count, so a single word cannot dominate a very short text.
_LENGTH_PRIOR = 50
# Minimum ratio of a term's rate in toxic texts to its rate in clean texts for it to be a candidate feature.
_MIN_LIFT = 4
_L1_PENALTY = 0.01
_L2_PENALTY = 0.0002


@dataclass(frozen=True)
class ToxicityModel:
    spelling: ContextTree
    terms: list[str]
    weights: np.ndarray
    bias: float


class _Features(NamedTuple):
    """A sparse document-term matrix in CSR format."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return ragged.reduce_lists(
            np.add, weights[self.terms] * self.values, self.offsets
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_documents: int = 16_000,
    max_bytes: int = 64 << 20,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a spelling model on all `docs`, and a classifier on those that `labels` marks as toxic (1) or clean (0).

    The classifier is trained on a sample of full texts capped at `max_documents` and `max_bytes`, and
    uses at most `max_terms` terms. Without labels, it scores every text 0.5.
    """
    spelling_model = fit_character_model(docs, text_col=text_col)
    sample_df = labelled_sample(
        docs, labels, label_col, max_documents, max_bytes, id_col, text_col
    )
    sample_df = materialize(
        deobfuscate(sample_df, spelling_model).selectExpr(
            "restored_text AS text", "label", "weight", "draw"
        )
    )
    terms = _select_toxic_terms(sample_df, max_terms)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features = _features(
                words.plain_words(batch["text"]), pa.array(terms, pa.large_string())
            )
            yield {name: batch[name] for name in ("draw", "label", "weight")} | {
                "terms": ragged.to_arrow(features.terms, features.offsets),
                "values": ragged.to_arrow(features.values, features.offsets),
            }

    schema = "draw double, label double, weight double, terms array<long>, values array<double>"
    params = _fit_weights(
        map_text_batches(sample_df, extract_features, schema).toArrow().sort_by("draw"),
        len(terms),
    )
    nonzero = np.flatnonzero(params["weights"])
    return ToxicityModel(
        spelling_model,
        [terms[index] for index in nonzero],
        params["weights"][nonzero],
        params["bias"].item(),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity_score` (0 to 1) and the contributing `toxic_terms` found in the deobfuscated text.

    A trailing `*` marks a stem. Texts are never truncated. A null or empty text gets the model's minimum
    score. Does not shuffle.
    """

    def score_batch(texts: pa.Array) -> Columns:
        terms = pa.array(model.terms, pa.large_string())
        features = _features(words.plain_words(restore(texts, model.spelling)), terms)
        return {
            "toxicity_score": sigmoid(features.times(model.weights) + model.bias),
            "toxic_terms": ragged.to_arrow(
                terms.take(features.terms), features.offsets
            ),
        }

    return add_text_columns(
        docs, text_col, score_batch, "toxicity_score double, toxic_terms array<string>"
    )


def _words_and_stems(distinct_words: pa.Array) -> pa.Array:
    """Return all words followed by their prefix stems for each stem length, with null where a word is too short."""
    lengths = pc.utf8_length(distinct_words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_replace_slice(distinct_words, n, 1 << 30, "*"),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    return pa.concat_arrays([distinct_words, *stems])


def _features(tokenized: words.Words, vocabulary: pa.Array) -> _Features:
    """Compute the square root of each vocabulary term's smoothed relative frequency in each text."""
    term_lookup = (
        pc.index_in(_words_and_stems(tokenized.distinct), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    term_lookup = term_lookup.reshape(1 + len(_STEM_LENGTHS), len(tokenized.distinct))
    match_positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[tokenized.codes])
    term_ids = term_lookup[:, tokenized.codes[match_positions]]
    text_term_keys = (
        np.searchsorted(tokenized.offsets, match_positions, "right") - 1
    ) << 32 | term_ids
    text_term_keys, counts = np.unique(
        text_term_keys[term_ids >= 0], return_counts=True
    )
    text_indices = text_term_keys >> 32
    values = np.sqrt(
        counts / (np.diff(tokenized.offsets)[text_indices] + _LENGTH_PRIOR)
    )
    return _Features(
        text_term_keys & 0xFFFFFFFF,
        values,
        np.searchsorted(text_indices, np.arange(len(tokenized.offsets))),
    )


def _select_toxic_terms(sample_df: DataFrame, max_terms: int) -> list[str]:
    """Select up to `max_terms` terms most strongly associated with the toxic class."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokenized = words.plain_words(batch["text"])
            terms = _words_and_stems(tokenized.distinct).drop_null().unique()
            features = _features(tokenized, terms)
            labels = np.repeat(batch["label"].to_numpy(), np.diff(features.offsets))
            toxic_counts = np.bincount(features.terms, labels)
            clean_counts = np.bincount(features.terms, 1 - labels)
            yield {"term": terms, "toxic": toxic_counts, "clean": clean_counts}

    n_toxic_texts, n_clean_texts = sample_df.selectExpr(
        "ifnull(sum(label), 0)", "ifnull(sum(1 - label), 0)"
    ).first()
    lift = (
        F.col("toxic")
        / (n_toxic_texts + 1)
        * (n_clean_texts + 1)
        / (F.col("clean") + 0.5)
    )
    ranked_df = (
        map_text_batches(
            sample_df, count_terms, "term string, toxic double, clean double"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= 2) & (lift >= _MIN_LIFT))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "term")
    )
    return [row.term for row in ranked_df.limit(max_terms).collect()]


def _fit_weights(table: pa.Table, n_terms: int) -> Parameters:
    term_ids, offsets = ragged.from_arrow(table["terms"].combine_chunks())
    features = _Features(
        term_ids, ragged.from_arrow(table["values"].combine_chunks())[0], offsets
    )
    targets = table["label"].to_numpy()
    sample_weights = table["weight"].to_numpy()
    text_indices = ragged.parent_indices(offsets)

    def compute_gradient(params: Parameters) -> Parameters:
        errors = sample_weights * (
            sigmoid(features.times(params["weights"]) + params["bias"]) - targets
        )
        weight_gradients = np.bincount(
            term_ids, errors[text_indices] * features.values, n_terms
        )
        return {
            "weights": weight_gradients + _L1_PENALTY + _L2_PENALTY * params["weights"],
            "bias": errors.sum() + _L2_PENALTY * params["bias"],
        }

    initial_params = {"weights": np.zeros(n_terms), "bias": np.zeros(1)}
    return minimize(
        initial_params, compute_gradient, steps=500, rate=1.0, non_negative=("weights",)
    )
