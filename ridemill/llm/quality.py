"""Quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes every passage,
pools the encodings with gated attention, and scores the result. A single low-quality passage can
therefore determine the score of a long document, and the attention weights identify that passage.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridemill.llm import ragged, words
from ridemill.llm.batches import Columns, add_text_columns, map_text_batches
from ridemill.llm.training import Parameters, labelled_sample, minimize, sigmoid

PASSAGE_WORDS = 64

# Byte classes: one per ASCII punctuation mark, then lowercase, uppercase and digits. All other bytes are class 0.
_BYTE_GROUPS = (
    *string.punctuation,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
)
_BYTE_CLASS = np.array(
    [
        next((n for n, g in enumerate(_BYTE_GROUPS, 1) if chr(b) in g), 0)
        for b in range(256)
    ]
)
_LENGTH_BIN_EDGES = (2, 3, 4, 6, 9, 14, 24)
_DISTANCE_BIN_EDGES = (1, 2, 3, 5, 17, 65)
# Number of possible values for each categorical word feature.
_FEATURE_CARDINALITIES = {
    "first_byte": len(_BYTE_GROUPS) + 1,
    "last_byte": len(_BYTE_GROUPS) + 1,
    "shape": 8,
    "length": len(_LENGTH_BIN_EDGES) + 1,
    "identity": 32,
    "word_repeat": len(_DISTANCE_BIN_EDGES) + 1,
    "phrase_repeat": len(_DISTANCE_BIN_EDGES) + 1,
}
_NUM_FEATURES = sum(_FEATURE_CARDINALITIES.values()) + 1


class Bags(NamedTuple):
    """A feature matrix with one row per passage, and the row offsets of each document. Bags are never empty."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.features[ragged.concat_ranges(self.offsets[indices], sizes)],
            ragged.lengths_to_offsets(sizes),
        )


class Activations(NamedTuple):
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    parameters: Parameters


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    width: int = 32,
    steps: int = 600,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a quality model on the documents that `labels` marks as good (1) or bad (0).

    Spark samples whole texts, up to `max_documents` and `max_bytes`, and extracts passage features;
    only the features are collected to the driver. Without labels, the model scores every text 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bags = passage_features(batch["text"])
            features = ragged.to_arrow(
                bags.features.ravel(), bags.offsets * _NUM_FEATURES
            )
            yield {
                "draw": batch["draw"],
                "label": batch["label"],
                "weight": batch["weight"],
                "features": features,
            }

    sample = labelled_sample(
        docs, labels, label_col, max_documents, max_bytes, id_col, text_col
    )
    featurized = map_text_batches(
        sample,
        extract_features,
        "draw double, label double, weight double, features array<float>",
    )
    table = featurized.toArrow().sort_by("draw")
    rng = np.random.default_rng(seed)
    init_params = initial_parameters(width, rng)
    if not len(table):
        return QualityModel(init_params)

    values, offsets = ragged.from_arrow(table["features"].combine_chunks())
    bags = Bags(values.reshape(-1, _NUM_FEATURES), offsets // _NUM_FEATURES)
    targets = table["label"].to_numpy()
    weights = table["weight"].to_numpy()

    def compute_gradient(parameters: Parameters) -> Parameters:
        batch_indices = rng.choice(len(targets), 64, p=weights / weights.sum())
        grads = loss_gradient(
            parameters, bags.take(batch_indices), targets[batch_indices]
        )
        return {
            name: grad + 0.05 / len(targets) * parameters[name]
            for name, grad in grads.items()
        }

    return QualityModel(minimize(init_params, compute_gradient, steps, rate=0.02))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `quality_score` (0 to 1, higher is better), `n_passages`, `key_passage` and `key_attention`.

    Every passage is used, regardless of text length. `key_passage` is the zero-based index of the passage
    with the highest attention weight; ties go to the first. Null or whitespace-only text scores 0 and
    counts as one passage. Requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> Columns:
        bags = passage_features(texts)
        activations = forward(model.parameters, bags)
        top_passages = np.lexsort(
            (-activations.attention, ragged.parent_indices(bags.offsets))
        )[bags.offsets[:-1]]
        is_blank = pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy() == 0
        return {
            "quality_score": np.where(is_blank, 0.0, activations.scores),
            "n_passages": np.diff(bags.offsets),
            "key_passage": top_passages - bags.offsets[:-1],
            "key_attention": activations.attention[top_passages],
        }

    schema = (
        "quality_score double, n_passages long, key_passage long, key_attention double"
    )
    return add_text_columns(docs, text_col, score_batch, schema)


def passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages and compute normalized word feature histograms for each passage."""
    data, offsets = words.to_bytes(texts)
    tokens = words.split_texts(data, offsets, words.starts_word(data, offsets))
    word_counts = np.diff(tokens.offsets)
    text_indices = ragged.parent_indices(tokens.offsets)
    positions = ragged.concat_ranges(0, word_counts)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    bag_offsets = ragged.lengths_to_offsets(passage_counts)
    passage_indices = (
        bag_offsets[text_indices]
        + positions * passage_counts[text_indices] // word_counts[text_indices]
    )

    word_features = _word_features(tokens, positions)
    n_passages = bag_offsets[-1]
    sizes = np.bincount(passage_indices, minlength=n_passages)[:, None]
    histograms = [
        np.bincount(
            passage_indices * n_bins + word_features[name],
            minlength=n_passages * n_bins,
        ).reshape(-1, n_bins)
        for name, n_bins in _FEATURE_CARDINALITIES.items()
    ]
    # Frequencies in very short passages are noisy, so shrink them toward zero.
    features = np.hstack([np.hstack(histograms) / (sizes + 4), sizes / PASSAGE_WORDS])
    return Bags(features.astype(np.float32), bag_offsets)


def _word_features(tokens: words.Words, positions: np.ndarray) -> dict[str, np.ndarray]:
    trimmed = pc.ascii_rtrim_whitespace(tokens.distinct)
    data, offsets = words.to_bytes(trimmed)
    byte_classes = np.append(_BYTE_CLASS[data], 0)
    is_nonempty = np.diff(offsets) > 0
    flags = (
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_upper(trimmed),
        pc.match_substring(tokens.distinct, "\n"),
    )
    vocab_features = {
        "first_byte": byte_classes[offsets[:-1]] * is_nonempty,
        "last_byte": byte_classes[offsets[1:] - 1] * is_nonempty,
        "shape": sum(
            flag.to_numpy(zero_copy_only=False) << bit for bit, flag in enumerate(flags)
        ),
        "length": np.digitize(pc.utf8_length(trimmed).to_numpy(), _LENGTH_BIN_EDGES),
        "identity": (
            words.hashes(pc.utf8_lower(trimmed)) % _FEATURE_CARDINALITIES["identity"]
        ).astype(np.int64),
    }
    codes = (
        trimmed.dictionary_encode().indices.to_numpy().astype(np.int64)[tokens.codes]
    )
    trigram_codes = pd.factorize(
        (np.roll(codes, 2) * len(trimmed) + np.roll(codes, 1)) * len(trimmed) + codes
    )[0]
    return {name: values[tokens.codes] for name, values in vocab_features.items()} | {
        "word_repeat": _repeat_distance_bucket(codes, positions),
        "phrase_repeat": _repeat_distance_bucket(trigram_codes, positions - 2),
    }


def _repeat_distance_bucket(codes: np.ndarray, max_lookback: np.ndarray) -> np.ndarray:
    """Return the bucketed distance to each code's previous occurrence, or 0 if none is within `max_lookback`."""
    sorted_keys = np.sort(codes << 32 | np.arange(len(codes)))
    distance = np.zeros(len(codes), np.int64)
    distance[sorted_keys[1:] & 0xFFFFFFFF] = np.diff(sorted_keys)
    bucket_lookup = np.digitize(
        np.arange(_DISTANCE_BIN_EDGES[-1] + 1), _DISTANCE_BIN_EDGES
    )
    return bucket_lookup.take(distance * (distance <= max_lookback), mode="clip")


def initial_parameters(width: int, rng: np.random.Generator) -> Parameters:
    return {
        "encoder": rng.normal(0, 0.1, (_NUM_FEATURES, width)),
        "encoder_bias": np.zeros(width),
        "content": rng.normal(0, width**-0.5, (width, width // 2)),
        "gate": rng.normal(0, width**-0.5, (width, width // 2)),
        "attention": rng.normal(0, 0.1, width // 2),
        "output": np.zeros(width),
        "output_bias": np.zeros(1),
    }


def forward(parameters: Parameters, bags: Bags) -> Activations:
    starts = bags.offsets[:-1]
    bag_indices = ragged.parent_indices(bags.offsets)
    encodings = np.tanh(
        _single_threaded_matmul(bags.features, parameters["encoder"])
        + parameters["encoder_bias"]
    )
    contents = np.tanh(_single_threaded_matmul(encodings, parameters["content"]))
    gates = sigmoid(_single_threaded_matmul(encodings, parameters["gate"]))
    energy = (contents * gates) @ parameters["attention"]
    attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_indices])
    attention /= np.add.reduceat(attention, starts)[bag_indices]
    pooled = np.add.reduceat(attention[:, None] * encodings, starts)
    scores = sigmoid(pooled @ parameters["output"] + parameters["output_bias"])
    return Activations(encodings, contents, gates, attention, pooled, scores)


def loss_gradient(
    parameters: Parameters, bags: Bags, targets: np.ndarray
) -> Parameters:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encodings, contents, gates, attention, pooled, scores = forward(parameters, bags)
    bag_indices = ragged.parent_indices(bags.offsets)
    d_logit = (scores - targets) / len(targets)
    d_passage = d_logit[bag_indices] * attention
    d_energy = d_passage * ((encodings - pooled[bag_indices]) @ parameters["output"])
    d_product = np.outer(d_energy, parameters["attention"])
    d_content = d_product * gates * (1 - contents**2)
    d_gate = d_product * contents * gates * (1 - gates)
    d_encoding = np.outer(d_passage, parameters["output"])
    d_encoding += _single_threaded_matmul(
        d_content, parameters["content"].T
    ) + _single_threaded_matmul(d_gate, parameters["gate"].T)
    d_encoding *= 1 - encodings**2
    return {
        "encoder": _single_threaded_matmul(bags.features.T, d_encoding),
        "encoder_bias": d_encoding.sum(axis=0),
        "content": _single_threaded_matmul(encodings.T, d_content),
        "gate": _single_threaded_matmul(encodings.T, d_gate),
        "attention": (contents * gates).T @ d_energy,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _single_threaded_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply matrices on a single thread. For matrices this small, BLAS threads only contend with Spark's."""
    return np.einsum("ij,jk->ik", left.astype(np.float64, copy=False), right)
