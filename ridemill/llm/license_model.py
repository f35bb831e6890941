"""Train the license family classifier: logistic regression on sparse word n-grams."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from ridemill.llm import ragged
from ridemill.llm.license_templates import HARD_NEGATIVES, STOP_WORDS, CONTEXT_PHRASES
from ridemill.llm.training import Parameters, minimize

UNKNOWN = "unknown"
_NUM_VARIANTS = 40
_PENALTY = 0.05


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated logits over `classes` are `bias` plus the `weights` of the n-grams present. Class 0 is unknown."""

    classes: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    templates: Mapping[str, Sequence[str]]


def ngrams(text: str) -> list[str]:
    """Return the distinct unigrams and bigrams in a template, excluding those made up only of stop words."""
    tokens = re.findall(r"[^\W_]+", text.lower())
    return sorted(
        {
            " ".join(gram)
            for gram in (*zip(tokens), *zip(tokens, tokens[1:]))
            if set(gram) - STOP_WORDS
        }
    )


def build_vocabulary(templates: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted(
        {
            gram
            for texts in templates.values()
            for text in texts
            for gram in ngrams(text)
        }
    )


def train(
    templates: Mapping[str, Sequence[str]], background: list[list[str]], seed: int
) -> LicenseModel:
    """Train on augmented templates, using the n-grams of `background` paragraphs as negatives and as context.

    A quarter of the examples are held out to calibrate the temperature and the bias of the unknown class.
    """
    rng = np.random.default_rng(seed)
    classes = [UNKNOWN, *templates]
    vocabulary = build_vocabulary(templates)
    examples = [(0, grams) for grams in (*background, [])]
    for label, texts in enumerate([HARD_NEGATIVES, *templates.values()]):
        for text in list(texts) * _NUM_VARIANTS:
            context = (
                background[rng.integers(len(background))]
                if background and rng.random() < 0.5
                else []
            )
            examples.append(
                (label, [*ngrams(_augment_text(text, label, rng)), *context])
            )

    vocab_index = {gram: index for index, gram in enumerate(vocabulary)}
    rows = [
        sorted({vocab_index[gram] for gram in grams if gram in vocab_index})
        for _, grams in examples
    ]
    features = np.array([i for row in rows for i in row])
    offsets = ragged.lengths_to_offsets([len(row) for row in rows])
    targets = np.eye(len(classes))[[label for label, _ in examples]]
    is_holdout = rng.random(len(examples)) < 0.25
    rows_by_feature = ragged.parent_indices(offsets)[
        np.argsort(features, kind="stable")
    ]
    feature_offsets = ragged.lengths_to_offsets(
        np.bincount(features, minlength=len(vocabulary))
    )

    def compute_logits(params: Parameters) -> np.ndarray:
        return (
            ragged.reduce_lists(np.add, params["weights"][features], offsets)
            + params["bias"]
        )

    def compute_gradient(params: Parameters) -> Parameters:
        errors = (_softmax(compute_logits(params)) - targets) * ~is_holdout[:, None]
        weight_grads = ragged.reduce_lists(
            np.add, errors[rows_by_feature], feature_offsets
        )
        return {
            "weights": weight_grads + _PENALTY * params["weights"],
            "bias": errors.sum(axis=0),
        }

    initial_params = {
        "weights": np.zeros((len(vocabulary), len(classes))),
        "bias": np.zeros(len(classes)),
    }
    fitted = minimize(initial_params, compute_gradient, steps=150, rate=0.3)
    scale, shift = calibrate(compute_logits(fitted)[is_holdout], targets[is_holdout])
    weights = dict(zip(vocabulary, (scale * fitted["weights"]).round(3).tolist()))
    return LicenseModel(
        classes, weights, (scale * fitted["bias"] + shift).round(3).tolist(), templates
    )


def calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a scale for all logits and a shift for class 0 only, maximizing the likelihood of `targets`."""
    first_class_mask = np.eye(logits.shape[1])[0]

    def compute_gradient(params: Parameters) -> Parameters:
        errors = (
            _softmax(params["scale"] * logits + params["shift"] * first_class_mask)
            - targets
        )
        return {"scale": (errors * logits).sum(), "shift": errors[:, 0].sum()}

    fitted = minimize(
        {"scale": np.ones(1), "shift": np.zeros(1)},
        compute_gradient,
        steps=150,
        rate=0.05,
    )
    return fitted["scale"].item(), fitted["shift"] * first_class_mask


def _augment_text(text: str, label: int, rng: np.random.Generator) -> str:
    """Apply word dropout and, for license notices, randomly add context phrases before and after the text."""
    noisy_text = " ".join(word for word in text.split() if rng.random() > 0.05)
    context = [
        rng.choice(CONTEXT_PHRASES) if label and rng.random() < 0.4 else ""
        for _ in range(2)
    ]
    return f"{context[0]} {noisy_text} {context[1]}"


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
