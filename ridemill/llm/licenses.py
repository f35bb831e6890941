"""Detect license notices: a classifier predicts each paragraph's license family, and a template match confirms it.

The scan is a single expression of built-in functions. It needs no shuffle and no Python on the executors.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.frames import select_id_and_text, let, with_fields
from ridemill.llm.license_model import (
    UNKNOWN,
    LicenseModel,
    ngrams,
    train,
    build_vocabulary,
)
from ridemill.llm.license_templates import STOP_WORDS, TEMPLATES
from ridemill.llm.training import draw, bottom_k_sample
from ridemill.schema import to_sql_literals, quoted

# Match a blank line or a line break after the end of a sentence, so line-wrapped sentences are not split.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
_WORD_BREAK = r"[^\p{L}\p{N}]+"
_NOTICE_CANDIDATE_PATTERN = r"(?i)licen[sc]|copyright|rights reserved|permission|public domain|redistribut|commons|\bcc[0 -]|gpl"


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    max_paragraphs: int = 4_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LicenseModel:
    """Train a license classifier on `templates`, using paragraphs from `docs` as examples of the unknown class.

    Samples one paragraph from each of at most `max_paragraphs` documents and drops possible license
    notices. If `docs` is empty, the unknown class is trained only on the built-in hard negatives.
    """
    paragraphs = F.split("text", _PARAGRAPH_BREAK)
    sampled_paragraph = let(
        paragraphs, lambda items: items[F.pmod(F.hash("id"), F.size(items))]
    )
    candidates = select_id_and_text(docs, id_col, text_col).select(
        draw("id").alias("draw"), sampled_paragraph.alias("text")
    )
    negatives = (
        bottom_k_sample(candidates, docs.count(), max_paragraphs)
        .filter(~F.col("text").rlike(_NOTICE_CANDIDATE_PATTERN))
        .select(F.flatten(paragraph_ngrams("text", build_vocabulary(templates))))
    )
    return train(templates, sorted(grams for (grams,) in negatives.collect()), seed)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
    text_col: str = "text",
) -> DataFrame:
    """Add `license`, all confirmed `license_families`, and the supporting `license_findings`.

    Every paragraph is classified. It produces a finding if the predicted class is a license family (not
    unknown) with a probability of at least `min_probability`. A finding holds the zero-based `paragraph`
    index, `family`, `probability`, the family's closest `template`, `similarity` (the fraction of that
    template's n-grams in the paragraph), and `confirmed` (whether similarity is at least `min_similarity`).

    `license` is the family of the first confirmed finding, or `unknown` if there is none (e.g. null or empty text).
    """

    def add_confirmed_flag(finding: Column) -> Column:
        return finding.withField("confirmed", finding.similarity >= min_similarity)

    def summarize_findings(findings: Column) -> Column:
        families = F.filter(findings, lambda finding: finding.confirmed).family
        return F.struct(
            F.coalesce(F.get(families, 0), F.lit(UNKNOWN)).alias("license"),
            F.array_sort(F.array_distinct(families)).alias("license_families"),
            findings.alias("license_findings"),
        )

    paragraphs = paragraph_ngrams(text_col, model.weights)
    detections = F.transform(
        paragraphs,
        lambda grams, index: _detect_paragraph_license(
            grams, index, model, min_probability
        ),
    )
    return with_fields(
        docs,
        let(
            F.transform(F.array_compact(detections), add_confirmed_flag),
            summarize_findings,
        ),
    )


def paragraph_ngrams(text_col: str, vocabulary: Iterable[str]) -> Column:
    """Return each paragraph's distinct n-grams that are in `vocabulary`.

    Every vocabulary n-gram contains a non-stop word, so bigrams are only generated around those words.
    """
    anchor_words = sorted(
        {word for gram in vocabulary for word in gram.split()} - STOP_WORDS
    )
    return F.expr(f"""transform(
            transform(
                split(ifnull(string({quoted(text_col)}), ''), {to_sql_literals(_PARAGRAPH_BREAK)}),
                paragraph -> split(lower(paragraph), {to_sql_literals(_WORD_BREAK)})),
            words -> array_distinct(filter(
                flatten(array_compact(transform(words, (word, i) -> CASE WHEN word IN ({to_sql_literals(*anchor_words)})
                    THEN array(word, get(words, i - 1) || ' ' || word, word || ' ' || get(words, i + 1)) END))),
                gram -> gram IN ({to_sql_literals(*vocabulary)}))))""")


def _detect_paragraph_license(
    grams: Column, paragraph_index: Column, model: LicenseModel, min_probability: float
) -> Column:
    """Return the paragraph's license finding, or null if there is none."""

    def build_finding(prediction: Column) -> Column:
        family = F.lit(model.classes)[prediction.index]
        finding = let(
            _closest_template(grams, family, model),
            lambda closest: F.struct(
                paragraph_index.alias("paragraph"),
                family.alias("family"),
                prediction.probability.alias("probability"),
                closest.template.alias("template"),
                closest.similarity.alias("similarity"),
            ),
        )
        return F.when(
            (prediction.index > 0) & (prediction.probability >= min_probability),
            finding,
        )

    return F.when(F.size(grams) > 0, let(_predict_class(grams, model), build_finding))


def _predict_class(grams: Column, model: LicenseModel) -> Column:
    weights = _nested_literal(model.weights, "map<string, array<double>>")
    class_logits = F.aggregate(
        grams,
        _nested_literal(model.bias, "array<double>"),
        lambda acc, gram: F.zip_with(
            acc, weights[gram], lambda total, weight: total + weight
        ),
    )

    def get_top_class(logits: Column) -> Column:
        sum_exp = F.aggregate(
            logits,
            F.lit(0.0),
            lambda acc, logit: acc + F.exp(logit - F.array_max(logits)),
        )
        index = F.array_position(logits, F.array_max(logits)) - 1
        return F.struct(index.alias("index"), (1 / sum_exp).alias("probability"))

    return let(class_logits, get_top_class)


def _closest_template(grams: Column, family: Column, model: LicenseModel) -> Column:
    by_family = {
        name: [{"text": t, "grams": ngrams(t)} for t in texts]
        for name, texts in model.templates.items()
    }

    def score_template(template: Column) -> Column:
        size = F.size(template.grams)
        similarity = F.try_divide(
            F.size(F.array_intersect(template.grams, grams)), size
        )
        return F.struct(
            similarity.alias("similarity"),
            size.alias("size"),
            template.text.alias("template"),
        )

    templates = _nested_literal(
        by_family, "map<string, array<struct<text: string, grams: array<string>>>>"
    )
    return F.array_max(F.transform(templates[family], score_template))


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and parsed once, during plan optimization."""
    return F.from_json(F.lit(json.dumps(value)), schema)
