import zlib

import numpy as np
import pyarrow as pa
import pytest

from ridemill.llm import quality, queries
from ridemill.llm.training import labelled_sample
from ridemill.sources.tables import read_table
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# Synthetic spam, one passage long.
SPAM = "BUY!! NOW$$$ " * (quality.PASSAGE_WORDS // 2)


def make_text_with_spam(seed: int, passages_before: int, passages_after: int) -> str:
    return f"{generate_text(seed, passages_before * quality.PASSAGE_WORDS)} {SPAM}{generate_text(-seed, passages_after * quality.PASSAGE_WORDS)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            (
                generate_text(i, 30 + 5 * i)
                if i % 2
                else make_text_with_spam(i, i % 5, i % 7)
            ),
        )
        for i in range(120)
    ]
    labels_df = make_df(spark, "doc_id quality", [(i, i % 2) for i in range(120)])
    return quality.fit_quality_model(documents(spark, rows), labels_df)


def test_attention_trained_on_document_labels_locates_spam_passage(spark, model):
    rows = [
        (1, make_text_with_spam(500, 17, 3)),
        (2, generate_text(501, 21 * quality.PASSAGE_WORDS)),
    ]
    spam_row, clean_row = (
        quality.score_quality(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (spam_row.n_passages, spam_row.key_passage) == (21, 17)
    assert spam_row.key_attention > 0.5
    assert spam_row.quality_score < 0.3 < 0.9 < clean_row.quality_score


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = {
        name: rng.normal(0, 0.7, v.shape)
        for name, v in quality.initial_parameters(6, rng).items()
    }
    bags = quality.passage_features(
        pa.array([generate_text(1, 200), make_text_with_spam(2, 1, 2), ""])
    )
    targets = np.array([1, 0, 0.5])

    def compute_loss(overrides):
        scores = quality.forward(parameters | overrides, bags).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in quality.loss_gradient(parameters, bags, targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: parameters[name] + step}) - compute_loss(
            {name: parameters[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    unbatched = np.vstack(
        [quality.passage_features(pa.array([text])).features for text in texts]
    )
    assert np.array_equal(quality.passage_features(pa.array(texts)).features, unbatched)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    scored_df = quality.score_quality(
        documents(spark, EDGE_CASE_ROWS, Quality_Score="old", **{"a.b": 1}), model
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "quality_score",
        "n_passages",
        "key_passage",
        "key_attention",
    ]
    rows = scored_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert [row.quality_score for row in rows if not (row.text or "").strip()] == [
        0,
        0,
        0,
        0,
    ]
    assert max(row.n_passages for row in rows) == -(-60_000 // quality.PASSAGE_WORDS)


def test_empty_training_data_yields_neutral_scores(spark):
    empty_df = documents(spark, [])
    untrained = quality.fit_quality_model(empty_df, documents(spark, [], quality=1))
    assert quality.score_quality(empty_df, untrained).count() == 0
    assert (
        quality.score_quality(documents(spark, [(1, "word")]), untrained)
        .first()
        .quality_score
        == 0.5
    )


def test_sample_respects_size_limits_and_weights_preserve_class_proportions(spark):
    docs_df = documents(
        spark,
        [(i, generate_text(i, 20)) for i in range(400)] + EDGE_CASE_ROWS[-6:-4],
        label=9,
        weight=9,
        draw=9,
    )
    labels_df = make_df(
        spark,
        "doc_id mark",
        [(i, int(i >= 10)) for i in range(400)] + [(None, 1), (3, None), (4, 7)],
    )
    sample_pdf = labelled_sample(
        docs_df, labels_df, "mark", 60, 10**6, "doc_id", "text"
    ).toPandas()
    assert sample_pdf.groupby("label").weight.agg(["size", "sum"]).values.tolist() == [
        [10, 10],
        [30, 390],
    ]
    small_sample_pdf = labelled_sample(
        docs_df, labels_df, "mark", 60, 1_000, "doc_id", "text"
    ).toPandas()
    assert 800 < small_sample_pdf.text.str.len().sum() <= 1_000


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_pdf = queries.quality_scores(spark, sample_dir).toPandas()
    assert len(scored_pdf) == read_table(spark, sample_dir, "documents").count()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9
