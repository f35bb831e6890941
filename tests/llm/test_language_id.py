import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridemill.llm import queries
from ridemill.llm.context_trees import BRANCHES, branch_ids
from ridemill.llm.language_id import (
    code_lengths,
    fit_language_models,
    identify_language,
)
from ridemill.sources.tables import read_table
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

TRAINING_SAMPLES = [
    ("aa", generate_text(1, 300)),
    ("aa", "abracadabra"),
    ("bb", "über ölige Äcker öfter üben"),
    ("bb", "über ölige Äcker öfter üben"),
    ("cc", ""),
    ("dd", None),
    (None, "unlabelled"),
]


def compute_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits from a byte-by-byte reference implementation of PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        data = b"\xff" * order + training_text.encode()
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[pos - depth : pos]][data[pos]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[pos - depth : pos]] for depth in range(order, -1, -1)),
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[data[pos]] or len(counts)))
            if counts[data[pos]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(make_df(spark, "lang text", TRAINING_SAMPLES))


def test_code_lengths_match_reference_ppm(models):
    texts = ["abracadabra", "", generate_text(2, 50), "öfter 語"]
    assert models.names == ["aa", "bb"]
    for name, tree in zip(models.names, models.trees(BRANCHES)):
        training_texts = [text for lang, text in TRAINING_SAMPLES if lang == name]
        assert code_lengths(pa.array(texts), [tree])[0] == pytest.approx(
            [compute_ppm_bits(training_texts, text, 3) for text in texts]
        )


def test_shards_respect_size_limit_and_probabilities_sum_to_one(spark):
    models = fit_language_models(
        make_df(spark, "lang text", TRAINING_SAMPLES), order=4, shard_nodes=1_000
    )
    assert len(models.shards) > 1 and [
        branch for shard in models.shards for branch in shard
    ] == list(BRANCHES)
    for shard in models.shards:
        trees = models.trees(shard)
        assert sum(len(level.grams) for tree in trees for level in tree.levels) <= 1_200
        for context in (b"abra", b"ba d", b"zzzz"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            if int(branch_ids(ngrams)[0]) in shard:
                assert np.exp2(-trees[0].bits(ngrams)).sum() == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("order", "shard_nodes"), [(1, 100), (3, 600)])
def test_sharded_code_lengths_match_reference_ppm(spark, order, shard_nodes):
    models = fit_language_models(
        make_df(spark, "lang text", TRAINING_SAMPLES),
        order=order,
        shard_nodes=shard_nodes,
    )
    assert len(models.shards) > 2
    rows = [
        (1, "abracadabra"),
        (1, "abracadabra"),
        (1, "öfter 語"),
        (None, generate_text(2, 50)),
        (None, "üben"),
    ]
    predictions = identify_language(
        documents(spark, rows, row=1, key=2, bits=3), models
    ).collect()
    assert sort_rows(row[:5] for row in predictions) == sort_rows(
        (*row, 1, 2, 3) for row in rows
    )
    texts_by_lang = {
        name: [text for lang, text in TRAINING_SAMPLES if lang == name]
        for name in models.names
    }
    for row in predictions:
        bits, name = min(
            (compute_ppm_bits(texts, row.text, order), name)
            for name, texts in texts_by_lang.items()
        )
        assert (row.lang_pred, row.code_bits) == (name, pytest.approx(bits))


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    tied_samples = [("ab", text) for lang, text in TRAINING_SAMPLES if lang == "aa"]
    models = fit_language_models(
        make_df(spark, "lang text", TRAINING_SAMPLES + tied_samples)
    )
    rows = identify_language(
        documents(spark, EDGE_CASE_ROWS, lang_pred=1), models
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.lang_score, row.code_bits) == ("und", 0, None)
    assert {
        (row.lang_pred, round(row.lang_score, 6))
        for row in rows
        if row.doc_id in (5, 9)
    } == {("aa", 0.5)}


def test_empty_training_data_predicts_undetermined_language(spark):
    empty_df = documents(spark, [], lang="aa")
    untrained = fit_language_models(empty_df)
    assert untrained.names == []
    assert identify_language(empty_df, untrained).count() == 0
    assert (
        identify_language(documents(spark, [(1, "word")]), untrained).first().lang_pred
        == "und"
    )


def test_handles_input_without_letters(spark, models):
    assert identify_language(documents(spark, []), models).count() == 0
    assert identify_language(documents(spark, [(1, "12")]), models).collect() == [
        (1, "12", "und", 0, None)
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.99
    )
