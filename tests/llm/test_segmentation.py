import itertools
import math
import struct
from collections import defaultdict

import numpy as np
import pytest

from ridemill.llm.piece_lattice import PieceVocabulary
from ridemill.llm.segmentation import (
    decode_pieces,
    load_piece_vocabulary,
    sample_segmentations,
)
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


def enumerate_segmentations(
    vocabulary, text: str, alpha: float
) -> dict[tuple[int, ...], float]:
    """Return every segmentation of the text, mapped to its probability."""
    processor = vocabulary.processor

    def segment(suffix: str) -> list[tuple[int, ...]]:
        splits = (
            (processor.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece_id, *tail)
                for piece_id, remainder in splits
                if piece_id
                for tail in segment(remainder)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in segment(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_exhaustive_sampling_returns_each_segmentation_once(spark, vocabulary):
    expected = enumerate_segmentations(vocabulary, "the  cat", 0.5)
    rows = sample_segmentations(
        documents(spark, [(1, "the  cat")]), vocabulary, samples=len(expected) + 5
    ).collect()
    assert [row.sample for row in rows] == list(range(len(expected)))
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in rows
    } == pytest.approx(expected, rel=1e-5)
    assert all(
        a.perturbed_log_prob > b.perturbed_log_prob for a, b in itertools.pairwise(rows)
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_unigram_model_preserves_scores_and_flags_unknown_characters(spark):
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    # A synthetic model without byte fallback pieces, serialized as a protocol buffer.
    scores = {"▁": -2.5, "a": -1.5, "b": -2.25, "▁a": -3.5, "ab": -1.75, "ba": -4.5}
    model = PieceVocabulary.from_model(
        serialize_piece("<unk>", 0, 2)
        + b"".join(itertools.starmap(serialize_piece, scores.items()))
    )
    docs_df = documents(spark, [(1, " abab  a"), (2, "bz")])
    *in_vocab_rows, oov_row = (
        sample_segmentations(docs_df, model, samples=50, alpha=1)
        .orderBy("doc_id")
        .collect()
    )

    nbest_ids = model.processor.nbest_encode_as_ids("abab a", 50)
    weights = {
        tuple(ids): math.exp(sum(map(model.processor.get_score, ids)))
        for ids in nbest_ids
    }
    expected = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in in_vocab_rows
    } == pytest.approx(expected, rel=1e-5)
    assert (oov_row.piece_ids, oov_row.decodes_back) == (
        model.processor.encode("bz"),
        False,
    )


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, vocabulary):
    expected = enumerate_segmentations(vocabulary, "to be", 0.1)
    n_trials = 40_000
    docs_df = documents(spark, [(doc_id, "to be") for doc_id in range(n_trials)])
    sampled_pdf = (
        sample_segmentations(docs_df, vocabulary, samples=3, alpha=0.1)
        .toArrow()
        .to_pandas()
    )
    sampled_pdf["ids"] = sampled_pdf.piece_ids.map(lambda ids: tuple(ids.tolist()))
    second_draw_probs = {
        b: sum(p * q / (1 - p) for a, p in expected.items() if a != b)
        for b, q in expected.items()
    }
    for index, distribution in enumerate((expected, second_draw_probs)):
        frequencies = (
            sampled_pdf[sampled_pdf["sample"] == index]
            .ids.value_counts(normalize=True)
            .to_dict()
        )
        assert frequencies == pytest.approx(distribution, abs=0.008)
    estimates = (
        np.exp(sampled_pdf.log_prob - sampled_pdf.log_inclusion)
        .groupby(sampled_pdf.ids)
        .sum()
        / n_trials
    )
    assert estimates.to_dict() == pytest.approx(expected, abs=0.008)


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id % 3, 80)) for doc_id in range(12)]
    )
    rows = sample_segmentations(docs_df, vocabulary).collect()
    assert len({tuple(row.piece_ids) for row in rows}) == 36
    assert sort_rows(
        sample_segmentations(docs_df.repartition(5), vocabulary).collect()
    ) == sort_rows(rows)
    assert sort_rows(
        sample_segmentations(docs_df, vocabulary, seed=1).collect()
    ) != sort_rows(rows)


def test_edge_case_rows_round_trip(spark, vocabulary):
    sampled_df = sample_segmentations(
        documents(spark, EDGE_CASE_ROWS, seed="x", piece_ids=1, id=2), vocabulary
    )
    samples_by_doc = defaultdict(list)
    for row in decode_pieces(sampled_df, vocabulary).collect():
        assert (
            row.decodes_back
            and row.log_inclusion <= 0
            and row.n_pieces == len(row.piece_ids)
        )
        assert vocabulary.processor.decode(row.piece_ids) == row.decoded_text
        samples_by_doc[row.doc_id, row.decoded_text].append(tuple(row.piece_ids))
    counts = {
        key: (len(samples), len(set(samples)))
        for key, samples in samples_by_doc.items()
    }
    expected = {
        (doc_id, text or ""): (3, 3) if text else (1, 1)
        for doc_id, text in EDGE_CASE_ROWS
    }
    two_segmentation_counts = dict.fromkeys(
        (EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[-1]), (2, 2)
    )
    duplicate_row_counts = {EDGE_CASE_ROWS[4]: (6, 3)}
    assert counts == expected | two_segmentation_counts | duplicate_row_counts


def test_very_long_word_round_trips_with_invalid_utf8_replaced(spark, vocabulary):
    # Deliberately corrupt the text by appending 0xFF, which is never valid in UTF-8.
    docs_df = documents(spark, [(1, "ré" * 400_000)]).selectExpr(
        "doc_id", "text || string(X'FF') AS text"
    )
    rows = (
        decode_pieces(sample_segmentations(docs_df, vocabulary), vocabulary)
        .select("decoded_text")
        .collect()
    )
    assert [row.decoded_text == "ré" * 400_000 + "\ufffd" for row in rows] == [True] * 3


def test_decoding_accepts_arbitrary_id_lists(spark, vocabulary):
    hello_ids = vocabulary.processor.encode("hello")
    lead_byte_id = vocabulary.processor.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, 2],),
        ([lead_byte_id],),
        ([None, -4, 10**6],),
    ]
    decoded = decode_pieces(make_df(spark, "piece_ids", rows), vocabulary).collect()
    assert [row.decoded_text for row in decoded] == [None, "", "hello", "�", "⁇  ⁇  ⁇ "]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, vocabulary, rows):
    sampled_df = sample_segmentations(documents(spark, rows), vocabulary)
    assert [row.piece_ids for row in sampled_df.collect()] == [[]] * len(rows)
