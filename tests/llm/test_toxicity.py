"""Toxicity scoring tests. The insults and their obfuscated variants are synthetic test data."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from ridemill.llm import queries, words
from ridemill.llm.context_trees import encode_ngrams
from ridemill.llm.deobfuscation import (
    deobfuscate,
    fit_character_model,
    lattice,
    restore,
)
from ridemill.llm.toxicity import fit_toxicity_model, score_toxicity
from ridemill.sources.tables import read_table
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ("idiot", "stupid", "loser")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "id!ot": "idiot",
    "$TUP1D": "stupid",
    "l o s e r.": "loser.",
    "s.t.u.p.i.d": "stupid",
    "looooser!": "loser!",
    "l 0 5 3 r": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    def make_text(i: int) -> str:
        first, second = (
            (INSULTS[i % 3], INSULTS[i // 3 % 3]) if i % 4 == 0 else ("good", "seen")
        )
        return f"{generate_text(i, 20)} {first} call {generate_text(-i, 30)} {second}"

    labels_df = make_df(
        spark, "doc_id toxic", [(i, int(i % 4 == 0)) for i in range(300)]
    )
    return fit_toxicity_model(
        documents(spark, [(i, make_text(i)) for i in range(300)]), labels_df
    )


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    expected = OBFUSCATED_INSULTS | {
        text: text
        for text in ("good, seen!", "call 555-0134 in 2022", "a b", "stupid$$$ idiot")
    }
    restored_df = deobfuscate(
        documents(spark, list(enumerate(expected))), model.spelling
    )
    assert dict(restored_df.select("text", "restored_text").collect()) == expected


@pytest.mark.parametrize(
    "span", ["1d10t", "l0ooser", "b4-d3", "s t u", "g00d!", "a11", "$e3n"]
)
def test_viterbi_finds_minimum_cost_path(model, span):
    candidates, costs = lattice(*words.to_code_points(pa.array([span + "\n"])))
    cost_by_text = {}
    for arcs in itertools.product(
        *(np.flatnonzero(np.isfinite(arc_costs)) for arc_costs in costs.T[:-1])
    ):
        text = "".join(
            chr(candidates[arc, pos])
            for pos, arc in enumerate(arcs)
            if candidates[arc, pos] >= 0
        )
        terminated_words = pa.array(
            [word + "\0" for word in re.findall("[a-z]+", text)], pa.string()
        )
        bits = model.spelling.bits(
            encode_ngrams(*words.to_bytes(terminated_words), model.spelling.order)
        ).sum()
        cost_by_text[text] = min(
            cost_by_text.get(text, np.inf),
            bits + sum(costs[arc, pos] for pos, arc in enumerate(arcs)),
        )
    assert cost_by_text[
        restore(pa.array([span]), model.spelling)[0].as_py()
    ] == pytest.approx(min(cost_by_text.values()))


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"{generate_text(700, 30)} {word}\n{generate_text(701, 20)} {word}"
        for word in (*OBFUSCATED_INSULTS, *OBFUSCATED_INSULTS.values(), "good")
    ]
    scores = [
        row.toxicity_score
        for row in score_toxicity(
            documents(spark, list(enumerate(texts))), model
        ).collect()
    ]
    assert scores[: len(OBFUSCATED_INSULTS)] == scores[len(OBFUSCATED_INSULTS) : -1]
    assert scores[-1] < 0.1 < 0.7 < min(scores[:-1])


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = score_toxicity(
        documents(spark, EDGE_CASE_ROWS, toxicity_score="old", restored_text=1), model
    ).collect()
    assert [(row.doc_id, row.text, row.restored_text) for row in rows] == [
        (*row, 1) for row in EDGE_CASE_ROWS
    ]
    assert all(rows[0].toxicity_score <= row.toxicity_score < 0.7 for row in rows)
    assert rows[0].toxic_terms == rows[1].toxic_terms == []


def test_restored_text_is_independent_of_batching(model):
    texts = [
        "l o ",
        "s e r",
        "",
        "é" * 200,
        "i d ",
        *(text or "" for _, text in EDGE_CASE_ROWS),
    ]
    unbatched = [restore(pa.array([text]), model.spelling)[0].as_py() for text in texts]
    assert restore(pa.array(texts), model.spelling).to_pylist() == unbatched


def test_character_model_bounds_alphabet_across_scripts_and_retains_rare_ngrams(spark):
    ideographs = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FA0, 60_000))
    )
    char_model = fit_character_model(
        documents(spark, [(1, ideographs), (2, "дурак " * 5_000), (3, "quiz")])
    )
    assert (
        len(char_model.levels[0].grams) < 39
        and len(char_model.levels[3].grams) < 15_000
    )
    assert int.from_bytes(b"quiz") in char_model.levels[3].grams
    assert (
        restore(
            pa.array(["д у р а к", "дуууурак", "д.у.р.а.к"]), char_model
        ).to_pylist()
        == ["дурак"] * 3
    )


def test_empty_training_data_yields_neutral_scores(spark):
    empty_df = documents(spark, [])
    untrained = fit_toxicity_model(empty_df, documents(spark, [], toxic=1))
    assert score_toxicity(empty_df, untrained).count() == 0
    rows = score_toxicity(
        documents(spark, [(1, None), (2, "w0rd")]), untrained
    ).collect()
    assert [row.toxicity_score for row in rows] == [0.5, 0.5]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_pdf = queries.toxicity_scores(spark, sample_dir).where("held_out").toPandas()
    held_out_pdf = scored_pdf.merge(read_table(spark, sample_dir, "labels").toPandas())
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.7
