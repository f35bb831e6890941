"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from ridemill.llm import queries, ragged
from ridemill.llm.block_max_wand import BlockMaxIndex
from ridemill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)
from ridemill.sources.tables import read_table
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

BENCHMARK_ITEMS = [
    (i, generate_text(100 + i, 20 + i), generate_text(200 + i, 10)) for i in range(20)
] + [(20, generate_text(120, 300), generate_text(220, 9))]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id question answer", items)


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    impacts = rng.random((80, 101)) * (
        rng.random((80, 101)) < 2 / np.arange(2, 82)[:, None] + 0.05
    )
    impacts /= impacts.sum(axis=0)
    query_terms = rng.random((300, 80)) < rng.random((300, 1)) * 0.6
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    hits = index.search(
        np.nonzero(query_terms)[1],
        ragged.lengths_to_offsets(query_terms.sum(axis=1)),
        threshold,
    )
    scores = query_terms @ impacts
    assert sorted(zip(hits.query, hits.item)) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert hits.score == pytest.approx(scores[hits.query, hits.item])


def test_detects_full_edited_and_partial_leaks_but_not_reordered_words_or_fragments(
    spark,
):
    def get_item_text(item_id: int) -> str:
        return " ".join(BENCHMARK_ITEMS[item_id][1:])

    rows = [
        (i, f"{generate_text(i, i)} {get_item_text(i % 20)} {generate_text(-i, 70)}")
        for i in range(1, 140)
    ]
    expected = {(doc_id, doc_id % 20) for doc_id, _ in rows} | {
        (200, 1),
        (201, 2),
        (202, 3),
        (203, 20),
    }
    rows += [
        (200, get_item_text(1).upper().replace(" ", " -\n")),
        (
            201,
            " ".join(
                get_item_text(2).split()[:12]
                + ["inserted"]
                + get_item_text(2).split()[13:]
            ),
        ),
        (202, BENCHMARK_ITEMS[3][1]),
        (203, f"{generate_text(7, 5_000)} {get_item_text(20)}"),
        (204, " ".join(sorted(get_item_text(4).split()))),
        (205, " ".join(get_item_text(5).split()[:7])),
    ]
    leaks = find_leaks(
        documents(spark, rows), make_benchmark_df(spark), shard_postings=400
    ).collect()
    assert {(leak.doc_id, leak.item_id) for leak in leaks} == expected
    full_match_ids = {
        leak.doc_id
        for leak in leaks
        if leak.question_overlap == leak.answer_overlap == 1
    }
    assert full_match_ids == {*range(1, 140), 200, 203}

    (question_only_leak,) = (leak for leak in leaks if leak.doc_id == 202)
    term_counts = [
        Counter(re.findall(r"\w+", get_item_text(item_id)))
        for item_id in range(len(BENCHMARK_ITEMS))
    ]
    relative_length = (
        term_counts[3].total()
        * len(term_counts)
        / sum(counts.total() for counts in term_counts)
    )
    weights = {}
    for term, tf in term_counts[3].items():
        doc_freq = sum(term in counts for counts in term_counts)
        weights[term] = (
            math.log1p((len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            / (tf + 0.3 + 0.9 * relative_length)
        )
    expected_score = sum(
        weights[term] for term in set(re.findall(r"\w+", BENCHMARK_ITEMS[3][1]))
    ) / sum(weights.values())
    assert question_only_leak[-3:] == pytest.approx((expected_score, 1, 0))


def test_handles_edge_case_rows_and_items_with_conflicting_columns(spark):
    edge_case_items = [
        (1, generate_text(906, 40), None),
        (1, generate_text(906, 40), None),
        (2, None, generate_text(907, 40)),
        (3, None, None),
    ]
    benchmark_df = make_benchmark_df(spark, [*edge_case_items, (4, "one", "")])
    docs_df = documents(spark, EDGE_CASE_ROWS, row=1, id=2, score=3, item_id=4)
    flagged_rows = flag_contaminated(docs_df, benchmark_df).collect()
    assert len(flagged_rows) == len(EDGE_CASE_ROWS)
    assert sort_rows(
        (row.doc_id, row.item_ids) for row in flagged_rows if row.contaminated
    ) == [(5, [1]), (None, [2])]
    clean_rows = [
        (*row, 1, 2, 3, 4)
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(906, 40), generate_text(907, 40))
    ]
    assert sort_rows(drop_contaminated(docs_df, benchmark_df).collect()) == sort_rows(
        clean_rows
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(documents(spark, []), make_benchmark_df(spark)).count() == 0
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark).limit(0)
    ).count() == len(EDGE_CASE_ROWS)


def test_splits_item_text_into_question_and_answer(spark):
    items_df = make_df(
        spark,
        "text",
        [("Why? How so? Just so.",), ("a b c d e f",), ("is it so?",), (None,)],
    )
    expected = [
        ("Why? How so?", " Just so."),
        ("a b c d", "e f"),
        ("is it", "so?"),
        ("", ""),
    ]
    assert split_items(items_df).select("question", "answer").collect() == expected


def test_query_flags_documents_sharing_long_ngram_with_benchmark(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple[str, ...]]:
        tokens = re.findall(r"\w+", text.lower())
        return {tuple(tokens[start : start + 11]) for start in range(len(tokens) - 10)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in read_table(spark, sample_dir, "benchmark").collect()
        )
    )
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = {
        doc.doc_id: bool(benchmark_ngrams & extract_ngrams(doc.text)) for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
