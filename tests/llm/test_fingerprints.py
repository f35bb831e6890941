import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ridemill.llm.fingerprints import add_fingerprints, compare_trees, merkle_tree
from tests.builders import make_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents

LINES = [
    f"Line {number} starts. It goes on {number} times! It ends as {number}.\n"
    for number in range(60)
]


def compute_root_hash(text: str) -> str:
    def hash_node(level: str, parts) -> str:
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        sentences = [
            part
            for part in re.findall(r"[^.!?。]*(?:[.!?。]+\s*)?", line, re.ASCII)
            if part
        ]
        assert "".join(sentences) == line
        sections[-1].append(
            hash_node(
                "paragraph", [hash_node("sentence", sentence) for sentence in sentences]
            )
        )
        if not line.strip(" \t\r\n") or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root", [hash_node("section", section) for section in sections if section]
    )


def compare_text_pairs(spark, *pairs):
    trees_df = make_df(spark, "old new", pairs).withColumns(
        {name: merkle_tree(F.col(name)) for name in ("old", "new")}
    )
    conflicting_df = trees_df.withColumns(
        dict.fromkeys(("added", "likeness"), F.lit("old value"))
    )
    return compare_trees(conflicting_df, "old", "new").drop("old", "new").collect()


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    similar_texts = [
        "a. b",
        "a.  b",
        "a.\nb",
        "a. b\n",
        "a.\n\nb",
        "\n",
        "\n\n",
        ". a",
        "...",
        "b\na\n",
        "a\nb\n",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(similar_texts), (0, "".join(LINES))]
    result_df = add_fingerprints(documents(spark, rows, fingerprint=1, hash=2))
    assert result_df.columns == ["doc_id", "text", "hash", "fingerprint", "merkle_tree"]
    assert not [
        node for node in ("Python", "Exchange") if node in get_physical_plan(result_df)
    ]
    actual = result_df.select("doc_id", "fingerprint").collect()
    assert actual == [(doc_id, compute_root_hash(text or "")) for doc_id, text in rows]
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )


def test_tree_diff_locates_edited_sentences(spark):
    new_lines = [
        "A new opening.\n",
        *LINES[:20],
        LINES[20].replace("goes on", "stops"),
        *LINES[21:40],
        *LINES[41:],
    ]
    old_text = "".join(LINES)
    new_text = "".join(new_lines)
    (row,) = compare_text_pairs(spark, (old_text, new_text))
    assert [(leaf.paragraph, leaf.sentence) for leaf in row.removed] == [
        (20, 1),
        (40, 0),
        (40, 1),
        (40, 2),
    ]
    assert [(leaf.paragraph, leaf.sentence) for leaf in row.added] == [(0, 0), (21, 1)]
    edited_chars = len(
        new_lines[0] + LINES[40] + "It goes on 20 times! It stops 20 times! "
    )
    assert row.likeness == pytest.approx(
        (len(old_text + new_text) - edited_chars) / (len(old_text + new_text) + 1)
    )


def test_tree_diff_locates_duplicate_sentence_in_large_paragraph(spark):
    paragraph = "".join(f"Sentence {number}. " for number in range(100_000))
    (row,) = compare_text_pairs(
        spark, (paragraph + "Sentence 3. ", paragraph + "Sentence 7. ")
    )
    assert (
        [leaf.sentence for leaf in row.removed]
        == [leaf.sentence for leaf in row.added]
        == [100_000]
    )


def test_similarity_is_one_only_for_identical_texts(spark):
    pairs = [
        (None, ""),
        ("same", "same"),
        (None, "text"),
        ("this", "that"),
        ("a\nb\n", "b\na\n"),
    ]
    assert [row.likeness for row in compare_text_pairs(spark, *pairs)] == [
        1,
        1,
        0,
        0,
        8 / 9,
    ]


def test_empty_table(spark):
    assert add_fingerprints(documents(spark, [])).count() == 0
