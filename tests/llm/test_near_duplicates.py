import itertools
import random
from importlib.resources import files

import duckdb
import pyarrow as pa
import pytest

from ridemill.llm import near_duplicates, queries
from ridemill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from ridemill.llm.shingles import minhash_collections, shingle_sets
from ridemill.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def make_numbered_words(prefix: object, start: int, stop: int) -> str:
    return " ".join(f"{prefix}w{number}" for number in range(start, stop))


def cluster_brute_force(rows) -> list[tuple[int, int, int, bool]]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[pos : pos + 5])
            for pos in range(max(len(tokens) - 4, bool(tokens)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingles
    )


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of candidate pairs in each call that compares full shingle sets."""
    counts, verify = [], near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda pairs_df, *args: counts.append(pairs_df.count())
        or verify(pairs_df, *args),
    )
    return counts


def test_lsh_collision_rate_follows_jaccard_similarity():
    texts = [
        make_numbered_words(pair_id, 0, n_words)
        for pair_id in range(3_000)
        for n_words in (34, 44)
    ]
    band_hashes = minhash_collections(shingle_sets(pa.array(texts), 5), 24, 3)
    collisions = (band_hashes[::2] == band_hashes[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(24 * 0.75**3, rel=0.02)
    assert collisions.var() == pytest.approx(24 * 0.75**3 * (1 - 0.75**3), rel=0.1)
    assert collisions.min() >= 2


def test_matches_brute_force_on_threshold_transitivity_casing_and_short_texts(spark):
    texts = [
        make_numbered_words("at", 0, 34),
        make_numbered_words("at", 0, 44),
        make_numbered_words("under", 0, 34),
        make_numbered_words("under", 0, 45),
    ]
    texts += [
        make_numbered_words("chain", start, start + 100) for start in range(300, 0, -10)
    ]
    texts += [
        "Two\tWords",
        "two  words\n",
        "two words more",
        "É a",
        "é a",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    rows = list(enumerate(texts))
    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == cluster_brute_force(rows)


def test_finds_similar_pairs_that_do_not_match_bucket_representative(
    spark, verified_pairs
):
    """With one MinHash per LSH band, these pairs mostly collide in buckets whose representative matches neither text."""
    rng = random.Random(0)
    texts = [make_numbered_words("core", 0, 12)]
    for _ in range(150):
        start = rng.randrange(60)
        texts.append(
            f"{texts[0]} {make_numbered_words('shared', start, start + rng.randint(5, 60))}"
        )
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), Similarity(collections=10, collection_size=1)
    )
    assert sorted(result_df.collect()) == cluster_brute_force(rows)
    assert verified_pairs[1] > 0


@pytest.mark.usefixtures("as_if_large")
def test_large_clusters_and_boilerplate_require_few_comparisons(spark, verified_pairs):
    original = generate_text(1, 200).split()
    boilerplate = make_numbered_words("footer", 0, 60)
    texts = [generate_text(2, 50)] * 400
    texts += [
        " ".join(original[: i % 200] + [f"edit{i}"] + original[i % 200 + 1 :])
        for i in range(400)
    ]
    texts += [
        f"{make_numbered_words(i, 0, 4 + i % 25)} {boilerplate}" for i in range(400)
    ]
    rows = list(enumerate(texts))
    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == cluster_brute_force(rows)
    assert sum(verified_pairs) < 3 * len(rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (5, generate_text(905, 40).upper()), (None, "ONE")]
    docs_df = documents(spark, rows, row=1, digest=2, kept=3, id=4)
    actual = find_near_duplicates(docs_df).collect()
    assert sort_rows((row.doc_id,) for row in actual) == sort_rows(
        (doc_id,) for doc_id, _ in rows
    )
    assert sort_rows(row for row in actual if not row.kept) == [
        (6, 36, 5, False),
        (None, 1, 4, False),
    ]
    assert sum(row.n_shingles == 0 for row in actual) == 4

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        (doc_id, text and text.lower())
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != 6
    }
    assert sort_rows(
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_and_brute_force(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        expected = conn.sql(
            files("ridemill.llm").joinpath("sql/near_duplicate_groups.sql").read_text()
        ).fetchall()
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(actual) == sorted(expected) == cluster_brute_force(docs_df.collect())
