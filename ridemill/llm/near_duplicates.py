"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2017).

Standard banding computes separate minhashes for every hash table. Here m small collections of minhashes
are computed once, and each pair of collections keys one table, giving m(m-1)/2 tables. The default 24
collections of 3 give 276 tables of 6 minhashes from 72 hashes instead of 1,656. The probability that two
texts collide in no table is 4e-5 at a similarity of 0.75, 9e-7 at 0.8, and 2e-12 at 0.9.

The algorithm avoids all-pairs comparison within a bucket without capping bucket size:

1. Collapse exact duplicates into one node.
2. Drop collections unique to one node before pairing them, since they cannot be part of a shared key.
3. Verify each bucket member against the bucket's most central member, using the full shingle sets.
4. If a bucket still spans several components, use prefix filtering (Xiao et al., 2008) to generate
   every cross-component pair that could still meet the threshold, and verify those too.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.graph.components import connected_components
from ridemill.llm import ragged
from ridemill.llm.batches import Columns, map_text_batches
from ridemill.llm.frames import (
    column,
    id_field,
    select_id_and_text,
    prepare_join_keys,
    text_or_empty,
)
from ridemill.llm.shingles import minhash_collections, shingle_sets
from ridemill.scratch import materialize


@dataclass(frozen=True)
class Similarity:
    """Texts match if their sets of `shingle_words`-word shingles have a Jaccard index of at least `threshold`."""

    threshold: float = 0.75
    shingle_words: int = 5
    collections: int = 24
    collection_size: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.collections < 2
            or min(self.shingle_words, self.collection_size) < 1
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], two collections or more, and positive sizes"
            )

    def reached(self, shared: str, size: str, other_size: str) -> Column:
        """Check the Jaccard threshold from the intersection size and both set sizes, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            F.col(shared) * (numerator + denominator)
            >= (F.col(size) + F.col(other_size)) * numerator
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the minimum id in its connected component), and `kept`.

    `kept` is true if the row has that minimum id. A text that is null or has no words has no shingles and
    matches nothing. Rows with duplicate ids are all returned, each grouped by its own text. A row with a
    null id is kept only if every id in its group is null.
    """
    grouped = _assign_duplicate_groups(
        select_id_and_text(docs, id_col, text_col), similarity
    )
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `find_near_duplicates` group, preserving all columns.

    Rows without words belong to no group and are always kept. The input rows are shuffled only if the
    set of rows to drop is too large to broadcast.
    """
    grouped = _assign_duplicate_groups(
        select_id_and_text(docs, id_col, text_col), similarity
    ).filter("n_shingles > 0")
    # Materialize before counting: Spark does not split a skewed join whose partitioning an aggregate reuses.
    assignments = materialize(grouped.select("component", "id", "digest", "kept"))
    is_first = (
        F.row_number().over(Window.partitionBy("component").orderBy("digest")) == 1
    )
    min_id_keys = (
        assignments.filter("kept")
        .groupBy("component", "id", "digest")
        .count()
        .withColumn("kept", is_first)
    )
    tied_keys = min_id_keys.filter("NOT kept OR count > 1").drop("count")
    duplicate_keys = prepare_join_keys(
        assignments.filter("NOT kept").distinct().union(tied_keys).drop("component")
    )

    rows = docs.select(F.struct("*"), column(id_col), _digest(text_col)).toDF(
        "row", "row_id", "row_digest"
    )
    join_condition = F.expr("row_id <=> id AND row_digest = digest")
    passthrough_rows = rows.join(duplicate_keys, join_condition, "left_anti")
    deduplicated_rows = rows.join(
        duplicate_keys.filter("kept"), join_condition, "left_semi"
    ).dropDuplicates(["row_id", "row_digest"])
    return passthrough_rows.union(deduplicated_rows).select("row.*")


def _assign_duplicate_groups(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketches = materialize(_minhash_sketches(texts, similarity))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.first("halves").alias("halves"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    labelled_nodes = materialize(
        nodes.join(_components(texts, nodes, similarity), "node", "left").select(
            "digest", "first_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_ids = materialize(
        labelled_nodes.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    return (
        sketches.join(labelled_nodes.join(min_ids, "component"), "digest", "left")
        .withColumn("component_id", F.coalesce("least_id", "id"))
        .withColumn("kept", F.expr("id <=> component_id"))
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text_col), 256))


def _minhash_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's MinHash sketch as `halves`: one hash per collection, any two of which form a bucket key."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            half_keys = minhash_collections(
                sets, similarity.collections, similarity.collection_size
            )
            yield {
                "id": batch["id"],
                "digest": batch["digest"],
                "n_shingles": np.diff(sets.offsets),
                "halves": ragged.to_arrow(
                    half_keys.ravel(),
                    np.arange(len(batch) + 1) * similarity.collections,
                ),
            }

    schema = f"{id_field(texts)}, digest binary, n_shingles long, halves array<long>"
    return map_text_batches(
        texts.withColumn("digest", _digest("text")), compute_sketches, schema
    )


def _components(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected `component` of each `node` that shares a bucket with another node."""
    star_edges = materialize(_bucket_star_edges(nodes))
    candidate_nodes = nodes.join(
        star_edges.selectExpr("stack(2, a, b) AS node").distinct(), "node"
    )
    candidate_texts = materialize(
        texts.join(
            prepare_join_keys(candidate_nodes.select("node", "first_id", "digest")),
            F.expr("id <=> first_id"),
        )
        .filter(_digest("text") == F.col("digest"))
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    verified_edges = materialize(_verified(star_edges, candidate_texts, similarity))
    # Most groups are star graphs, so assigning each node to a centre first leaves little for the iterative merge.
    centres = verified_edges.groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("centre")
    )
    initial_labels = candidate_texts.join(centres, "node", "left").select(
        "node", F.coalesce("centre", "node").alias("component")
    )
    labels = materialize(_merge_components(materialize(initial_labels), verified_edges))

    unresolved_texts = candidate_texts.join(
        _members_of_split_buckets(star_edges, labels), "node"
    )
    missed_edges = _verified(
        materialize(_candidate_pairs(unresolved_texts, labels, similarity)),
        candidate_texts,
        similarity,
    )
    return _merge_components(labels, missed_edges)


def _bucket_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's centre `a` with every other member `b`; `crowded` flags buckets of more than two nodes.

    The centre is the member whose collections are shared by the most nodes: typically the original among
    edited copies, or the text with the least unique content among those that share boilerplate.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = materialize(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    tie_breaker = F.xxhash64("node") / 2.0**64
    candidate_nodes = materialize(
        half_keys.join(shared_half_keys, "half")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            (F.sum("count") + tie_breaker).alias("centrality"),
        )
        .filter("size(halves) > 1")
    )
    members = (
        candidate_nodes.selectExpr("*", "posexplode(halves) AS (index, half)")
        .selectExpr(
            "node",
            "centrality",
            "half",
            "explode(slice(halves, index + 2, size(halves))) AS other_half",
        )
        .selectExpr("node", "centrality", "xxhash64(half, other_half) AS bucket")
    )
    buckets = materialize(
        members.groupBy("bucket")
        .agg(F.max_by("node", "centrality").alias("a"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        members.join(buckets, "bucket")
        .filter("node != a")
        .groupBy("a", F.col("node").alias("b"))
        .agg(F.expr("max(members) > 2 AS crowded"))
    )


def _verified(
    pairs: DataFrame, suspects: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose full shingle sets meet the similarity threshold."""

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            encoded = pa.concat_arrays(
                [batch["text"], batch["other_text"]]
            ).dictionary_encode()
            sets = shingle_sets(encoded.dictionary, similarity.shingle_words)
            pair_indices = encoded.indices.to_numpy().reshape(2, -1)
            shared = [
                len(np.intersect1d(sets.of(a), sets.of(b), assume_unique=True))
                for a, b in pair_indices.T
            ]
            size, other_size = np.diff(sets.offsets)[pair_indices]
            yield {
                "a": batch["a"],
                "b": batch["b"],
                "shared": shared,
                "size": size,
                "other_size": other_size,
            }

    # Centres can be heavily skewed. Join them last, when the pairs already carry a text and Spark sees their true size.
    text_pairs = pairs.select("a", "b").join(suspects.toDF("b", "other_text"), "b")
    text_pairs = text_pairs.join(suspects.toDF("a", "text"), "a")
    schema = "a long, b long, shared long, size long, other_size long"
    overlaps = map_text_batches(
        text_pairs, compute_overlaps, schema, ("text", "other_text")
    )
    return overlaps.filter(similarity.reached("shared", "size", "other_size")).select(
        "a", "b"
    )


def _with_components(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    return pairs.join(labels.toDF("a", "a_component"), "a").join(
        labels.toDF("b", "b_component"), "b"
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and return the updated `labels`."""
    component_edges = _with_components(edges, labels).selectExpr(
        "a_component AS a", "b_component AS b"
    )
    merged = connected_components(component_edges.filter("a != b").distinct()).toDF(
        "component", "merged"
    )
    return labels.join(merged, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _members_of_split_buckets(star_edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `node` on the `crowded` edges of any centre whose `crowded` edges span multiple components."""
    crowded_edges = star_edges.filter("crowded")
    split_centres = materialize(
        _with_components(crowded_edges, labels)
        .filter("a_component != b_component")
        .select("a")
        .distinct()
    )
    return (
        crowded_edges.join(split_centres, "a")
        .selectExpr("stack(2, a, b) AS node")
        .distinct()
    )


def _candidate_pairs(
    unresolved_texts: DataFrame, labels: DataFrame, similarity: Similarity
) -> DataFrame:
    """Generate cross-component candidate pairs (`a`, `b`), a superset of those that meet the threshold.

    With each text's shingles sorted by ascending document frequency, the overlap of two texts is bounded
    by the number of shingles from their first shared one onward. This bound prunes texts that share only
    boilerplate without pairing them, and is checked per component before it is checked per node.
    """
    prefixes = materialize(
        _prefix_shingles(unresolved_texts, similarity).join(labels, "node")
    )
    # The smaller text of a matching pair would also meet the threshold against a text of its own size.
    index_prefixes = prefixes.filter(
        similarity.reached("rest", "size", "size")
    ).selectExpr(
        "shingle",
        "component AS a_component",
        "node AS a",
        "size AS a_size",
        "rest AS a_rest",
    )
    component_bounds = materialize(
        index_prefixes.groupBy("shingle", "a_component").agg(
            F.min("a_size").alias("a_size"), F.max("a_rest").alias("a_rest")
        )
    )
    may_match = (
        F.expr("component != a_component AND a_size <= size")
        & similarity.reached("rest", "size", "a_size")
        & similarity.reached("a_rest", "size", "a_size")
    )
    probe_prefixes = (
        prefixes.join(component_bounds, "shingle")
        .filter(may_match)
        .drop("a_size", "a_rest")
    )
    pairs = probe_prefixes.join(index_prefixes, ["shingle", "a_component"]).filter(
        may_match & F.expr("a_size < size OR a < node")
    )
    return pairs.select("a", F.col("node").alias("b")).distinct()


def _prefix_shingles(unresolved_texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each node's prefix: the shingles that could be the first it shares with a matching text.

    `rest` is the number of shingles from that one onward, in ascending order of document frequency.
    """

    def build_inverted_index(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            order = np.argsort(sets.shingles)
            starts = np.flatnonzero(ragged.run_starts(sets.shingles[order]))
            entries = pa.StructArray.from_arrays(
                [batch["node"], np.diff(sets.offsets)], ["node", "size"]
            )
            posting_lists = ragged.to_arrow(
                entries.take(ragged.parent_indices(sets.offsets)[order]),
                np.append(starts, len(order)),
            )
            yield {
                "shingle": sets.shingles[order[starts]].view(np.int64),
                "holders": posting_lists,
            }

    schema = "shingle long, holders array<struct<node: long, size: long>>"
    postings = materialize(
        map_text_batches(unresolved_texts, build_inverted_index, schema)
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(F.expr("sum(size(holders)) AS texts"))
        .filter("texts > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    return (
        postings.join(shared_shingles, "shingle")
        .selectExpr("shingle", "texts", "inline(holders)")
        .select(
            "shingle",
            "node",
            "size",
            F.row_number().over(frequency_window).cast("long").alias("rest"),
        )
        .filter(similarity.reached("rest", "size", "rest"))
    )
