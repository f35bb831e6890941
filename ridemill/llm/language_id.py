"""Compression-based language identification: predict the language whose model gives the shortest code length.

The context trees are not pruned, so they grow with the corpus and are stored in a table. Each byte is
encoded within one branch of a tree, and a text's code length is the sum over its bytes. Branches can therefore
be sent to tasks in shards of bounded size, and the per-shard bit counts sum to the exact code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm import ragged, words
from ridemill.llm.batches import Columns, map_text_batches
from ridemill.llm.context_trees import (
    BRANCHES,
    ContextTree,
    branch_ids,
    build_tree,
    count_nodes,
    encode_ngrams,
    filter_nodes_by_branch,
    split_branches,
)
from ridemill.llm.frames import column, id_field, select_id_and_text, text_or_empty
from ridemill.scratch import materialize
from ridemill.sinks.staging import create_empty_df

UNDETERMINED = "und"
_SHARD_FIELDS = "text_hash long, shard int, bits array<double>"
_OUTPUT_COLUMNS = ("lang_pred", "lang_score", "code_bits")


@dataclass(frozen=True)
class LanguageModels:
    """Materialized tree `nodes` for each language in the sorted `names`, split by branch range into `shards`."""

    names: list[str]
    order: int
    nodes: DataFrame
    shards: list[range]

    def trees(self, shard: range) -> list[ContextTree]:
        """Build the part of each language's tree that covers the branches in `shard`."""
        nodes_by_language = (
            filter_nodes_by_branch(self.nodes, shard)
            .toArrow()
            .to_pandas()
            .groupby("name")
        )
        return [
            build_tree(nodes_by_language.get_group(language), self.order)
            for language in self.names
        ]


def fit_language_models(
    docs: DataFrame,
    *,
    order: int = 3,
    shard_nodes: int = 2_000_000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModels:
    """Fit a byte-level context tree for each language on all of its text.

    Contexts are up to `order` bytes long and are not pruned. `shard_nodes` sets how many tree nodes a task
    holds at a time and does not affect results. Rows with no language or no text are ignored, and
    duplicate rows are counted each time they occur.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language in batch["name"].unique():
                texts = batch["text"].filter(pc.equal(batch["name"], language))
                ngrams, counts = np.unique(
                    encode_ngrams(*words.to_bytes(texts), order), return_counts=True
                )
                yield {
                    "name": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "n": counts,
                }

    labeled_docs = docs.select(
        column(lang_col).cast("string").alias("name"), column(text_col).alias("text")
    ).dropna()
    nodes = materialize(
        count_nodes(
            map_text_batches(
                labeled_docs, count_ngrams, "name string, gram long, n long"
            ),
            order,
        )
    )
    languages = sorted(
        language
        for (language,) in nodes.where("depth = 0").select("name").distinct().collect()
    )
    return LanguageModels(
        languages, order, nodes, split_branches(nodes, shard_nodes) if languages else []
    )


def identify_language(
    docs: DataFrame,
    models: LanguageModels,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, its posterior `lang_score` under a uniform prior, and the full text's `code_bits` under it.

    Ties go to the language that sorts first. If the text is null or has no letters, or there are no models,
    the result is `und` with score 0 and a null code length. Every row is preserved and classified by its
    own text, even if its id is null or duplicated. Existing columns with the output names are replaced.
    The texts are scanned once per shard, and predictions are joined back on id and text hash.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )
    shard_scores = [
        create_empty_df(docs.sparkSession, f"{id_field(texts)}, {_SHARD_FIELDS}")
    ]
    shard_scores += [
        materialize(_score_shard(texts, models.trees(shard), shard))
        for shard in models.shards
    ]
    predictions = materialize(
        _predict_languages(reduce(DataFrame.union, shard_scores), models.names)
    )

    join_key = F.struct(
        column(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    return (
        docs.select(F.struct("*").alias("row"), join_key.alias("key"))
        .join(predictions, "key", "left")
        .fillna({"lang_pred": UNDETERMINED, "lang_score": 0.0})
        .select(*passthrough_cols, *_OUTPUT_COLUMNS)
    )


def code_lengths(
    texts: pa.Array, trees: list[ContextTree], shard: range = BRANCHES
) -> np.ndarray:
    """Return code lengths in bits per tree (row) and text (column), counting only the bytes encoded in `shard`."""
    data, offsets = words.to_bytes(texts)
    codes, ngrams = pd.factorize(
        encode_ngrams(data, offsets, max(tree.order for tree in trees)),
        size_hint=1 << 16,
    )
    branches = branch_ids(ngrams)
    in_shard = (branches >= shard.start) & (branches < shard.stop)

    def compute_lengths(tree: ContextTree) -> np.ndarray:
        bits = np.zeros(len(ngrams))
        bits[in_shard] = tree.bits(ngrams[in_shard])
        return ragged.reduce_lists(np.add, bits[codes], offsets)

    return np.array([compute_lengths(tree) for tree in trees])


def _score_shard(texts: DataFrame, trees: list[ContextTree], shard: range) -> DataFrame:
    """Compute the shard's `bits`, one value per tree in order, for each text that contains a letter."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            scorable_rows = batch.filter(
                pc.match_substring_regex(batch["text"], r"\pL")
            )
            bits = code_lengths(scorable_rows["text"], trees, shard)
            yield {
                "id": scorable_rows["id"],
                "text_hash": scorable_rows["text_hash"],
                "shard": np.full(len(scorable_rows), shard.start),
                "bits": ragged.to_arrow(
                    bits.T.ravel(), np.arange(len(scorable_rows) + 1) * len(trees)
                ),
            }

    return map_text_batches(texts, score_batches, f"{id_field(texts)}, {_SHARD_FIELDS}")


def _predict_languages(shard_scores: DataFrame, languages: list[str]) -> DataFrame:
    """Return the language with the fewest total bits across shards for each `key` (id and text hash)."""

    def add_bits(totals: Column, shard_bits: Column) -> Column:
        return F.zip_with(totals, shard_bits, lambda total, bits: total + bits)

    # Sort before summing so that floating-point rounding is deterministic.
    total_bits = F.aggregate(
        F.sort_array(F.collect_list("bits")),
        F.array_repeat(F.lit(0.0), len(languages)),
        add_bits,
    )
    min_bits = F.col("code_bits")
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    language = F.lit(languages).cast("array<string>")[
        F.array_position("bits", min_bits) - 1
    ]
    return (
        shard_scores.dropDuplicates(["id", "text_hash", "shard"])
        .groupBy(F.struct("id", "text_hash").alias("key"))
        .agg(total_bits.alias("bits"))
        .withColumn("code_bits", F.array_min("bits"))
        .select(
            "key",
            language.alias("lang_pred"),
            (1 / normalizer).alias("lang_score"),
            min_bits,
        )
    )
