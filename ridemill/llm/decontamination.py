"""Find training documents that contain benchmark test items.

Items are indexed with BM25, and every corpus passage is run as a query against the index. Scores are
normalized by the item's score against its own text, so one threshold works for all items. Because BM25
ignores word order, each candidate is then verified by the word n-gram overlap of its question and its
answer with the passage. Matching ignores case and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.llm import ragged, words
from ridemill.llm.batches import Columns, map_text_batches
from ridemill.llm.block_max_wand import BlockMaxIndex
from ridemill.llm.frames import (
    column,
    id_field,
    select_id_and_text,
    prepare_join_keys,
    text_or_empty,
)
from ridemill.scratch import materialize
from ridemill.sinks.staging import create_empty_df

_K1, _B = 1.2, 0.75
_MIN_STRIDE = 64
_MAX_WORDS_PER_BATCH = 1 << 19
_HIT_FIELDS = "text_hash long, item long, first_word long, score double, passage string"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that an item has leaked into a passage.

    The normalized BM25 score must be at least `min_score`. A word matches if it is part of an n-gram of
    `run_words` words that also occurs in the passage, so shorter items are never flagged. Matched words
    must cover at least `min_overlap` of either the question or the answer. They must also amount to at
    least `min_words` words or the fraction `min_share` of the whole item, whichever is smaller.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 13
    min_share: float = 0.7


def split_items(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `question` and `answer` columns by splitting each item's text after the last `?`.

    If that gives no answer, the last third of the words is used instead. A null text gives two empty strings.
    """
    text = text_or_empty(text_col)
    tokens = F.split(text, r"\s+")
    split_at = F.ceil(F.size(tokens) * 2 / 3).cast("int")
    suffix = F.substring_index(text, "?", -1)
    has_answer = text.contains("?") & suffix.rlike(r"[\p{L}\p{N}]")
    question = F.when(has_answer, F.left(text, F.length(text) - F.length(suffix)))
    return benchmark.withColumns(
        {
            "question": question.otherwise(
                F.array_join(F.slice(tokens, 1, split_at), " ")
            ),
            "answer": F.when(has_answer, suffix).otherwise(
                F.array_join(F.slice(tokens, split_at + 1, split_at), " ")
            ),
        }
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    shard_postings: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per passage of `docs` and leaked item from `items` (`item_id`, `question`, `answer`).

    Each row has the document's id and `text_hash`, the passage's `first_word`, `item_id`, `score`,
    `question_overlap` and `answer_overlap`. The overlap is null for a question or answer with no words.
    Passages overlap enough that every occurrence of an item is fully contained in one. Null texts are
    treated as empty, and empty texts and items never match. Items are deduplicated.

    The corpus is never shuffled. The index is sent to tasks in shards of similar-length items, each with
    at most roughly `shard_postings` postings, and the corpus is scanned once per shard.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")
    )
    tokenized_items = materialize(_tokenize_items(items, rule))
    postings = materialize(bm25_postings(tokenized_items))
    hits = [create_empty_df(docs.sparkSession, f"{id_field(texts)}, {_HIT_FIELDS}")]
    for stride, n_postings in postings.groupBy("stride").count().collect():
        n_shards = -(-n_postings // shard_postings)
        for shard in range(n_shards):
            shard_df = postings.filter(
                (F.col("stride") == stride)
                & (F.pmod(F.xxhash64("item"), n_shards) == shard)
            )
            hits.append(
                materialize(
                    _retrieve(texts, shard_df.toArrow(), stride, rule.min_score)
                )
            )
    return _verify(
        reduce(DataFrame.union, hits).join(tokenized_items, "item"), rule
    ).withColumnRenamed("id", id_col)


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `contaminated` flag, leaked `item_ids`, and maximum score and overlaps.

    Duplicate rows and rows with null ids are preserved.
    """
    metrics = ("score", "question_overlap", "answer_overlap")
    texts = select_id_and_text(docs, id_col, text_col)
    leaks = materialize(
        find_leaks(texts, items, rule, id_col="id")
        .groupBy(F.struct("id", "text_hash").alias("key"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in metrics),
        )
    )
    return (
        texts.select(F.struct("id", F.xxhash64("text").alias("text_hash")).alias("key"))
        .join(leaks, "key", "left")
        .select(
            F.col("key.id").alias(id_col),
            F.col("score").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *metrics,
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose own text contains a leaked item, preserving all input columns."""
    leaks = find_leaks(
        select_id_and_text(docs, id_col, text_col), items, rule, id_col="id"
    )
    leak_keys = prepare_join_keys(leaks.select("id", "text_hash").distinct())
    keyed_docs = docs.select(
        F.struct("*"), column(id_col), F.xxhash64(text_or_empty(text_col))
    )
    keyed_docs = keyed_docs.toDF("row", "row_id", "row_hash")
    return keyed_docs.join(
        leak_keys, F.expr("row_id <=> id AND row_hash = text_hash"), "left_anti"
    ).select("row.*")


def bm25_postings(tokenized_items: DataFrame) -> DataFrame:
    """Return one posting per `item` and `term`. Its `impact` is the term's fraction of the item's BM25 self-score."""
    n_items, mean_length = tokenized_items.selectExpr(
        "count(1)", "ifnull(avg(size(words)), 1)"
    ).first()
    term_freqs = (
        tokenized_items.selectExpr(
            "item", "stride", "size(words) AS length", "explode(words) AS term"
        )
        .groupBy("item", "stride", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = materialize(term_freqs.groupBy("term").agg(F.count("*").alias("df")))
    tf, df = F.col("tf"), F.col("df")
    saturated_tf = (
        tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * F.col("length") / mean_length))
    )
    weight = F.log1p((n_items - df + 0.5) / (df + 0.5)) * saturated_tf
    impact = weight / F.sum(weight).over(Window.partitionBy("item"))
    return term_freqs.join(doc_freqs, "term").select(
        "item", "stride", "length", "term", impact.alias("impact")
    )


def _tokenize_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Tokenize each distinct item into `words`, adding a numeric `item` id and a `stride` of at least its length."""
    text_cols = ("question", "answer")

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = words.plain_words(texts)
        return ragged.to_arrow(tokens.distinct.take(tokens.codes), tokens.offsets)

    # Tokenize both columns in one step: each Python step in a task needs its own worker, which the executor retains.
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {"id": batch["id"]} | {
                name: tokenize(batch[name]) for name in text_cols
            }

    df = items.select(F.col("item_id").alias("id"), *text_cols).distinct()
    schema = f"{id_field(df)}, question array<string>, answer array<string>"
    df = map_text_batches(df, tokenize_batches, schema, text_cols).withColumnRenamed(
        "id", "item_id"
    )
    length_bucket = F.ceil(
        F.log(4.0, F.greatest(F.size("words") / _MIN_STRIDE, F.lit(1.0)))
    )
    return (
        df.select(
            "item_id",
            F.concat("question", "answer").alias("words"),
            F.size("question").alias("asked"),
        )
        .filter(F.size("words") >= rule.run_words)
        .withColumn("stride", (_MIN_STRIDE * F.pow(4.0, length_bucket)).cast("long"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _retrieve(
    texts: DataFrame, postings: pa.Table, stride: int, min_score: float
) -> DataFrame:
    # Items of similar length have similar impacts, so sorting by length keeps the block-max bounds tight.
    postings = postings.sort_by([("length", "ascending"), ("item", "ascending")])
    terms, items = (
        postings[name].combine_chunks().dictionary_encode() for name in ("term", "item")
    )
    index = BlockMaxIndex(
        terms.indices.to_numpy(),
        items.indices.to_numpy(),
        postings["impact"].to_numpy(),
    )
    vocabulary = terms.dictionary.cast(pa.large_string())
    item_ids = items.dictionary

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = words.plain_words(batch["text"])
            text_indices, starts, lengths = _passages(tokens.offsets, stride)
            term_ids = (
                pc.index_in(tokens.distinct, vocabulary)
                .fill_null(-1)
                .to_numpy()[tokens.codes]
            )
            hits = index.search(*_distinct_terms(term_ids, starts, lengths), min_score)
            for hit_slice in ragged.batch_slices(
                lengths[hits.query], _MAX_WORDS_PER_BATCH
            ):
                text_idx, start, length = (
                    values[hits.query[hit_slice]]
                    for values in (text_indices, starts, lengths)
                )
                hit_words = tokens.distinct.take(
                    tokens.codes[ragged.concat_ranges(start, length)]
                ).cast(pa.string())
                yield {
                    "id": batch["id"].take(text_idx),
                    "text_hash": batch["text_hash"].take(text_idx),
                    "item": item_ids.take(hits.item[hit_slice]),
                    "first_word": start - tokens.offsets[text_idx],
                    "score": hits.score[hit_slice],
                    "passage": pc.binary_join(
                        ragged.to_arrow(hit_words, ragged.lengths_to_offsets(length)),
                        " ",
                    ),
                }

    return map_text_batches(texts, search_batches, f"{id_field(texts)}, {_HIT_FIELDS}")


def _passages(
    offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and length of sliding windows of up to `2 * stride` words, `stride` words apart."""
    counts = np.maximum(1, (np.diff(offsets) - 1) // stride)
    text_indices = ragged.parent_indices(ragged.lengths_to_offsets(counts))
    starts = offsets[text_indices] + stride * ragged.concat_ranges(0, counts)
    return (
        text_indices,
        starts,
        np.minimum(2 * stride, offsets[text_indices + 1] - starts),
    )


def _distinct_terms(
    terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct term ids and their offsets, skipping out-of-vocabulary words (-1 in `terms`)."""
    prefix_counts = ragged.lengths_to_offsets(terms >= 0)
    counts = prefix_counts[starts + lengths] - prefix_counts[starts]
    passage_terms = terms[terms >= 0][
        ragged.concat_ranges(prefix_counts[starts], counts)
    ]
    keys = np.sort(
        ragged.parent_indices(ragged.lengths_to_offsets(counts)) << 32 | passage_terms
    )
    keys = keys[ragged.run_starts(keys)]
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(starts) + 1) << 32)


def _verify(hits: DataFrame, rule: LeakRule) -> DataFrame:
    def is_in_passage(start: Column) -> Column:
        ngram = F.array_join(F.slice("words", start, rule.run_words), " ")
        return F.col("passage").contains(F.concat(F.lit(" "), ngram, F.lit(" ")))

    length = F.size("words")
    n_matched = F.size("matched")
    n_question_matched = F.col("in_question")
    ngram_starts = F.filter(
        F.sequence(F.lit(1), length - rule.run_words + 1), is_in_passage
    )
    ngram_positions = F.transform(
        ngram_starts, lambda start: F.sequence(start, start + rule.run_words - 1)
    )
    return (
        hits.withColumn("passage", F.concat(F.lit(" "), "passage", F.lit(" ")))
        .withColumn(
            "matched", F.explode(F.array(F.array_distinct(F.flatten(ngram_positions))))
        )
        .filter(n_matched >= F.least(F.lit(rule.min_words), length * rule.min_share))
        .withColumn(
            "in_question",
            F.size(F.filter("matched", lambda position: position <= F.col("asked"))),
        )
        .withColumn("question_overlap", F.try_divide(n_question_matched, "asked"))
        .withColumn(
            "answer_overlap",
            F.try_divide(n_matched - n_question_matched, length - F.col("asked")),
        )
        .filter(F.greatest("question_overlap", "answer_overlap") >= rule.min_overlap)
        .select(
            "id",
            "text_hash",
            "first_word",
            "item_id",
            "score",
            "question_overlap",
            "answer_overlap",
        )
    )
