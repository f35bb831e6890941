"""Named queries that apply each corpus operator to the tables `documents`, `labels` and `benchmark`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm.byte_bpe import load_tokenizer
from ridemill.llm.decontamination import flag_contaminated, split_items
from ridemill.llm.language_id import fit_language_models, identify_language
from ridemill.llm.licenses import fit_license_model, scan_licenses
from ridemill.llm.near_duplicates import find_near_duplicates
from ridemill.llm.quality import QualityModel, fit_quality_model, score_quality
from ridemill.llm.segmentation import load_piece_vocabulary, sample_segmentations
from ridemill.llm.token_store import read_token_store, write_token_store
from ridemill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from ridemill.llm.training import in_fold
from ridemill.scratch import new_scratch_folder
from ridemill.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# (number of folds, held-out fold index). The held-out fold is excluded from training and used for evaluation.
_QUALITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (4, 2)
_TOXICITY_FOLD = (3, 1)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(_QUALITY_FOLD)
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(_TOXICITY_FOLD)
    )
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and report its highest-weighted passage."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(
        *_prediction_columns("quality_score", QUALITY_THRESHOLD, _QUALITY_FOLD),
        "n_passages",
        "key_passage"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using per-language compression models."""
    docs = read_table(spark, data_dir, "documents")
    models = fit_language_models(docs.filter(~_is_held_out(_LANGUAGE_FOLD)))
    return identify_language(docs, models).select(
        "doc_id",
        _is_held_out(_LANGUAGE_FOLD),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "code_bits",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscating its text."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        *_prediction_columns("toxicity_score", TOXICITY_THRESHOLD, _TOXICITY_FOLD),
        "toxic_terms"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the first of each group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_table(spark, data_dir, "documents"), items)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license and report the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = scan_licenses(docs, fit_license_model(docs))
    return scanned_df.select(
        "doc_id", "license", "license_families", "license_findings"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document and check that each round-trips."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), load_piece_vocabulary()
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset and checksum."""
    path = new_scratch_folder(spark, "tokens")
    write_token_store(read_table(spark, data_dir, "documents"), path, load_tokenizer())
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    return in_fold("doc_id", *fold).alias("held_out")


def _prediction_columns(
    score_col: str, threshold: float, fold: tuple[int, int]
) -> list[Column]:
    score = F.col(score_col)
    return [
        F.col("doc_id"),
        _is_held_out(fold),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]
