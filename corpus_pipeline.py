"""Prepare a training corpus: filter and deduplicate raw documents, then encode them as token IDs.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Both classifiers are trained on the `documents` and `labels` tables in that directory.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm.decontamination import drop_contaminated, split_items
from ridemill.llm.near_duplicates import drop_near_duplicates
from ridemill.llm.quality import score_quality
from ridemill.llm.queries import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    quality_model,
    toxicity_model,
)
from ridemill.llm.segmentation import load_piece_vocabulary, sample_segmentations
from ridemill.llm.toxicity import score_toxicity
from ridemill.scratch import materialize, release_scratch
from ridemill.session import build_session
from ridemill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows scoring below `TOXICITY_THRESHOLD`, unchanged. Null and empty texts are kept."""
    scored_df = score_toxicity(_pack_rows(docs), toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("toxicity_score") < TOXICITY_THRESHOLD).select(
        "row.*"
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows scoring at least `QUALITY_THRESHOLD`, unchanged. Null and blank texts are dropped."""
    scored_df = score_quality(_pack_rows(docs), quality_model(spark, sf_dir))
    return scored_df.filter(F.col("quality_score") >= QUALITY_THRESHOLD).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each group. Rows with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the rows whose text contains no `benchmark` item, unchanged. Null and empty texts are kept."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to three distinct segmentations per row. Null or empty text yields one empty segmentation."""
    return sample_segmentations(docs, load_piece_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("segmentation", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. An empty table produces an empty result.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read by the next stage,
    so executor loss never causes an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside its text, so score columns cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("row"), "text")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and encode a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new Parquet folder for the sampled segmentations"
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.tables).write.parquet(args.output)
    release_scratch(spark)


if __name__ == "__main__":
    main()
