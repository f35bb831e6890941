"""Write output to a hidden staging folder and publish it once complete.

Staging is a regular write using the session's configured committer. Existing output is not modified
until all new rows are written, so a job that fails on its input loses no data.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.filesystem import Location, join
from ridemill.scratch import TempFolder
from ridemill.sources.parquet import read_dataset


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield an unused staging path on the same file system as `beside`, and clean it up on exit."""
    folder = TempFolder(spark, Location(spark, beside).parent_uri, "_staging")
    try:
        yield join(folder.uri, "rows")
    finally:
        folder.remove()


def publish_staged(
    spark: SparkSession,
    staging_path: str,
    target_path: str,
    schema: StructType,
    even_files: bool = False,
) -> None:
    """Publish the data in `staging_path` to `target_path`, or write one empty file if nothing was staged.

    A new target needs only a rename. An existing target is overwritten through Spark, with at most as
    many files as were staged; `even_files` balances their sizes at the cost of a shuffle.
    """
    source = Location(spark, staging_path)
    if source.move_to_new(target_path):
        return
    if num_files := sum(1 for _ in source.data_entries()):
        df = read_dataset(spark, staging_path, schema)
        df = df.repartition(num_files) if even_files else df.coalesce(num_files)
    else:
        df = create_empty_df(spark, schema)
    df.write.mode("overwrite").parquet(target_path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    # limit(0) lets the optimizer treat this as an empty relation and skip computation.
    return spark.createDataFrame([], schema).limit(0)


def stage_nearly_partitioned(
    df: DataFrame, by: Mapping[str, Column], aligned_col: str, staging_path: str
) -> str:
    """Stage input that is already mostly aligned with its output partitions, and return the dataset path.

    `by` maps each partition column to an expression over the stored columns. The few rows where
    `aligned_col` is not true would make every task write a small file to every partition. They are
    written separately during the single scan of `df`, so only those rows are reread and shuffled.
    """
    spark = df.sparkSession
    is_aligned = F.col(aligned_col).eqNullSafe(True)
    partition_exprs = {name: F.when(is_aligned, value) for name, value in by.items()}
    df.withColumns({aligned_col: is_aligned, **partition_exprs}).write.partitionBy(
        aligned_col, *by
    ).parquet(staging_path)
    dataset_path, misaligned_path = (
        join(staging_path, f"{aligned_col}={value}") for value in ("true", "false")
    )
    if Location(spark, misaligned_path).exists():
        misaligned_df = read_dataset(
            spark, misaligned_path, df.drop(aligned_col, *by).schema
        ).withColumns(dict(by))
        misaligned_df.hint("rebalance", *by).write.mode("append").partitionBy(
            *by
        ).parquet(dataset_path)
    Location(spark, dataset_path).make_folder()
    return dataset_path
