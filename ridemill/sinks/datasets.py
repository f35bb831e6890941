"""Write and update Parquet datasets, either unpartitioned or with Hive-style partitioning.

Concurrent writers to the same dataset are not supported.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.filesystem import Location, join
from ridemill.operators.joins import join_null_safe
from ridemill.scratch import TempFolder
from ridemill.sinks.staging import stage_nearly_partitioned, staging_folder
from ridemill.sources.parquet import read_dataset

_STAGING_DIR = "_staging"
_PENDING = "_PENDING"

LayoutTransform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def write_new_dataset(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a dataset to a folder that must not contain data yet, then read it back."""
    Location(rows.sparkSession, path).require_unused()
    rows.write.mode("append").partitionBy(*by).parquet(path)
    return read_dataset(rows.sparkSession, path, rows.schema)


def write_partitioned(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    replace_all: bool = False,
    max_files: int | None = None,
) -> None:
    """Overwrite the partitions present in `rows`, or the entire dataset if `replace_all` is set.

    A folder containing anything other than the expected partitions is treated as unrelated data and
    is never replaced. `max_files` limits the files per partition by capping the number of write tasks.
    """
    if replace_all:
        Location(rows.sparkSession, path).require_only_partitions(by[0])
    mode = "static" if replace_all else "dynamic"
    writer = (
        rows.write
        if max_files is None
        else rows.coalesce(max_files).write.option("maxRecordsPerFile", 0)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        *by
    ).parquet(path)


def rebuild_dataset(
    rows: DataFrame, path: str, by: Mapping[str, Column], aligned_col: str
) -> None:
    """Stage a complete dataset, then replace the existing one. See `stage_nearly_partitioned` for the arguments."""
    spark = rows.sparkSession
    partition_cols = list(by)
    Location(spark, path).require_only_partitions(partition_cols[0])
    with staging_folder(spark, path) as staging_path:
        dataset_path = stage_nearly_partitioned(rows, by, aligned_col, staging_path)
        if not Location(spark, dataset_path).move_to_new(path):
            schema = rows.withColumns(dict(by)).drop(aligned_col).schema
            write_partitioned(
                read_dataset(spark, dataset_path, schema),
                path,
                partition_cols,
                replace_all=True,
            )


def get_partition_values(rows: DataFrame, by: str) -> list:
    """Collect the distinct values of partition column `by`: one per folder, as in Spark's own file listing."""
    return [value for (value,) in rows.select(by).distinct().collect()]


def merge_partitions(
    updates_df: DataFrame,
    path: str,
    by: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `updates_df` with `merge_fn(existing_df, updates_df)`.

    The column `by` must not be null, and `merge_fn` must return rows for every partition it receives.
    If `merge_fn` is idempotent, so is this function, even when retried after an interruption.
    """
    spark = updates_df.sparkSession
    complete_pending_overwrite(spark, path, by)
    affected_partitions = get_partition_values(updates_df, by)
    if affected_partitions:
        Location(spark, path).make_folder()
        existing_df = read_dataset(spark, path, updates_df.schema).filter(
            F.col(by).isin(affected_partitions)
        )
        replace_partitions(merge_fn(existing_df, updates_df), path, by)


def replace_partitions(
    rows: DataFrame, path: str, by: str, arrange: LayoutTransform = _identity
) -> None:
    """Overwrite the partitions present in `rows`, even if `rows` is read from those same partitions.

    An interrupted overwrite can leave a partition partially deleted, so the rows are first staged inside
    the dataset and recorded in a pending marker. Call `complete_pending_overwrite` before reading the
    dataset for the next update. `arrange` distributes the staged rows across the final write tasks.
    """
    spark = rows.sparkSession
    temp_folder = TempFolder(spark, join(path, _STAGING_DIR), "merge")
    rows.write.parquet(temp_folder.uri)
    Location(spark, path, _STAGING_DIR, _PENDING).write_text(
        temp_folder.uri.rpartition("/")[2]
    )
    complete_pending_overwrite(spark, path, by, arrange)
    temp_folder.remove()


def upsert_rows(updates_df: DataFrame, path: str, by: str, keys: Sequence[str]) -> None:
    """Upsert `updates_df` into the dataset on `keys`, writing one file per partition.

    Intended for aggregates, whose partition sizes do not grow with the number of trips.
    """
    spark = updates_df.sparkSession
    if (
        not Location(spark, path).first_data_entry()
        and not Location(spark, path, _STAGING_DIR).exists()
    ):
        write_partitioned(updates_df.repartition(by), path, [by])
        return

    def merge_on_keys(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            join_null_safe(existing_df, new_df.select(*keys), keys, "left_anti")
            .unionByName(new_df)
            .repartition(by)
        )

    updates_df.persist()
    try:
        merge_partitions(updates_df, path, by, merge_on_keys)
    finally:
        updates_df.unpersist()


def complete_pending_overwrite(
    spark: SparkSession, path: str, by: str, arrange: LayoutTransform = _identity
) -> None:
    """Apply the overwrite staged by `replace_partitions` if it is still marked as pending."""
    marker = Location(spark, path, _STAGING_DIR, _PENDING)
    pending_folder = marker.read_text() if marker.exists() else ""
    # A truncated marker matches no folder, which is safe because its overwrite never started.
    if pending_folder in set(Location(spark, path, _STAGING_DIR).children()):
        write_partitioned(
            arrange(spark.read.parquet(join(path, _STAGING_DIR, pending_folder))),
            path,
            [by],
        )
        marker.write_text("")
