"""Compact monthly data into a bounded number of evenly sized files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.filesystem import Location, join
from ridemill.functions.amounts import total_fares, trips_counted
from ridemill.functions.months import (
    MONTH_SLUGS,
    MONTHS,
    validate_months,
    month_number,
    month_slug,
)
from ridemill.functions.storage import row_position_hash
from ridemill.operators.deliveries import select_deliveries
from ridemill.operators.joins import join_null_safe
from ridemill.operators.layout import repartition_with_salt
from ridemill.schema import FARE
from ridemill.scratch import materialize
from ridemill.sinks.datasets import (
    complete_pending_overwrite,
    get_partition_values,
    replace_partitions,
)
from ridemill.sinks.month_folders import MAX_FILES_PER_MONTH
from ridemill.sinks.routed import write_by_routing_key
from ridemill.sources.parquet import read_parquet

MAX_FILES_PER_PARTITION = 20


def rebalance_months(
    trips: DataFrame,
    year: int,
    root: str,
    months: Sequence[int] | None = None,
    *,
    max_files: int = MAX_FILES_PER_MONTH,
    salt: Column | None = None,
) -> None:
    """Write each delivery's rows unchanged to `<root>/<slug>` in at most `max_files` evenly sized files.

    Each month gets `max_files` shuffle partitions, one per file, and `salt` assigns rows to them.
    The default salt requires `trips` to be read directly from Parquet. It is independent of row values,
    so hot keys and duplicates cannot skew file sizes. A month with no rows is cleared only if it is
    listed in `months`.
    """
    deliveries_df = select_deliveries(trips, year, months)
    salt = row_position_hash() if salt is None else salt
    salted_df = repartition_with_salt(
        deliveries_df, F.col("month_no") - 1, len(MONTHS), max_files, salt
    ).drop("source_file")
    folders = {
        month_no: join(root, month_slug(month_no))
        for month_no in validate_months(months)
    }
    write_by_routing_key(
        salted_df, "month_no", folders, only_filled=months is None, even_files=True
    )


def get_month_file_stats(
    spark: SparkSession, root: str, months: Sequence[int] = MONTHS
) -> DataFrame:
    """Return trip count, total fares, file count and maximum rows per file for each non-empty month under `root`."""
    df = spark.read.schema(f"{FARE} double").parquet(
        *(join(root, month_slug(month_no)) for month_no in months)
    )
    file_stats_df = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        trips_counted(), total_fares()
    )
    return (
        file_stats_df.withColumn("slug", F.regexp_extract("file", "([^/]+)/[^/]+$", 1))
        .groupBy(month_number("slug", MONTH_SLUGS).alias("month_no"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("fares").alias("fares"),
            F.count("*").cast("int").alias("files"),
            F.max("trips").alias("largest_file_rows"),
        )
    )


def compact_partitions(
    spark: SparkSession,
    path: str,
    max_files: int = MAX_FILES_PER_PARTITION,
    rows_per_file: int = 4_000_000,
) -> DataFrame:
    """Compact `trip_month` partitions with more than `max_files` files and return stats for all partitions.

    Partitions are rewritten in place as evenly sized files. The file count targets `rows_per_file` rows
    per file in the largest rewritten partition, capped at `max_files`. Other partitions are untouched.
    A rerun first completes any interrupted rewrite, so no rows are lost or duplicated.
    """

    def repartition_evenly(df: DataFrame) -> DataFrame:
        row_counts = dict(df.groupBy("trip_month").count().collect())
        num_files = min(max_files, -(-max(row_counts.values()) // rows_per_file))
        month_index = F.coalesce(
            F.array_position(
                F.lit(list(row_counts)).cast("array<string>"), F.col("trip_month")
            ),
            F.lit(0),
        )
        return repartition_with_salt(
            df, month_index, len(row_counts) + 1, num_files, row_position_hash()
        )

    if max_files < 1:
        raise ValueError(f"max_files must be at least 1, got {max_files}")
    Location(spark, path).require_only_partitions("trip_month")
    complete_pending_overwrite(spark, path, "trip_month", repartition_evenly)
    file_counts_df = _get_partition_stats(spark, path).select(
        "trip_month", F.col("files").alias("files_before")
    )
    before_df = materialize(
        file_counts_df.withColumn("rewritten", F.col("files_before") > max_files)
    )
    if target_months := get_partition_values(
        before_df.filter("rewritten"), "trip_month"
    ):
        is_target = F.col("trip_month").isin(target_months) | (
            F.isnull("trip_month") & F.lit(None in target_months)
        )
        df = read_parquet(spark, path).withColumn(
            "trip_month", F.col("trip_month").cast("string")
        )
        replace_partitions(df.filter(is_target), path, "trip_month", repartition_evenly)
    after_df = _get_partition_stats(spark, path).withColumnRenamed(
        "files", "files_after"
    )
    return join_null_safe(before_df, after_df, ["trip_month"])


def _get_partition_stats(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(f"{FARE} double, trip_month string").parquet(path)
    file_stats_df = df.groupBy("trip_month", "_metadata.file_path").agg(
        trips_counted(), total_fares()
    )
    return file_stats_df.groupBy("trip_month").agg(
        F.count("*").cast("int").alias("files"),
        F.max("trips").alias("largest_file_rows"),
        F.sum("trips").alias("trips"),
        F.sum("fares").alias("fares"),
    )
