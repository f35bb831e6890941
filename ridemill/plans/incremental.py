"""Incrementally load deliveries into a dataset partitioned by pickup month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.concurrency import run_concurrently
from ridemill.filesystem import Location, join
from ridemill.functions.amounts import total_fares
from ridemill.functions.storage import safe_partition_value
from ridemill.functions.times import year_month
from ridemill.schema import FARE
from ridemill.sinks.staging import (
    publish_staged,
    stage_nearly_partitioned,
    staging_folder,
)
from ridemill.sources.parquet import read_dataset


def add_deliveries(deliveries_df: DataFrame, path: str) -> None:
    """Write complete deliveries to `<path>/pickup_month=YYYY-MM/delivery=<file>`.

    A delivery contains late-arriving trips for many earlier months, so overwriting those months would lose
    data. With a subpartition per delivery, a write replaces only that delivery's previous output, and
    no existing rows are read or rewritten. Resubmitting a delivery, even with corrections, creates no
    duplicates: its subpartitions are cleared in months where it no longer has rows.
    """
    spark = deliveries_df.sparkSession
    pickup_month = F.coalesce(year_month(F.col("pickup_datetime")), F.lit("unknown"))
    partition_exprs = {
        "pickup_month": pickup_month,
        "delivery": safe_partition_value(F.col("source_file")),
    }
    flagged_df = deliveries_df.withColumn(
        "on_time", F.contains("source_file", pickup_month)
    )
    with staging_folder(spark, path) as staging_root:
        staged_path = stage_nearly_partitioned(
            flagged_df, partition_exprs, "on_time", staging_root
        )
        staged_partitions = _list_partition_folders(spark, staged_path)
        submitted = {delivery for _, delivery in staged_partitions}
        target_partitions = staged_partitions | {
            (month, delivery)
            for month, delivery in _list_partition_folders(spark, path)
            if delivery in submitted
        }
        schema = deliveries_df.schema
        run_concurrently(
            spark,
            lambda parts: publish_staged(
                spark, join(staged_path, *parts), join(path, *parts), schema
            ),
            sorted(target_partitions),
        )
    Location(spark, path).make_folder()


def _list_partition_folders(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    """Return the (month, delivery) partition folder names under `path`."""
    months = Location(spark, path).data_entries()
    return {
        (month, delivery)
        for month in months
        for delivery in Location(spark, path, month).data_entries()
    }


def partition_growth(spark: SparkSession, path: str, source_file: str) -> DataFrame:
    """Return, per pickup month, the row count excluding `source_file`, the rows it added, and total rows and fares."""
    df = read_dataset(
        spark, path, f"source_file string, {FARE} double, pickup_month string"
    )
    is_new = F.col("source_file") == source_file
    return df.groupBy("pickup_month").agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count_if(is_new).alias("rows_added"),
        F.count("*").alias("rows_after"),
        total_fares(),
    )
