"""Deduplicate trips within and across source files."""

from math import ceil
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.layout import get_shuffle_partitions
from ridemill.schema import TRIP_KEY, quoted
from ridemill.sinks.datasets import write_new_dataset

# Each trip uses about 350 bytes of sort memory.
MAX_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 10_000
_NUM_BUCKETS = 4096


def distinct_trips(
    trips: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return one row per distinct trip, with its `first_file` and its `copies` and `files` counts.

    Rows are duplicates if all columns except `source_file` match. Most trips are unique, so map-side
    aggregation would hold them all in memory and barely reduce the shuffle. Instead, rows are shuffled
    as read and sorted once, using enough tasks to stay near or below `max_rows_per_task`.

    This call eagerly scans the key columns to count rows and detect duplicate groups large enough to
    cause skew. Only those groups are pre-aggregated before the shuffle.
    """
    data_cols = [name for name in trips.columns if name != "source_file"]
    key_cols = [name for name in data_cols if name in TRIP_KEY] or data_cols
    bucket = F.pmod(F.xxhash64(*map(quoted, key_cols)), F.lit(_NUM_BUCKETS))
    num_tasks, skewed_buckets = _plan_shuffle(trips, bucket, max_rows_per_task)

    # Spark normalizes floating-point window keys, so repartitioning by them directly would cause a second shuffle.
    trip_hash = F.xxhash64(*map(quoted, data_cols))
    # Sorting is faster when the first key is selective.
    window_keys = sorted(data_cols, key=lambda name: name != "pickup_datetime")
    trip_window = Window.partitionBy(*map(quoted, window_keys), trip_hash).orderBy(
        F.asc_nulls_last("source_file")
    )
    unbounded_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Duplicates may differ in the sign of a zero. Adding 0 normalizes -0.0 to 0.0 regardless of which row is kept.
    normalized_floats = {
        name: F.col(quoted(name)) + F.lit(0).cast(dtype)
        for name, dtype in trips.dtypes
        if dtype in ("float", "double")
    }
    return (
        _pre_aggregate_duplicates(trips, bucket.isin(skewed_buckets))
        .repartition(num_tasks, trip_hash)
        .select(
            *map(quoted, data_cols),
            F.col("source_file").alias("first_file"),
            F.sum("copies").over(unbounded_window).alias("copies"),
            F.size(F.collect_set("source_file").over(unbounded_window))
            .cast("bigint")
            .alias("files"),
            F.row_number().over(trip_window).alias("_place"),
        )
        .filter("_place = 1")
        .drop("_place")
        .withColumns(normalized_floats)
    )


def write_distinct_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write the distinct trips as a new dataset at `path`, and return it."""
    return write_new_dataset(distinct_trips(trips), path)


def _plan_shuffle(
    trips: DataFrame, bucket: Column, max_rows_per_task: int
) -> tuple[int, list[int]]:
    """Return the task count and the skewed buckets, which exceed the median size by more than half a task's rows."""
    bucket_sizes = dict(trips.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    median_size = median(bucket_sizes.get(i, 0) for i in range(_NUM_BUCKETS))
    rows_per_task = min(
        max(ceil(total_rows / get_shuffle_partitions(trips)), _MIN_ROWS_PER_TASK),
        max_rows_per_task,
    )
    return max(ceil(total_rows / rows_per_task), 1), [
        i for i, size in bucket_sizes.items() if size > median_size + rows_per_task / 2
    ]


def _pre_aggregate_duplicates(trips: DataFrame, is_skewed: Column) -> DataFrame:
    """Add a `copies` count to each row, collapsing duplicates within a file where `is_skewed` is true."""
    aggregated_df = (
        trips.filter(is_skewed)
        .groupBy(*map(quoted, trips.columns))
        .agg(F.count("*").alias("copies"))
    )
    return (
        trips.filter(~is_skewed)
        .withColumn("copies", F.lit(1))
        .unionByName(aggregated_df)
    )
