"""Streaming ingestion jobs that clean trips, deduplicate them, or route them to on-time and late outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemill.filesystem import join
from ridemill.operators.cleaning import DEFAULT_RULES, CleaningRules
from ridemill.operators.deliveries import select_deliveries
from ridemill.plans.processing import clean_deliveries
from ridemill.schema import TRIP_KEY, TRIP_TYPES
from ridemill.sources.parquet import read_dataset
from ridemill.streaming.runtime import ROCKSDB_STATE_SETTINGS, start_stream

ON_TIME, LATE = "on_time", "late"


def clean_trip_stream(
    arrivals: DataFrame, year: int, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean incoming rows from the year's deliveries with the batch job's logic, retaining `source_file`."""
    return clean_deliveries(arrivals, year, rules=rules).drop("month_no")


def append_by_month(
    cleaned_df: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned trips to a dataset partitioned by `trip_month`, with exactly-once semantics."""
    writer = (
        cleaned_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy("trip_month")
    )
    return start_stream(cleaned_df.sparkSession, writer, path, checkpoint, interval)


def route_late_trips(
    arrivals: DataFrame,
    year: int,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    grace_days: int = 1,
) -> StreamingQuery:
    """Append each delivered trip to the main output `arrival=on_time` or the side output `arrival=late`.

    A trip is late if its pickup time is null or more than `grace_days` before the start of its delivery
    month. Both outputs share one commit log, so each micro-batch is committed to both atomically. Read
    them from `path` with a filter on `arrival`.
    """
    is_on_time = F.to_date("pickup_datetime") >= F.expr(
        f"make_date({year:d}, month_no, 1) - {grace_days:d}"
    )
    routed_df = select_deliveries(arrivals, year).withColumn(
        "arrival", F.when(is_on_time, ON_TIME).otherwise(LATE)
    )
    writer = (
        routed_df.drop("month_no")
        .writeStream.format("parquet")
        .option("path", path)
        .partitionBy("arrival")
    )
    return start_stream(arrivals.sparkSession, writer, path, checkpoint, interval)


def count_routed_trips(spark: SparkSession, path: str) -> DataFrame:
    """Count the on-time and late trips written by `route_late_trips` per pickup date."""
    return (
        read_dataset(spark, path, "pickup_datetime timestamp_ntz, arrival string")
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            *(
                F.count_if(F.col("arrival") == status).alias(f"{status}_trips")
                for status in (ON_TIME, LATE)
            )
        )
    )


def pass_new_trips(
    arrivals: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream, writing each trip key to `path` only in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a trip to one task, whereas partial aggregation
    combines duplicates before the shuffle. The state tracks each trip's first and last batch time, and
    the trip is new while they are equal. Each micro-batch overwrites its own folder, so replays are idempotent.
    """
    new_trips_df = (
        arrivals.withColumn("batch_time", F.current_timestamp())
        .groupBy(*TRIP_KEY)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(join(path, f"batch={batch_id}"))

    writer = new_trips_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start_stream(
        arrivals.sparkSession,
        writer,
        path,
        checkpoint,
        interval,
        ROCKSDB_STATE_SETTINGS,
    )


def read_emitted_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_dataset(
        spark, path, ", ".join(f"{name} {TRIP_TYPES[name]}" for name in TRIP_KEY)
    )
