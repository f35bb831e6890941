"""Streaming aggregations of pickups per zone.

State has one row per zone and time slot, so it grows with the time range rather than the number of trips,
and a hot zone is spread across its slots. Each micro-batch rewrites only the affected month partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemill.functions.amounts import total_fares, trips_counted
from ridemill.functions.times import (
    SECOND,
    micros_between,
    time_bucket,
    to_micros,
    year_month,
)
from ridemill.sinks.datasets import upsert_rows
from ridemill.sources.parquet import read_dataset
from ridemill.streaming.runtime import start_stream

SESSION_GAP = 600 * SECOND

WINDOW_SCHEMA = "pulocationid bigint, window_start timestamp_ntz, window_end timestamp_ntz, trips bigint, fares double"
_SLOT_SCHEMA = "pulocationid bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips bigint"


def keep_demand_windows(
    arrivals: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain pickup and fare totals per zone in one-hour windows that slide every 30 minutes.

    A late-arriving trip updates the stored totals of both its windows, regardless of their age.
    """
    totals_df = (
        _drop_incomplete_pickups(arrivals)
        .groupBy(
            "pulocationid", F.window("pickup_datetime", "60 minutes", "30 minutes")
        )
        .agg(trips_counted(), total_fares())
        .selectExpr(
            "pulocationid",
            "window.start AS window_start",
            "window.end AS window_end",
            "trips",
            "fares",
        )
    )
    return _start_upsert_stream(
        totals_df,
        ["pulocationid", "window_start"],
        "window_start",
        path,
        checkpoint,
        interval,
    )


def keep_pickup_slots(
    arrivals: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the first pickup, last pickup and count per zone and ten-minute slot, for `read_busy_sessions`.

    A slot is no longer than the session gap, so all its pickups belong to the same session.
    """
    slots_df = (
        _drop_incomplete_pickups(arrivals)
        .groupBy(
            "pulocationid",
            time_bucket(to_micros("pickup_datetime"), SESSION_GAP).alias("slot"),
        )
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            trips_counted(),
        )
    )
    return _start_upsert_stream(
        slots_df, ["pulocationid", "slot"], "first_pickup", path, checkpoint, interval
    )


def read_busy_sessions(spark: SparkSession, path: str, min_trips: int = 2) -> DataFrame:
    """Merge the stored slots into pickup sessions per zone and return those with at least `min_trips` trips.

    Sessions are computed on read, so no stale row remains when a late trip merges two sessions.
    """
    zone_window = Window.partitionBy("pulocationid").orderBy("first_pickup")
    is_new_session = micros_between("previous_pickup", "first_pickup") > SESSION_GAP
    return (
        read_dataset(spark, path, _SLOT_SCHEMA)
        .withColumn("previous_pickup", F.lag("last_pickup").over(zone_window))
        .withColumn("spell", F.count_if(is_new_session).over(zone_window))
        .groupBy("pulocationid", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
        .filter(F.col("trips") >= min_trips)
        .drop("spell")
    )


def _drop_incomplete_pickups(arrivals: DataFrame) -> DataFrame:
    return arrivals.dropna(subset=["pickup_datetime", "pulocationid"])


def _start_upsert_stream(
    totals_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    path: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert the totals updated by each micro-batch. They are absolute values, so the write is idempotent."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_rows(
            batch_df.withColumn("month", year_month(F.col(time_col))),
            path,
            "month",
            keys,
        )

    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start_stream(totals_df.sparkSession, writer, path, checkpoint, interval)
