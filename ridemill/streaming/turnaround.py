"""Measure how often a drop-off is soon followed by a pickup for the same provider and zone.

A stream-stream join would produce every pair of a drop-off and a later pickup, and without a watermark
would hold all trips in state. Instead, pickup and drop-off events are stored in the checkpoint directory,
partitioned by day. Each micro-batch recomputes only the affected days and finds the next pickup by sorting.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemill.filesystem import join
from ridemill.functions.times import (
    HOUR,
    SECOND,
    from_micros,
    time_bucket,
    to_micros,
    year_month,
)
from ridemill.operators.cleaning import add_service_name
from ridemill.sinks.datasets import get_partition_values, upsert_rows, write_partitioned
from ridemill.sources.parquet import read_dataset
from ridemill.streaming.runtime import start_stream

MAX_GAP = 900 * SECOND

_DAY_KEYS = ["zone", "service_name", "day"]


def keep_turnarounds(
    arrivals: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily totals of drop-offs and their next pickups at `path`, for `read_turnarounds`."""
    events_path = join(checkpoint, "trip_ends")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = _aggregate_trip_events(batch_df).persist()
        try:
            rebalanced_df = events_df.withColumn("batch", F.lit(batch_id)).hint(
                "rebalance", "day"
            )
            write_partitioned(rebalanced_df, events_path, ["day", "batch"])
            has_history = batch_id > 0 and not events_df.isEmpty()
            affected_df = (
                _load_event_history(events_df, events_path)
                if has_history
                else events_df
            )
            upsert_rows(_daily_totals(affected_df), path, "month", _DAY_KEYS)
        finally:
            events_df.unpersist()

    return start_stream(
        arrivals.sparkSession,
        arrivals.writeStream.foreachBatch(process_batch),
        path,
        checkpoint,
        interval,
    )


def read_turnarounds(spark: SparkSession, path: str) -> DataFrame:
    """Return drop-offs, those followed by a pickup within 15 minutes, and the mean gap, per zone and provider."""
    schema = "zone bigint, service_name string, dropoffs bigint, followed bigint, gap_seconds double"
    return (
        read_dataset(spark, path, schema)
        .groupBy(F.col("zone").alias("dolocationid"), "service_name")
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum("followed").alias("followed"),
            F.try_divide(F.sum("gap_seconds"), F.sum("followed")).alias(
                "mean_gap_seconds"
            ),
        )
    )


def _aggregate_trip_events(trips_df: DataFrame) -> DataFrame:
    """Count `pickups` and `dropoffs` per zone, provider, `hour` bucket and timestamp.

    A pickup early in an hour is also assigned to the previous hour. Each bucket then contains every
    pickup that can follow its drop-offs and can be processed independently.
    """
    valid_df = add_service_name(
        trips_df.filter("dropoff_datetime > pickup_datetime")
    ).withColumns(
        {"began": to_micros("pickup_datetime"), "ended": to_micros("dropoff_datetime")}
    )
    events_df = valid_df.selectExpr(
        "service_name",
        f"""stack(3, dolocationid, ended, ended, 0,
                     pulocationid, began, began, 1,
                     pulocationid, began, if(pmod(began, {HOUR}) < {MAX_GAP}, began - {HOUR}, NULL), 1)
            AS (zone, instant, filed_at, pickup)""",
    )
    return (
        events_df.dropna()
        .groupBy(
            "zone",
            "service_name",
            time_bucket(F.col("filed_at"), HOUR).alias("hour"),
            "instant",
        )
        .agg(F.expr("sum(pickup) AS pickups"), F.expr("sum(1 - pickup) AS dropoffs"))
        .withColumn("day", F.to_date(from_micros(F.col("hour") * HOUR)))
    )


def _load_event_history(events_df: DataFrame, events_path: str) -> DataFrame:
    """Load stored events matching `events_df` on zone, provider and day. Only affected day partitions are listed."""
    day_paths = [
        join(events_path, f"day={day}")
        for day in get_partition_values(
            events_df.selectExpr("string(day) AS day"), "day"
        )
    ]
    history_df = (
        events_df.sparkSession.read.schema(events_df.schema)
        .option("basePath", events_path)
        .parquet(*day_paths)
    )
    return history_df.join(
        events_df.select(*_DAY_KEYS).distinct(), _DAY_KEYS, "left_semi"
    )


def _daily_totals(events_df: DataFrame) -> DataFrame:
    lookahead_window = Window.partitionBy("zone", "service_name", "hour").orderBy(
        F.desc("instant")
    )
    gap = F.min(F.expr("if(pickups > 0, instant, NULL)")).over(
        lookahead_window
    ) - F.col("instant")
    return (
        events_df.withColumn("gap", gap)
        .filter("dropoffs > 0")
        .groupBy(*_DAY_KEYS)
        .agg(
            F.expr("sum(dropoffs) AS dropoffs"),
            F.expr(f"sum(if(gap <= {MAX_GAP}, dropoffs, 0)) AS followed"),
            F.expr(
                f"sum(if(gap <= {MAX_GAP}, dropoffs * (gap / {SECOND}), 0)) AS gap_seconds"
            ),
        )
        .withColumn("month", year_month(F.col("day")))
    )
