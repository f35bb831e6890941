"""Vehicle utilization reports: concurrent trips, occupied time and supply shortfall by zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import trips_counted
from ridemill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    from_micros,
    time_bucket,
    to_micros,
)
from ridemill.operators.running import running_extremes

_BLOCK_DURATION = 15 * MINUTE


def _get_trip_intervals(trips: DataFrame) -> DataFrame:
    """Return `began` and `ended` in microseconds for trips with a positive duration of at most 24 hours."""
    return trips.filter(
        "dropoff_datetime > pickup_datetime AND dropoff_datetime - pickup_datetime <= INTERVAL 24 HOURS"
    ).select(
        "service_name",
        to_micros("pickup_datetime").alias("began"),
        to_micros("dropoff_datetime").alias("ended"),
    )


def _daily_extremes(events: DataFrame, key: str) -> DataFrame:
    """Compute `running_extremes` per `key` over events ordered by `instant`, resetting at midnight."""
    dated = events.withColumn(
        "trip_date",
        F.date_from_unix_date(time_bucket(F.col("instant"), DAY).cast("int")),
    )
    return running_extremes(
        dated,
        [key, "trip_date"],
        "instant",
        block=time_bucket(F.col("instant"), _BLOCK_DURATION),
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per provider and date, and when it was first reached.

    Trips that span midnight are split at midnight, so each date can be computed independently.
    """
    intervals = _get_trip_intervals(trips).withColumn(
        "midnight", (time_bucket(F.col("began"), DAY) + 1) * DAY
    )
    events = intervals.selectExpr(
        "service_name",
        """stack(3, began, 1, 0,
                    if(ended > midnight, midnight, NULL), 1, 0,
                    nullif(ended, midnight), 0, 1) AS (instant, rise, fall)""",
    ).filter("instant IS NOT NULL")
    return _daily_extremes(events, "service_name").select(
        "service_name",
        "trip_date",
        F.col("peak").alias("peak_trips"),
        from_micros(F.col("peak_at")).alias("peak_at"),
    )


def occupied_time_by_hour(trips: DataFrame) -> DataFrame:
    """Count overlapping trips and sum their occupied seconds per provider and clock hour."""
    hours = F.sequence(
        time_bucket(F.col("began"), HOUR), time_bucket(F.expr("ended - 1"), HOUR)
    )
    overlap = F.expr(
        f"least(ended, (hour + 1) * {HOUR}) - greatest(began, hour * {HOUR})"
    )
    return (
        _get_trip_intervals(trips)
        .withColumn("hour", F.explode(hours))
        .groupBy("service_name", "hour")
        .agg(
            trips_counted(),
            (F.sum(overlap.cast("double")) / SECOND).alias("occupied_seconds"),
        )
        .select(
            "service_name",
            from_micros(F.col("hour") * HOUR).alias("hour_start"),
            "trips",
            "occupied_seconds",
        )
    )


def zone_vehicle_balance(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and peak cumulative net outflow per zone and date."""
    endpoints = trips.selectExpr(
        """stack(2, pulocationid, pickup_datetime, 1, 0,
                    dolocationid, dropoff_datetime, 0, 1) AS (locationid, moment, rise, fall)"""
    )
    events = endpoints.dropna().withColumn("instant", to_micros("moment"))
    return _daily_extremes(events, "locationid").selectExpr(
        "locationid",
        "trip_date",
        "rise AS departures",
        "fall AS arrivals",
        "greatest(peak, 0) AS peak_shortfall",
    )
