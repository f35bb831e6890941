"""Fare comparisons against competitors, route medians and the previous month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import is_finite, is_positive, magnitude_bucket
from ridemill.functions.times import HOUR
from ridemill.operators.joins import asof_join
from ridemill.operators.quantiles import exact_percentiles
from ridemill.operators.running import running_extremes
from ridemill.schema import FARE, LICENCE, ROUTE
from ridemill.scratch import materialize


def rival_fare_gap(
    trips: DataFrame, licence: str, rival_licence: str, max_age_hours: int = 168
) -> DataFrame:
    """Compare each fare under `licence` with the rival's latest fare on the same route.

    The as-of join looks back at most `max_age_hours`. Rival trips with the same route and pickup
    time are deduplicated by keeping the lowest fare.
    """
    valid_trips = trips.dropna(subset=["pickup_datetime", *ROUTE]).filter(
        is_positive(FARE)
    )
    provider_fares = valid_trips.filter(F.col(LICENCE) == licence).select(
        "pickup_datetime", *ROUTE, FARE
    )
    rival_fares = (
        valid_trips.filter(F.col(LICENCE) == rival_licence)
        .groupBy(*ROUTE, F.col("pickup_datetime").alias("rival_pickup"))
        .agg(F.min(FARE).alias("rival_fare"))
    )
    joined = asof_join(
        provider_fares,
        rival_fares,
        ROUTE,
        "pickup_datetime",
        "rival_pickup",
        max_age_hours * HOUR,
    )
    return joined.withColumn("fare_gap", F.col(FARE) - F.col("rival_fare"))


def fare_outliers_by_route(
    trips: DataFrame, factor: float = 4, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fare is above `factor` times, or below 1/`factor` of, the route's median."""
    valid_trips = trips.dropna(subset=ROUTE).filter(is_positive(FARE))
    medians = exact_percentiles(
        valid_trips, ROUTE, F.col(FARE), {"median_fare": 50}, min_rows=min_trips
    )
    return (
        valid_trips.join(materialize(medians), list(ROUTE))
        .filter(f"{FARE} > median_fare * {factor} OR {FARE} < median_fare / {factor}")
        .selectExpr(
            "source_file",
            LICENCE,
            "pickup_datetime",
            *ROUTE,
            FARE,
            "row_count AS route_trips",
            "median_fare",
        )
    )


def fare_distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months' fares per provider.

    In ascending fare order, the difference between the two empirical CDFs increases with the current
    month's trips and decreases with the previous month's. Scaling by both months' trip counts makes
    every increment an integer, so the running sum accumulates no rounding error.
    """
    group_keys = ["service_name", "month_no"]
    histogram = materialize(
        trips.filter(is_finite(FARE))
        .groupBy(*group_keys, FARE)
        .agg(F.count("*").alias("n"))
    )
    previous_month_window = (
        Window.partitionBy("service_name").orderBy("month_no").rangeBetween(-1, -1)
    )
    monthly_counts = (
        histogram.groupBy(*group_keys)
        .agg(F.sum("n").alias("trips"))
        .withColumn("previous_trips", F.sum("trips").over(previous_month_window))
        .filter("previous_trips IS NOT NULL")
    )
    stacked_counts = histogram.selectExpr(
        "service_name",
        FARE,
        "stack(2, month_no, n, 0L, month_no + 1, 0L, n) AS (month_no, new, old)",
    )
    # Safe to broadcast: there are at most twelve rows per provider.
    cdf_deltas = stacked_counts.join(
        F.broadcast(monthly_counts), group_keys
    ).selectExpr(
        "*",
        "cast(new AS decimal(18)) * previous_trips AS rise",
        "cast(old AS decimal(18)) * trips AS fall",
    )
    keys = [*group_keys, "trips", "previous_trips"]
    extremes = running_extremes(
        cdf_deltas, keys, FARE, block=magnitude_bucket(F.col(FARE), 64)
    )
    return extremes.selectExpr(
        *keys, "double(greatest(peak, -trough)) / double(rise) AS distance"
    )
