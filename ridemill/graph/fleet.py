"""Compute the minimum number of vehicle runs needed to serve a day's trips.

This is a minimum path cover: every pickup that is not matched to an earlier drop-off starts a run.
Matches stay within one zone and all vehicles have the same maximum wait, so assigning each pickup
to the longest-waiting vehicle yields a maximum matching (Glover, 1967).

The sweep has two state variables: `r`, the number of runs started, and `s`, which is `r` plus the
vehicles matched or expired. At a timestamp with k pickups, by which `came` vehicles have arrived
and `left` of them are past the maximum wait, the update is

    s = max(s, r + left) + k
    r = max(r, s - came)

which is a 2 x 2 matrix in max-plus algebra. Matrix products can be computed in chunks, so the sweep
runs as two aggregations over short arrays, with no self-join on trips and no Python UDF.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.times import SECOND, picked_up_in, to_micros

_DAY_KEYS = ["service_name", "pickup_date"]
_ZONE_DAY_KEYS = [*_DAY_KEYS, "zone"]

# Transition matrix for one timestamp. Entry `rs` is the offset from the old s to the new r, and so on.
_STEP = "struct(greatest(0, left + trips - came) AS rr, trips - came AS rs, left + trips AS sr, trips AS ss)"


def minimum_fleet_size(
    trips: DataFrame, year: int, max_wait_seconds: int = 900, piece_length: int = 4096
) -> DataFrame:
    """Return the `trips` count and minimum `vehicle_runs` per provider and pickup date in `year`.

    A trip can follow another that ended in its pickup zone at most `max_wait_seconds` earlier. Trips are
    pre-aggregated by timestamp, so a task sorts at most the distinct timestamps of one zone and day.
    """
    valid_trips = trips.filter(picked_up_in(year)).filter(
        "dropoff_datetime > pickup_datetime AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
    )
    event_counts = (
        valid_trips.selectExpr(
            "service_name",
            "to_date(pickup_datetime) AS pickup_date",
            "stack(2, pulocationid, pickup_datetime, 1, dolocationid, dropoff_datetime, 0) AS (zone, moment, pickup)",
        )
        .groupBy(*_ZONE_DAY_KEYS, to_micros("moment").alias("instant"))
        .agg(F.expr("sum(pickup) AS trips"), F.expr("sum(1 - pickup) AS cars"))
    )

    time_window = Window.partitionBy(*_ZONE_DAY_KEYS).orderBy("instant")
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -max_wait_seconds * SECOND - 1
    )
    steps = (
        event_counts.withColumns(
            {
                "came": F.sum("cars").over(time_window),
                "left": F.zeroifnull(F.sum("cars").over(expired_window)),
                "piece": F.floor(F.row_number().over(time_window) / piece_length),
            }
        )
        .filter("trips > 0")
        .withColumn("step", F.expr(_STEP))
    )
    total_trips = F.sum("trips").alias("trips")
    return (
        steps.groupBy(*_ZONE_DAY_KEYS, "piece")
        .agg(total_trips, _compose_steps("instant"))
        .groupBy(*_ZONE_DAY_KEYS)
        .agg(total_trips, _compose_steps("piece"))
        .groupBy(*_DAY_KEYS)
        .agg(total_trips, F.expr("sum(greatest(step.rr, step.rs)) AS vehicle_runs"))
    )


def _compose_steps(order_col: str) -> Column:
    """Aggregate a group's `step` matrices into their max-plus product, ordered by `order_col`."""
    product_entries = ", ".join(
        f"greatest(next.{row}r + done.r{col}, next.{row}s + done.s{col}) AS {row}{col}"
        for row in "rs"
        for col in "rs"
    )
    sorted_steps = f"sort_array(collect_list(struct({order_col}, step))).step"
    initial_value = (
        "cast(NULL AS struct<rr: bigint, rs: bigint, sr: bigint, ss: bigint>)"
    )
    return F.expr(
        f"aggregate({sorted_steps}, {initial_value}, (done, next) -> if(done IS NULL, next, struct({product_entries}))) AS step"
    )
