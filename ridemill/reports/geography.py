"""Trip reports by zone, route, borough and airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import (
    has_plausible_length,
    is_positive,
    or_zero,
    trips_counted,
)
from ridemill.operators.shares import share_of_total
from ridemill.operators.zones import (
    UNKNOWN_BOROUGH,
    add_zone_columns,
    filter_airport_zones,
    filter_by_zones,
)
from ridemill.schema import ROUTE

RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def zone_market_leaders(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickups per provider, market leader and concentration (sum of squared shares).

    Ties resolve to Uber, then Lyft. Zones without trips have a null leader and concentration.
    """
    counts = trips.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.expr("count_if(service_name = 'Uber') AS uber_trips"),
        F.expr("count_if(service_name = 'Lyft') AS lyft_trips"),
        F.expr("count_if(service_name NOT IN ('Uber', 'Lyft')) AS other_trips"),
    )
    market_stats = counts.selectExpr(
        "*",
        """CASE greatest(uber_trips, lyft_trips, other_trips)
           WHEN uber_trips THEN 'Uber' WHEN lyft_trips THEN 'Lyft' ELSE 'Others' END AS leader""",
        """(pow(uber_trips, 2) + pow(lyft_trips, 2) + pow(other_trips, 2))
           / pow(uber_trips + lyft_trips + other_trips, 2) AS concentration""",
    )
    zone_stats = zones.select("locationid", "zone_name").join(
        market_stats, "locationid", "left"
    )
    return zone_stats.fillna(0, ["uber_trips", "lyft_trips", "other_trips"])


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` busiest routes per provider and month, with zone names; lower zone IDs win ties."""
    rank_window = Window.partitionBy("month_no", "service_name").orderBy(
        F.desc("trips"), *ROUTE
    )
    routes = (
        trips.dropna(subset=ROUTE)
        .groupBy("month_no", "service_name", *ROUTE)
        .agg(trips_counted())
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
    )
    routes = add_zone_columns(routes, zones, "pulocationid", pickup_zone="zone_name")
    routes = add_zone_columns(routes, zones, "dolocationid", dropoff_zone="zone_name")
    return routes.select(
        "month_no",
        "service_name",
        "route_rank",
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "trips",
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, share of origin trips and mean distance per origin-destination borough pair."""
    miles = F.when(is_positive("trip_miles"), F.col("trip_miles"))
    routes = trips.groupBy(*ROUTE).agg(
        trips_counted(), F.sum(miles).alias("miles"), F.count(miles).alias("measured")
    )
    routes = add_zone_columns(routes, zones, "pulocationid", from_borough="borough")
    routes = add_zone_columns(routes, zones, "dolocationid", to_borough="borough")
    group_keys = ["from_borough", "to_borough"]
    return (
        routes.fillna(UNKNOWN_BOROUGH, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("trips"),
            F.expr("try_divide(sum(miles), sum(measured)) AS mean_miles"),
        )
        .select(
            *group_keys,
            "trips",
            share_of_total("trips", "from_borough").alias("share_of_origin"),
            "mean_miles",
        )
    )


def airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, share, total fees and trips without a fee per airport, direction and provider."""
    endpoints = trips.withColumn("fee", or_zero("airport_fee")).selectExpr(
        "stack(2, pulocationid, 'pickup', dolocationid, 'dropoff') AS (locationid, direction)",
        "service_name",
        "fee",
    )
    group_keys = ["locationid", "direction", "service_name"]
    return (
        filter_by_zones(endpoints, filter_airport_zones(zones), "locationid")
        .groupBy(*group_keys)
        .agg(
            trips_counted(),
            F.sum("fee").alias("fees"),
            F.expr("count_if(fee = 0) AS trips_without_fee"),
        )
        .withColumn("share", share_of_total("trips", "locationid", "direction"))
        .select(*group_keys, "trips", "share", "fees", "trips_without_fee")
    )


def route_rush_hour_slowdown(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compare weekday rush-hour and off-peak speeds for routes with at least `min_trips` in each period."""
    is_rush_hour = (F.weekday("pickup_datetime") < 5) & F.hour("pickup_datetime").isin(
        list(RUSH_HOURS)
    )
    valid_trips = trips.dropna(subset=["pickup_datetime", *ROUTE]).filter(
        has_plausible_length()
    )
    periods = {"rush": "in_rush", "other": "NOT in_rush"}
    speed_template = "try_divide(3600 * sum(trip_miles) FILTER (WHERE {0}), sum(trip_time) FILTER (WHERE {0}))"
    return (
        valid_trips.withColumn("in_rush", is_rush_hour)
        .groupBy(*ROUTE)
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(f"{name}_trips")
                for name, condition in periods.items()
            ),
            *(
                F.expr(speed_template.format(condition)).alias(f"{name}_mph")
                for name, condition in periods.items()
            ),
        )
        .filter(F.least("rush_trips", "other_trips") >= min_trips)
        .withColumn("speed_ratio", F.try_divide("rush_mph", "other_mph"))
    )
