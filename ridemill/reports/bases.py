"""Reports that compare trips against the dispatch base registry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import trips_counted
from ridemill.functions.providers import service_name
from ridemill.functions.times import picked_up_in
from ridemill.schema import LICENCE

UNREGISTERED = "Unregistered"


def attribute_trips_by_base(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Count trips by base, reported provider, and the base's registered provider as of the pickup date.

    If licence periods overlap, the one with the latest start applies, with ties broken by lowest licence.
    Trips are pre-aggregated by base and day to reduce the input to the range join.
    """
    group_keys = ["dispatching_base_num", "service_name"]
    daily_counts = trips.groupBy(
        *group_keys, F.to_date("pickup_datetime").alias("day")
    ).agg(trips_counted())
    periods = bases.select(
        "base_num",
        "valid_from",
        "valid_to",
        LICENCE,
        service_name().alias("registered_service"),
    )
    join_condition = F.expr(
        """dispatching_base_num = base_num AND day IS NOT NULL
           AND (valid_from IS NULL OR day >= valid_from) AND (valid_to IS NULL OR day < valid_to)"""
    )
    precedence_window = Window.partitionBy(*group_keys, "day").orderBy(
        F.desc_nulls_last("valid_from"), F.asc_nulls_last(LICENCE)
    )
    return (
        daily_counts.join(periods, join_condition, "left")
        .withColumn("choice", F.row_number().over(precedence_window))
        .filter("choice = 1")
        .fillna(UNREGISTERED, ["registered_service"])
        .groupBy(*group_keys, "registered_service")
        .agg(F.sum("trips").alias("trips"))
    )


def base_reporting_gaps(
    trips: DataFrame, bases: DataFrame, year: int, min_days: int = 2
) -> DataFrame:
    """Find gaps of at least `min_days` consecutive days in `year` when a registered base reported no pickups.

    Gaps are measured between successive active days. Each base gets sentinel dates just before and after
    the year, which clips gaps at the year boundaries and gives a base with no trips one full-year gap.
    """
    active_days = (
        trips.filter(picked_up_in(year))
        .selectExpr(
            "dispatching_base_num AS base_num", "to_date(pickup_datetime) AS day"
        )
        .join(bases, "base_num", "left_semi")
    )
    sentinels = bases.selectExpr(
        "base_num",
        f"explode(array(DATE '{year - 1}-12-31', DATE '{year + 1}-01-01')) AS day",
    )
    return (
        active_days.union(sentinels)
        .distinct()
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("base_num").orderBy("day")),
        )
        .selectExpr(
            "base_num",
            "day + 1 AS first_day",
            "next_day - 1 AS last_day",
            "datediff(next_day, day) - 1 AS silent_days",
        )
        .filter(F.col("silent_days") >= min_days)
    )
