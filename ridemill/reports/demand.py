"""Demand reports: daily trends, weekday and hour patterns, and spike detection."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import trips_counted
from ridemill.functions.providers import SERVICE_NAMES
from ridemill.functions.times import picked_up_in
from ridemill.operators.shares import count_on_grid, date_range, share_of_total


def filter_by_pickup_year(trips: DataFrame, year: int) -> DataFrame:
    """Filter to trips picked up in `year`, regardless of source file, and add `pickup_date`."""
    return trips.filter(picked_up_in(year)).withColumn(
        "pickup_date", F.to_date("pickup_datetime")
    )


def rolling_daily_share(trips: DataFrame, year: int) -> DataFrame:
    """Return each provider's trip count and rolling 7-day count and share for every day of the year."""
    calendar = date_range(date(year, 1, 1), date(year, 12, 31))
    rolling_window = (
        Window.partitionBy("service_name").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    return (
        count_on_grid(
            filter_by_pickup_year(trips, year),
            pickup_date=calendar,
            service_name=SERVICE_NAMES,
        )
        .withColumn("trips_7d", F.sum("trips").over(rolling_window))
        .withColumn("share_7d", share_of_total("trips_7d", "pickup_date"))
    )


def weekday_hour_demand(trips: DataFrame, year: int) -> DataFrame:
    """Return demand for every weekday (1 is Monday) and hour, for each provider with trips in the year."""
    pickups = trips.filter(picked_up_in(year)).selectExpr(
        "service_name",
        "weekday(pickup_datetime) + 1 AS weekday",
        "hour(pickup_datetime) AS hour_no",
    )
    hourly_counts = count_on_grid(
        pickups,
        service_name=SERVICE_NAMES,
        weekday=F.expr("sequence(1, 7)"),
        hour_no=F.expr("sequence(0, 23)"),
    )
    # A year has 52 weeks plus one or two days, so the weekdays of its first and last day occur 53 times.
    extra_weekdays = [date(year, 1, 1).isoweekday(), date(year, 12, 31).isoweekday()]
    weekday_occurrences = F.when(F.col("weekday").isin(extra_weekdays), 53).otherwise(
        52
    )
    return hourly_counts.withColumns(
        {
            "trips_per_day": F.col("trips") / weekday_occurrences,
            "share": share_of_total("trips", "service_name"),
        }
    ).filter("share IS NOT NULL")


def zone_demand_spikes(
    trips: DataFrame,
    year: int,
    baseline_days: int = 28,
    factor: int = 2,
    margin: int = 3,
) -> DataFrame:
    """Find days when a zone's trip count is at least `factor` times its trailing daily mean, plus `margin`.

    The mean covers the preceding `baseline_days`, counting days without trips as 0. The first
    `baseline_days` of the year are excluded because their baseline is incomplete.
    """
    window = (
        Window.partitionBy("pulocationid")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        filter_by_pickup_year(trips, year)
        .filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", "pickup_date")
        .agg(trips_counted())
        .withColumn("recent", F.zeroifnull(F.sum("trips").over(window)))
        .filter(F.dayofyear("pickup_date") > baseline_days)
        .filter(f"(trips - {margin}) * {baseline_days} >= {factor} * recent")
        .selectExpr(
            "pulocationid",
            "pickup_date",
            "trips",
            f"recent / {baseline_days} AS baseline",
        )
    )
