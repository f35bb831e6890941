"""Forecast daily pickups per borough."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import trips_counted
from ridemill.operators.shares import date_range
from ridemill.operators.zones import add_zone_columns
from ridemill.reports.demand import filter_by_pickup_year

_RECENT_DAYS = 28
_TRIM_FRACTION = 0.1


def forecast_daily_demand(
    trips: DataFrame, zones: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual pickups for `horizon_days` days from `start_date`.

    The forecast uses that year's earlier pickups and is a borough's recent level times its weekday
    factor. The level is the winsorised mean of the last four weeks, adjusted for weekly seasonality,
    so that one-off events such as storms or concerts do not distort the forecast.
    """
    end_date = start_date + timedelta(days=horizon_days - 1)
    if end_date.year != start_date.year:
        raise ValueError("the forecast must end in the year in which it starts")
    daily_df = _daily_pickups(trips, zones, end_date).withColumn(
        "age", F.datediff(F.lit(start_date), "pickup_date")
    )

    borough_window = Window.partitionBy("borough")
    weekday_window = Window.partitionBy("borough", F.weekday("pickup_date"))
    historical_trips = F.expr("if(age > 0, trips, NULL)")
    clip_bounds = F.percentile("recent", [_TRIM_FRACTION, 1 - _TRIM_FRACTION]).over(
        borough_window
    )
    level = F.avg(
        F.expr(
            "if(recent IS NULL, NULL, least(greatest(recent, limits[0]), limits[1]))"
        )
    ).over(borough_window)
    return (
        daily_df.withColumn("usual", F.avg(historical_trips).over(borough_window))
        .filter("usual > 0")
        .withColumn(
            "factor", F.avg(historical_trips).over(weekday_window) / F.col("usual")
        )
        .withColumn(
            "recent",
            F.expr(
                f"if(age BETWEEN 1 AND {_RECENT_DAYS}, try_divide(trips, factor), NULL)"
            ),
        )
        .withColumn("limits", clip_bounds)
        .withColumn("forecast_trips", F.zeroifnull(level * F.col("factor")))
        .filter("age <= 0")
        .selectExpr("borough", "pickup_date", "trips AS actual_trips", "forecast_trips")
    )


def _daily_pickups(trips: DataFrame, zones: DataFrame, end_date: date) -> DataFrame:
    """Count daily pickups per borough from January 1 through `end_date`, filling missing days with zero."""
    zone_counts_df = (
        filter_by_pickup_year(trips, end_date.year)
        .groupBy("pulocationid", "pickup_date")
        .agg(trips_counted())
    )
    counts_df = add_zone_columns(
        zone_counts_df, zones, "pulocationid", borough="borough"
    ).drop("pulocationid")
    date_spine = F.explode(date_range(date(end_date.year, 1, 1), end_date))
    zeros_df = (
        zones.select("borough")
        .distinct()
        .withColumn("pickup_date", date_spine)
        .withColumn("trips", F.lit(0))
    )
    return (
        counts_df.unionByName(zeros_df)
        .filter(F.col("borough").isNotNull() & (F.col("pickup_date") <= end_date))
        .groupBy("borough", "pickup_date")
        .agg(F.sum("trips").alias("trips"))
    )
