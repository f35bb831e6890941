"""Provider market share and trip volume reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import total_fares, or_zero, trips_counted
from ridemill.functions.months import MONTH_LABELS, MONTHS, month_label
from ridemill.functions.providers import SERVICE_NAMES
from ridemill.operators.shares import count_on_grid, share_of_total
from ridemill.operators.zones import add_zone_columns
from ridemill.schema import FARE


def trip_count(trips: DataFrame) -> DataFrame:
    """Return a single row with the total trip count."""
    return trips.agg(trips_counted())


def trips_by_service_month(trips: DataFrame) -> DataFrame:
    """Count trips per provider and `trip_month`."""
    return trips.groupBy("service_name", "trip_month").agg(trips_counted())


def daily_trips(trips: DataFrame) -> DataFrame:
    """Count trips per pickup date and provider; null pickup times are grouped under a null date."""
    return trips.groupBy(
        F.to_date("pickup_datetime").alias("pickup_date"), "service_name"
    ).agg(trips_counted())


def market_share(trips: DataFrame) -> DataFrame:
    """Return each provider's trip count and share of all trips, in descending order."""
    counts = trips.groupBy("service_name").agg(trips_counted())
    return counts.withColumn("share", share_of_total("trips")).orderBy(
        F.desc("trips"), "service_name"
    )


def monthly_distribution(
    trips: DataFrame, labels: Sequence[str] = MONTH_LABELS
) -> DataFrame:
    """Return each month's trip count and share of the annual total, in calendar order."""
    counts = trips.groupBy("month_no").agg(trips_counted())
    label = month_label(F.col("month_no"), labels).alias("trip_month")
    return counts.select(
        "month_no", label, "trips", share_of_total("trips").alias("share")
    ).orderBy("month_no")


def monthly_provider_drilldown(
    trips: DataFrame,
    providers: Sequence[str] | None = None,
    labels: Sequence[str] = MONTH_LABELS,
) -> DataFrame:
    """Break down monthly trips by provider, optionally filtered to `providers`.

    The filter is applied last, so shares are always relative to all providers.
    """
    counts = trips.groupBy("month_no", "service_name").agg(trips_counted())
    shares = counts.select(
        "month_no",
        month_label(F.col("month_no"), labels).alias("trip_month"),
        "service_name",
        "trips",
        share_of_total("trips", "month_no").alias("share_of_month"),
    )
    return (
        shares.filter(F.col("service_name").isin(list(providers)))
        if providers
        else shares
    )


def dashboard_panels(trips: DataFrame) -> DataFrame:
    """Build the dashboard's provider, month and drilldown panels in a single scan.

    The provider panel uses month 0 and the month panel uses provider `All`. Shares are relative to
    the annual total, except in the drilldown, where they are relative to the monthly total.
    """
    counts = trips.groupBy("month_no", "service_name").agg(trips_counted())
    panels = counts.selectExpr(
        """stack(3, 'provider', 0, service_name, 0,
                    'month', month_no, 'All', 0,
                    'drilldown', month_no, service_name, month_no) AS (panel, month_no, service_name, whole)""",
        "trips",
    )
    return (
        panels.repartition("panel")
        .groupBy("panel", "whole", "month_no", "service_name")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("share", share_of_total("trips", "panel", "whole"))
        .drop("whole")
    )


def dashboard_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of trip counts and fares over provider, month and pickup borough.

    `rollup_level` is a bitmask of the rolled-up dimensions (provider 4, month 2, borough 1), which
    distinguishes a subtotal from an unknown borough. Trips are pre-aggregated because the cube
    expands each input row into eight.
    """
    zone_totals = trips.groupBy("service_name", "month_no", "pulocationid").agg(
        trips_counted(), total_fares()
    )
    dimensions = ["service_name", "month_no", "borough"]
    return (
        add_zone_columns(zone_totals, zones, "pulocationid", borough="borough")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("trips").alias("trips"),
            F.sum("fares").alias("fares"),
        )
        .select("rollup_level", *dimensions, "trips", "fares")
    )


def market_share_by_measure(
    trips: DataFrame,
    measures: Sequence[str] = ("trip_miles", "trip_time", FARE, "driver_pay"),
) -> DataFrame:
    """Compute each provider's total and share for the trip count and each of `measures`."""
    totals = trips.groupBy("service_name").agg(
        F.count("*").cast("double").alias("trips"),
        *(F.sum(or_zero(name)).alias(name) for name in measures),
    )
    return totals.unpivot(
        "service_name", ["trips", *measures], "measure", "total"
    ).select(
        "measure",
        "service_name",
        "total",
        share_of_total("total", "measure").alias("share"),
    )


def month_over_month_growth(
    trips: DataFrame, service_names: Sequence[str] = SERVICE_NAMES
) -> DataFrame:
    """Compute trip count, month-over-month growth and year-to-date share per provider and month."""
    provider_window = Window.partitionBy("service_name").orderBy("month_no")
    previous_trips = F.lag("trips").over(provider_window)
    return (
        count_on_grid(trips, service_name=service_names, month_no=MONTHS)
        .withColumns(
            {
                "growth": F.try_divide(F.col("trips") - previous_trips, previous_trips),
                "trips_to_date": F.sum("trips").over(provider_window),
            }
        )
        .withColumn("share_to_date", share_of_total("trips_to_date", "month_no"))
    )


def year_over_year_share(
    trips: DataFrame, next_year_trips: DataFrame, year: int
) -> DataFrame:
    """Compute trip counts, shares and growth per provider for months present in both `year` and `year + 1`."""
    base_col = f"trips_{year}"
    next_col = f"trips_{year + 1}"
    all_trips = trips.selectExpr("month_no", "service_name", "false AS is_later").union(
        next_year_trips.selectExpr("month_no", "service_name", "true AS is_later")
    )
    shares = {
        f"share_{year}": share_of_total(base_col, "month_no"),
        f"share_{year + 1}": share_of_total(next_col, "month_no"),
    }
    return (
        all_trips.groupBy("month_no", "service_name")
        .agg(
            F.expr(f"count_if(NOT is_later) AS {base_col}"),
            F.expr(f"count_if(is_later) AS {next_col}"),
        )
        .withColumns(
            {
                **shares,
                "growth": F.expr(f"try_divide({next_col} - {base_col}, {base_col})"),
            }
        )
        .dropna(subset=list(shares))
    )
