"""Revenue, driver pay and tipping reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import (
    extras,
    total_fares,
    is_positive,
    or_zero,
    trips_counted,
)
from ridemill.operators.quantiles import exact_percentiles
from ridemill.schema import FARE

# Lower bounds of the distance bands, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)


def monthly_revenue_statement(trips: DataFrame) -> DataFrame:
    """Summarize rider payments, driver pay and take rate per month and provider."""
    totals = trips.groupBy("month_no", "service_name").agg(
        trips_counted(),
        total_fares(),
        F.sum(extras()).alias("extras"),
        F.sum(or_zero("tips")).alias("tips"),
        F.sum(or_zero("driver_pay")).alias("driver_pay"),
        F.count_if(F.col(FARE) < 0).alias("refunds"),
    )
    return totals.selectExpr(
        "* EXCEPT (refunds)",
        "fares + extras + tips AS rider_total",
        "try_divide(fares - driver_pay, fares) AS take_rate",
        "refunds",
    )


def driver_pay_rates(trips: DataFrame) -> DataFrame:
    """Compute pay per mile, pay per trip hour and the exact median hourly rate by provider and pickup hour."""
    valid_trips = trips.filter(
        is_positive("driver_pay") & is_positive("trip_miles") & (F.col("trip_time") > 0)
    )
    rates = exact_percentiles(
        valid_trips.filter("pickup_datetime IS NOT NULL").withColumn(
            "hour_no", F.hour("pickup_datetime")
        ),
        keys=["service_name", "hour_no"],
        value=F.expr("3600 * driver_pay / trip_time"),
        percents={"median_pay_per_hour": 50},
        sums={
            "pay": F.col("driver_pay"),
            "miles": F.col("trip_miles"),
            "seconds": F.expr("double(trip_time)"),
        },
    )
    return rates.selectExpr(
        "service_name",
        "hour_no",
        "row_count AS trips",
        "pay / miles AS pay_per_mile",
        "3600 * pay / seconds AS pay_per_hour",
        "median_pay_per_hour",
    )


def tipping_by_distance(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of tipped trips and tip-to-fare ratio per provider and distance band."""
    band = F.greatest(
        *(
            F.expr(f"if(trip_miles >= {bound}, {bound}, NULL)")
            for bound in DISTANCE_BANDS
        )
    )
    return (
        trips.filter(is_positive("trip_miles") & is_positive(FARE))
        .withColumn("tip", or_zero("tips"))
        .groupBy("service_name", band.alias("from_miles"))
        .agg(
            trips_counted(),
            F.expr("count_if(tip > 0) / count(1) AS tipped_share"),
            F.expr(f"sum(tip) / sum({FARE}) AS tip_rate"),
        )
    )
