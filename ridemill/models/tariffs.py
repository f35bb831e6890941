"""Estimate provider tariffs from observed fares."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import has_plausible_length, is_positive, trips_counted
from ridemill.functions.times import picked_up_in
from ridemill.schema import FARE

# Distance, time and fare.
_REGRESSION_VARIABLES = {"d": "trip_miles", "t": "trip_time / 60", "f": FARE}

# Miles and minutes count as collinear when 1 minus their squared correlation is within rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_fare_formula(trips: DataFrame, year: int, min_trips: int = 10) -> DataFrame:
    """Fit a least-squares regression of fare on miles and minutes for each provider and quarter.

    All groups are fitted in one scan, from their means and covariances. The fit is null for a group
    with fewer than `min_trips` trips, or where miles and minutes are collinear.
    """
    valid_df = trips.filter(
        picked_up_in(year) & is_positive(FARE) & has_plausible_length()
    )
    moments_df = valid_df.groupBy(
        "service_name", F.quarter("pickup_datetime").alias("quarter_no")
    ).agg(
        trips_counted(),
        *(
            F.expr(f"avg({expr}) AS mean_{name}")
            for name, expr in _REGRESSION_VARIABLES.items()
        ),
        *(
            F.expr(
                f"covar_pop({_REGRESSION_VARIABLES[a]}, {_REGRESSION_VARIABLES[b]}) AS cov_{a}{b}"
            )
            for a, b in combinations_with_replacement(_REGRESSION_VARIABLES, 2)
        ),
    )
    determinant = F.expr("cov_dd * cov_tt - cov_dt * cov_dt")
    is_solvable = (F.col("trips") >= min_trips) & (
        determinant > _COLLINEARITY_TOLERANCE * F.expr("cov_dd * cov_tt")
    )
    slopes_df = moments_df.withColumn(
        "determinant", F.when(is_solvable, determinant)
    ).selectExpr(
        "*",
        "(cov_df * cov_tt - cov_tf * cov_dt) / determinant AS per_mile",
        "(cov_tf * cov_dd - cov_df * cov_dt) / determinant AS per_minute",
    )
    return slopes_df.selectExpr(
        "service_name",
        "quarter_no",
        "trips",
        "mean_f - per_mile * mean_d - per_minute * mean_t AS base_charge",
        "per_mile",
        "per_minute",
        "sqrt(abs(cov_ff - per_mile * cov_df - per_minute * cov_tf)) AS rmse",
    )
