"""Predicates and defaults for numeric columns that may contain null, NaN or infinity.

Spark treats NaN as greater than any other number, so `value > 0` alone does not filter it out.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.schema import EXTRA_CHARGES, FARE, quoted

MAX_PLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_SECONDS = 4 * 3600


def or_zero(name: str) -> Column:
    """Cast the column to double, replacing null and NaN with 0."""
    return F.expr(f"nanvl(coalesce(double({quoted(name)}), 0D), 0D)")


def extras() -> Column:
    """Sum a trip's extra charges, treating each missing charge as 0."""
    return sum(map(or_zero, EXTRA_CHARGES))


def is_finite(name: str) -> Column:
    value = F.col(name)
    return (value > -math.inf) & (value < math.inf)


def is_positive(name: str) -> Column:
    """Check that the value is finite and greater than 0."""
    value = F.col(name)
    return (value > 0) & (value < math.inf)


def has_plausible_length() -> Column:
    """Check that the trip's distance and duration are both plausible for a city ride."""
    miles = F.col("trip_miles")
    return (
        (miles > 0)
        & (miles <= MAX_PLAUSIBLE_MILES)
        & F.col("trip_time").between(1, MAX_PLAUSIBLE_SECONDS)
    )


def signed_log(value: Column) -> Column:
    """Apply an order-preserving log transform that also handles zero and negative values."""
    double_value = value.cast("double")
    return F.signum(double_value) * F.log1p(F.abs(double_value))


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return an order-preserving log-scale bucket index, with a relative bucket width of about 1/`resolution`.

    The value range need not be known in advance: all doubles fit in 1,420 * `resolution` buckets.
    """
    return F.floor(signed_log(value) * resolution)


def trips_counted() -> Column:
    """Count rows, aliased as `trips`."""
    return F.expr("count(1) AS trips")


def total_fares() -> Column:
    """Sum base fares, aliased as `fares`. Missing fares count as 0 and refunds are included."""
    return F.sum(or_zero(FARE)).alias("fares")
