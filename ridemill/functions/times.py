"""Arithmetic on wall-clock timestamps (`timestamp_ntz`), independent of the session time zone.

`date_trunc`, `date_format`, `unix_micros` and `timestampdiff` first interpret these values in the session
time zone, which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.schema import quoted

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def to_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return F.expr(f"({quoted(timestamp_col)} - {_EPOCH}) div {_ONE_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of `to_micros`."""
    return F.expr(_EPOCH) + micros * F.expr(_ONE_MICROSECOND)


def micros_between(start_col: str, end_col: str) -> Column:
    return F.expr(f"({quoted(end_col)} - {quoted(start_col)}) div {_ONE_MICROSECOND}")


def time_bucket(micros: Column, width: int) -> Column:
    """Return the index of the fixed-width bucket containing `micros`, rounding down even before the epoch."""
    bucket_width = F.lit(width)
    return F.call_function("div", micros - F.pmod(micros, bucket_width), bucket_width)


def picked_up_in(year: int) -> Column:
    return F.expr(
        f"pickup_datetime >= TIMESTAMP_NTZ '{year:04d}-01-01'"
        f" AND pickup_datetime < TIMESTAMP_NTZ '{year + 1:04d}-01-01'"
    )


def year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as `YYYY-MM`, preserving nulls."""
    date_str = timestamp.cast("date").cast("string")
    return F.left(date_str, F.length(date_str) - len("-DD"))
