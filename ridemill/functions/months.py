"""Month naming conventions for column labels, directory names and file names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.schema import to_sql_literals, quoted

MONTHS = tuple(range(1, 13))

# Values of trip_month. Stored tables and dashboard filters depend on the misspelling "Febuary".
MONTH_LABELS = (
    "January",
    "Febuary",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Month directory names in the raw and processed zones.
MONTH_SLUGS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "june",
    "july",
    "aug",
    "sept",
    "oct",
    "nov",
    "dec",
)


def validate_months(months: Iterable[int] | None) -> list[int]:
    """Return the months sorted and deduplicated, or all months if None. Raise on values outside 1-12."""
    selected_months = sorted(set(MONTHS if months is None else months))
    if not set(selected_months) <= set(MONTHS):
        raise ValueError(f"months run from 1 to 12, got {selected_months}")
    return selected_months


def month_slug(month_no: int) -> str:
    return MONTH_SLUGS[MONTHS.index(month_no)]


def monthly_file_name(year: int, month_no: int) -> str:
    """Return the published file name for a month."""
    return f"tripdata_{year}-{month_no:02d}.parquet"


def month_label(month_no: Column, labels: Sequence[str] = MONTH_LABELS) -> Column:
    """Convert a month number to its label, preserving nulls."""
    return F.get(F.expr(f"array({to_sql_literals(*labels)})"), month_no - 1)


def month_number(
    label_col: str = "trip_month", labels: Sequence[str] = MONTH_LABELS
) -> Column:
    """Convert a month label to its number for calendar ordering. Unknown labels return null."""
    return F.expr(
        f"int(nullifzero(array_position(array({to_sql_literals(*labels)}), {quoted(label_col)})))"
    )
