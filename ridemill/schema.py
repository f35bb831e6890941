"""Schema of the published trip files, and the column groups used in cleaning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LICENCE = "hvfhs_license_num"
FARE = "base_passenger_fare"
ROUTE = ("pulocationid", "dolocationid")
TIMESTAMPS = ("pickup_datetime", "dropoff_datetime")

# Trips have no unique ID, so these five columns serve as a best-effort composite key.
TRIP_KEY = ("dispatching_base_num", *TIMESTAMPS, *ROUTE)

# Numeric columns whose missing values are filled with 0 during cleaning.
MEASURES = (
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "airport_fee",
    "tips",
    "driver_pay",
)

# Rider charges on top of the base fare, excluding tips.
EXTRA_CHARGES = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee")

# Y/N columns whose missing values are filled with N during cleaning.
FLAGS = (
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
)

# Column names and types of a monthly file, in published order.
TRIP_TYPES = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    **dict.fromkeys(FLAGS, "string"),
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

_TRIP_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in TRIP_TYPES.items())
DELIVERED_SCHEMA = f"source_file string, {_TRIP_FIELDS}"
RESENT_SCHEMA = f"source_file string, published_at timestamp_ntz, {_TRIP_FIELDS}"

# Characters to escape in SQL literals. Escaping "{" prevents Spark's ${name} variable substitution.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str = "input"
) -> None:
    """Raise `MissingColumnsError` listing any missing columns. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literals(*values: str) -> str:
    """Format strings as escaped, comma-separated SQL literals.

    Inlining a list in one SQL expression takes a single JVM call instead of several per value.
    """
    return ", ".join(f"'{value.translate(_SQL_ESCAPES)}'" for value in values)
