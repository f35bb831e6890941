"""Read cleaned trips from the processed zone at `<output_root>/trips_data/<month slug>/`.

Each completed folder contains a commit marker, written after its data. The marker lets a restarted
job distinguish committed months from partially written ones.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridemill.filesystem import Location, join
from ridemill.functions.months import MONTHS, validate_months, month_slug
from ridemill.sources.parquet import read_folders
from ridemill.sources.raw_zone import MissingMonthsError

COMMIT_MARKER_FILE = "_RECEIPT.json"
_PROCESSED_DIR = "trips_data"


@dataclass(frozen=True)
class CommitMarker:
    """Commit metadata for a month: year, run number, size in bytes and optional republication timestamp."""

    year: int
    run: int
    size: int
    published_at: str | None = None


def get_month_folder(output_root: str, month_no: int) -> str:
    return join(output_root, _PROCESSED_DIR, month_slug(month_no))


def list_stored_months(spark: SparkSession, output_root: str) -> list[int]:
    """List the months that have a folder, whether committed or not."""
    folder_names = set(Location(spark, output_root, _PROCESSED_DIR).children())
    return [month_no for month_no in MONTHS if month_slug(month_no) in folder_names]


def get_committed_months(
    spark: SparkSession, output_root: str
) -> dict[int, CommitMarker]:
    """Return commit markers by month, for folders whose size matches the size recorded in their marker."""
    markers = {
        month_no: _read_valid_commit_marker(
            spark, get_month_folder(output_root, month_no)
        )
        for month_no in list_stored_months(spark, output_root)
    }
    return {month_no: marker for month_no, marker in markers.items() if marker}


def read_month_folders(
    spark: SparkSession, output_root: str, months: Iterable[int] | None = None
) -> DataFrame:
    """Read the given months (default: all stored months) into one DataFrame, inferring the schema from the files.

    Raises `MissingMonthsError` if a folder is incomplete. Folders written by other tools have no commit
    marker and are considered complete if they contain Spark's `_SUCCESS` marker.
    """
    months = (
        list_stored_months(spark, output_root)
        if months is None
        else validate_months(months)
    )
    folders = {month_no: get_month_folder(output_root, month_no) for month_no in months}
    incomplete_months = [
        month_no
        for month_no, folder in folders.items()
        if not _is_readable(spark, folder)
    ]
    if incomplete_months or not folders:
        raise MissingMonthsError(
            incomplete_months or MONTHS, join(output_root, _PROCESSED_DIR)
        )
    return read_folders(spark, list(folders.values()))


def _read_valid_commit_marker(spark: SparkSession, folder: str) -> CommitMarker | None:
    marker_file = Location(spark, folder, COMMIT_MARKER_FILE)
    if not marker_file.exists():
        return None
    text = marker_file.read_text()
    try:
        marker = CommitMarker(**json.loads(text))
    except (json.JSONDecodeError, TypeError):
        return None
    return (
        marker
        if Location(spark, folder).size() == marker.size + len(text.encode())
        else None
    )


def _is_readable(spark: SparkSession, folder: str) -> bool:
    if _read_valid_commit_marker(spark, folder):
        return True
    return (
        Location(spark, folder, "_SUCCESS").exists()
        and not Location(spark, folder, COMMIT_MARKER_FILE).exists()
    )
