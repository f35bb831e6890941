"""Write cleaned trips to the processed zone. Only months that have rows or are explicitly requested are modified."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.filesystem import Location
from ridemill.functions.months import MONTHS, validate_months
from ridemill.operators.layout import repartition_with_salt
from ridemill.sinks.routed import write_by_routing_key
from ridemill.sources.month_folders import (
    COMMIT_MARKER_FILE,
    CommitMarker,
    get_committed_months,
    get_month_folder,
)

MAX_FILES_PER_MONTH = 10


@dataclass(frozen=True)
class Run:
    """A single job run against an output root, numbered from 1."""

    year: int
    number: int


def get_next_run(committed_months: Mapping[int, CommitMarker], year: int) -> Run:
    """Return the next run based on the existing commit markers.

    Folder names do not include the year, so an output root containing a different year is rejected.
    """
    for marker in committed_months.values():
        if marker.year != year:
            raise FileExistsError(
                f"the output root holds {marker.year}; {year} needs a root of its own"
            )
    return Run(
        year, 1 + max((marker.run for marker in committed_months.values()), default=0)
    )


def write_month(
    cleaned: DataFrame,
    output_root: str,
    month_no: int,
    run: Run,
    max_files: int | None = MAX_FILES_PER_MONTH,
) -> None:
    """Overwrite one month's folder with at most `max_files` files, without a shuffle.

    Each task writes one file, so the limit also caps the month's parallelism. For months larger than
    a few tens of gigabytes, increase it or pass None to write one file per input split.
    """
    folder = get_month_folder(output_root, month_no)
    writer = (
        cleaned.write
        if max_files is None
        else cleaned.coalesce(max_files).write.option("maxRecordsPerFile", 0)
    )
    writer.mode("overwrite").parquet(folder)
    _write_commit_marker(cleaned.sparkSession, folder, run)


def write_months(
    cleaned: DataFrame,
    year: int,
    output_root: str,
    months: Iterable[int] | None = None,
    *,
    max_files: int | None = MAX_FILES_PER_MONTH,
    published_at: Mapping[int, str] | None = None,
) -> list[int]:
    """Overwrite month folders in a single pass, routing trips by `month_no`, and return the months written.

    Writes exactly `months` if given, emptying any that have no rows; otherwise writes all months with rows.
    Enforcing `max_files` per month requires a shuffle; pass None to keep the input partitioning.
    """
    spark = cleaned.sparkSession
    run = get_next_run(get_committed_months(spark, output_root), year)
    folders = {
        month_no: get_month_folder(output_root, month_no)
        for month_no in validate_months(months)
    }
    if max_files is not None:
        cleaned = repartition_with_salt(
            cleaned,
            F.col("month_no") - 1,
            len(MONTHS),
            max_files,
            F.spark_partition_id(),
        )
    written_months = write_by_routing_key(
        cleaned, "month_no", folders, only_filled=months is None
    )
    for month_no in written_months:
        _write_commit_marker(
            spark, folders[month_no], run, (published_at or {}).get(month_no)
        )
    return written_months


def _write_commit_marker(
    spark: SparkSession, folder: str, run: Run, published_at: str | None = None
) -> None:
    marker = CommitMarker(
        run.year, run.number, Location(spark, folder).size(), published_at
    )
    Location(spark, folder, COMMIT_MARKER_FILE).write_text(json.dumps(asdict(marker)))
