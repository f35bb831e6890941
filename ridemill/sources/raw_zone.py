"""Read unmodified deliveries from the raw zone at `<raw_root>/<year>/raw/<month slug>/`."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.concurrency import run_concurrently
from ridemill.filesystem import Location, join
from ridemill.functions.months import (
    MONTH_SLUGS,
    MONTHS,
    validate_months,
    month_number,
    month_slug,
)
from ridemill.operators.drift import union_with_schema_drift
from ridemill.schema import LICENCE, require_columns
from ridemill.sources.parquet import read_parquet

log = logging.getLogger(__name__)


class MissingMonthsError(FileNotFoundError):
    """Raised when required months are missing or incomplete."""

    def __init__(self, months: Iterable[int], location: str):
        self.months = list(months)
        super().__init__(
            f"no complete data for {', '.join(map(month_slug, self.months))} in {location}"
        )


def handle_missing_months(
    missing_months: list[int], location: str, skip_missing: bool
) -> None:
    """Raise `MissingMonthsError` for any missing months, or log a warning if `skip_missing` is set."""
    if missing_months and not skip_missing:
        raise MissingMonthsError(missing_months, location)
    if missing_months:
        log.warning(
            "skipping %s: missing from %s",
            ", ".join(map(month_slug, missing_months)),
            location,
        )


def raw_folder(year: int, month_no: int) -> str:
    """Return a month's folder path relative to the raw root."""
    return f"{year}/raw/{month_slug(month_no)}"


def open_raw_months(
    spark: SparkSession,
    year: int,
    raw_root: str,
    months: Iterable[int] = MONTHS,
    *,
    skip_missing: bool = False,
    required: Iterable[str] = (),
    schemas: Mapping[int, StructType] | None = None,
) -> dict[int, DataFrame]:
    """Return one DataFrame per requested month, each with its own schema, without listing other folders.

    Parquet footers are read only for months missing from `schemas`.
    """
    folders = {
        month_no: join(raw_root, raw_folder(year, month_no))
        for month_no in validate_months(months)
    }
    available_months = [
        month_no
        for month_no, path in folders.items()
        if Location(spark, path).first_data_entry()
    ]
    handle_missing_months(
        sorted(folders.keys() - available_months),
        join(raw_root, str(year)),
        skip_missing,
    )
    required = tuple(required)

    def read_month(month_no: int) -> DataFrame:
        df = read_parquet(
            spark, folders[month_no], nested=True, schema=(schemas or {}).get(month_no)
        )
        require_columns(df, required, folders[month_no])
        return df

    return dict(
        zip(available_months, run_concurrently(spark, read_month, available_months))
    )


def read_raw_months(
    spark: SparkSession,
    year: int,
    raw_root: str,
    months: Iterable[int] = MONTHS,
    *,
    licence: str | None = None,
    skip_missing: bool = False,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read the requested months into one DataFrame, adding `month_no` and `month_slug` from each row's folder.

    `licence` filters trips by exact licence code; the predicate is pushed down to the Parquet reader.
    Raises `MissingMonthsError` if none of the months exist, since no schema can be inferred.
    """
    months = validate_months(months)
    dfs_by_month = open_raw_months(
        spark, year, raw_root, months, skip_missing=skip_missing, required=required
    )
    if not dfs_by_month:
        raise MissingMonthsError(months, join(raw_root, str(year)))

    # Read months that share a schema (usually all of them) in a single scan.
    folders_by_schema = defaultdict(list)
    for month_no, month_df in dfs_by_month.items():
        folders_by_schema[month_df.schema].append(
            join(raw_root, raw_folder(year, month_no))
        )
    relative_path = F.substring_index(F.col("_metadata.file_path"), f"/{year}/raw/", -1)
    slug = F.substring_index(relative_path, "/", 1).alias("month_slug")
    scans = [
        spark.read.schema(schema)
        .parquet(*paths, recursiveFileLookup=True)
        .select(slug, "*")
        for schema, paths in folders_by_schema.items()
    ]
    df = union_with_schema_drift(scans).select(
        month_number("month_slug", MONTH_SLUGS).alias("month_no"), "*"
    )
    return df if licence is None else df.filter(F.col(LICENCE) == licence)
