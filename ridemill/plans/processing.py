"""Clean a year of raw trips and write them to month folders or a single partitioned dataset."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.concurrency import MAX_CONCURRENT_JOBS, run_concurrently
from ridemill.functions.amounts import total_fares, trips_counted
from ridemill.functions.lookup import map_lookup
from ridemill.functions.months import (
    MONTHS,
    validate_months,
    month_label,
    month_number,
    month_slug,
)
from ridemill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    add_unique_id,
    clean_trips,
)
from ridemill.operators.deliveries import select_deliveries
from ridemill.sinks.datasets import rebuild_dataset
from ridemill.sinks.month_folders import (
    MAX_FILES_PER_MONTH,
    get_next_run,
    write_month,
    write_months,
)
from ridemill.sources.month_folders import get_committed_months, read_month_folders
from ridemill.sources.parquet import read_dataset
from ridemill.sources.raw_zone import open_raw_months, read_raw_months

log = logging.getLogger(__name__)


def process_year(
    spark: SparkSession,
    year: int,
    raw_root: str,
    output_root: str,
    months: Iterable[int] = MONTHS,
    *,
    max_files: int | None = MAX_FILES_PER_MONTH,
    resume: bool = False,
    skip_missing: bool = False,
    months_at_once: int = MAX_CONCURRENT_JOBS,
    rules: CleaningRules = DEFAULT_RULES,
    schemas: Mapping[int, StructType] | None = None,
) -> list[int]:
    """Clean each raw month, write it to `<output_root>/trips_data/<slug>`, and return the months written.

    `trip_month` is set to the folder's month. Missing months and columns are reported before anything
    is written. Each month runs as a separate Spark job with its own schema, so an interruption leaves
    committed months intact; `resume` skips those months and reprocesses the rest.
    Callers that have just landed the months can pass `schemas` to avoid reading them again.
    """
    committed_months = get_committed_months(spark, output_root)
    run = get_next_run(committed_months, year)
    pending_months = [
        month_no
        for month_no in validate_months(months)
        if not (resume and month_no in committed_months)
    ]
    raw_dfs = open_raw_months(
        spark,
        year,
        raw_root,
        pending_months,
        skip_missing=skip_missing,
        required=rules.required_columns,
        schemas=schemas,
    )

    def process_month(month_no: int) -> None:
        write_month(
            clean_trips(raw_dfs[month_no], month_no, rules),
            output_root,
            month_no,
            run,
            max_files,
        )
        log.info("run %d wrote %s", run.number, month_slug(month_no))

    run_concurrently(spark, process_month, raw_dfs, months_at_once)
    return list(raw_dfs)


def progress_report(
    spark: SparkSession, output_root: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the run number, trip count and total fares for each non-empty committed month."""
    run_by_month = {
        month_no: str(commit.run)
        for month_no, commit in get_committed_months(spark, output_root).items()
    }
    return (
        read_month_folders(spark, output_root, run_by_month)
        .groupBy("trip_month")
        .agg(trips_counted(), total_fares())
        .withColumn("month_no", month_number("trip_month", rules.month_labels))
        .withColumn(
            "written_in_run", map_lookup(F.col("month_no"), run_by_month).cast("int")
        )
        .select("month_no", "trip_month", "written_in_run", "trips", "fares")
    )


def clean_deliveries(
    trips: DataFrame,
    year: int,
    months: Iterable[int] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the year's deliveries in `trips`, labelling them by delivery month and including `month_no`."""
    return clean_trips(select_deliveries(trips, year, months), F.col("month_no"), rules)


def process_deliveries(
    trips: DataFrame,
    year: int,
    output_root: str,
    months: Iterable[int] | None = None,
    *,
    max_files: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[int]:
    """Write the same month folders as `process_year` directly from a table of deliveries, using `write_months`."""
    months = None if months is None else validate_months(months)
    cleaned_df = clean_deliveries(trips, year, months, rules).drop("source_file")
    return write_months(cleaned_df, year, output_root, months, max_files=max_files)


def build_partitioned_trips(
    spark: SparkSession,
    year: int,
    raw_root: str,
    path: str,
    *,
    skip_missing: bool = False,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the dataset of cleaned trips with unique IDs, partitioned by pickup month.

    Any delivery can contain trips from any pickup month, so the whole dataset is overwritten. Trips
    without a pickup time go to the null partition. Returns the dataset as written.
    """
    raw_df = read_raw_months(
        spark,
        year,
        raw_root,
        skip_missing=skip_missing,
        required=rules.required_columns,
    )
    trips = (
        add_unique_id(clean_trips(raw_df, rules=rules))
        .withColumn("on_time", F.month("pickup_date") == F.col("month_no"))
        .drop("month_no", "month_slug")
    )
    rebuild_dataset(
        trips,
        path,
        {"trip_month": month_label(F.month("pickup_date"), rules.month_labels)},
        "on_time",
    )
    return read_dataset(spark, path, trips.drop("on_time").schema)
