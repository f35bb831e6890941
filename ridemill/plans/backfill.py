"""Backfill a warehouse table from an inbox of monthly files that may span multiple years and schemas."""

import logging
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.filesystem import Location, join
from ridemill.functions.amounts import total_fares, trips_counted
from ridemill.functions.months import month_number
from ridemill.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from ridemill.operators.drift import cast_columns, union_with_schema_drift
from ridemill.operators.shares import share_of_total
from ridemill.plans.landing import read_file_schemas, land_files
from ridemill.plans.processing import process_year
from ridemill.schema import DELIVERED_SCHEMA, TRIP_TYPES
from ridemill.sinks.staging import create_empty_df
from ridemill.sinks.warehouse import write_clustered_table
from ridemill.sources.month_folders import read_month_folders, list_stored_months

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InboxListing:
    """The months with a delivery file, grouped by year, and the names of skipped files."""

    months: dict[int, list[int]]
    skipped: list[str]


def list_inbox(spark: SparkSession, inbox: str, prefix: str = "") -> InboxListing:
    """Identify deliveries by file name only, requiring an exact match of `<prefix>tripdata_YYYY-MM.parquet`."""
    months_by_year, skipped = defaultdict(list), []
    for name in sorted(Location(spark, inbox).data_entries()):
        if match := re.fullmatch(
            re.escape(prefix) + r"tripdata_([1-9][0-9]{3})-(0[1-9]|1[0-2])\.parquet",
            name,
        ):
            months_by_year[int(match[1])].append(int(match[2]))
        else:
            skipped.append(name)
    return InboxListing(dict(months_by_year), skipped)


def backfill(
    spark: SparkSession,
    inbox: str,
    prefix: str,
    raw_root: str,
    processed_root: str,
    table: str,
    table_path: str | None = None,
    *,
    max_files: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> InboxListing:
    """Land and clean every delivery in `inbox`, reload `table` from all stored years, and return the listing.

    Month folders are written under `<processed_root>/<year>`. Stored months with no file in the inbox
    are left unchanged and remain in the table. The table uses the published types and contains the
    union of all months' columns plus `trip_year`. Rerunning does not create duplicates.
    """
    listing = list_inbox(spark, inbox, prefix)
    if listing.skipped:
        log.warning(
            "skipping files of %s that are no deliveries: %s",
            inbox,
            ", ".join(listing.skipped),
        )
    for year, months in listing.months.items():
        schemas = read_file_schemas(spark, year, inbox, months, prefix)
        land_files(spark, year, inbox, raw_root, prefix, schemas=schemas)
        output_root = join(processed_root, str(year))
        process_year(
            spark,
            year,
            raw_root,
            output_root,
            months,
            max_files=max_files,
            rules=rules,
            schemas=schemas,
        )

    base_schema_df = clean_trips(
        create_empty_df(spark, DELIVERED_SCHEMA).drop("source_file"), rules=rules
    )
    yearly_dfs = [base_schema_df.withColumn("trip_year", F.lit(None).cast("int"))]
    for name in sorted(Location(spark, processed_root).data_entries()):
        if name.isdecimal() and list_stored_months(spark, join(processed_root, name)):
            cleaned_df = read_month_folders(spark, join(processed_root, name))
            yearly_dfs.append(
                cast_columns(cleaned_df, TRIP_TYPES).withColumn(
                    "trip_year", F.lit(int(name))
                )
            )
    write_clustered_table(union_with_schema_drift(yearly_dfs), table, table_path)
    return listing


def totals_by_year(table: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate trip count, share of annual trips, fares, trip time and tips by year, month and provider."""
    keys = [
        "trip_year",
        month_number("trip_month", rules.month_labels).alias("month_no"),
        "service_name",
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("trip_time", "tips")]
    totals_df = table.groupBy(*keys).agg(trips_counted(), total_fares(), *sum_exprs)
    share = share_of_total("trips", "trip_year").alias("share_of_year")
    return totals_df.select(
        "trip_year",
        "month_no",
        "service_name",
        "trips",
        share,
        "fares",
        "trip_time",
        "tips",
    )
