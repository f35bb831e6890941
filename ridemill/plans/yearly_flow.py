"""End-to-end yearly pipeline: land, clean and load trips, then compute the two dashboard panels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridemill.functions.months import MONTHS, month_number
from ridemill.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from ridemill.plans.landing import land_fetched
from ridemill.plans.processing import process_year
from ridemill.plans.warehouse import load_warehouse
from ridemill.reports.market import dashboard_panels
from ridemill.sinks.warehouse import write_clustered_table


@dataclass(frozen=True)
class YearResult:
    """Dashboard metrics and the months that were skipped because no file was fetched."""

    panels: DataFrame
    skipped_months: list[int]


def run_year(
    trips: DataFrame,
    downloads: DataFrame,
    year: int,
    raw_root: str,
    output_root: str,
    table: str,
    table_path: str | None = None,
    *,
    max_files: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> YearResult:
    """Load the fetched deliveries into `table` via the raw and processed zones.

    Each stage runs only after the previous one succeeds and overwrites its own output, so the pipeline
    can be rerun after any failure without creating duplicates.
    """
    spark = trips.sparkSession
    landed_months = land_fetched(trips, downloads, year, raw_root)
    process_year(
        spark,
        year,
        raw_root,
        output_root,
        landed_months,
        max_files=max_files,
        rules=rules,
    )
    if landed_months:
        load_warehouse(spark, output_root, table, table_path, landed_months)
    else:
        write_clustered_table(
            clean_trips(trips.drop("source_file").limit(0), rules=rules),
            table,
            table_path,
        )

    loaded = spark.table(table).withColumn(
        "month_no", month_number("trip_month", rules.month_labels)
    )
    return YearResult(
        dashboard_panels(loaded),
        [month_no for month_no in MONTHS if month_no not in landed_months],
    )
