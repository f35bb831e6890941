"""Batch jobs exposed as named queries. Each reads the input tables and writes to scratch space."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.filesystem import join
from ridemill.functions.months import MONTHS, monthly_file_name
from ridemill.plans import (
    compaction,
    csv_deliveries,
    deduplication,
    export,
    incremental,
    landing,
    processing,
    reconciliation,
    republication,
    restatement,
    star_schema,
    validation,
    verification,
    warehouse,
    yearly_flow,
)
from ridemill.reports.market import daily_trips
from ridemill.schema import FARE, ROUTE, TIMESTAMPS
from ridemill.scratch import new_scratch_folder, new_scratch_table
from ridemill.sinks.warehouse import TableExistsError, write_table
from ridemill.sources.month_folders import read_month_folders
from ridemill.sources.raw_zone import read_raw_months
from ridemill.sources.tables import YEAR, read_deliveries, read_table


def land_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetched monthly files in the raw zone and report the status of all twelve months."""
    lake_root = new_scratch_folder(spark, "lake")
    trips = read_table(spark, data_dir, "trips")
    downloads = read_table(spark, data_dir, "downloads")
    return landing.landing_report(
        spark, YEAR, lake_root, landing.land_fetched(trips, downloads, YEAR, lake_root)
    )


def scan_chosen_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Lyft's June and September trips from the raw zone without scanning other months."""
    lake_root = new_scratch_folder(spark, "lake")
    months = [6, 9]
    landing.land_deliveries(
        read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS
    )
    lyft_trips = read_raw_months(
        spark, YEAR, lake_root, months, licence="HV0005", skip_missing=True
    )
    return lyft_trips.select(
        "month_slug", "dispatching_base_num", *TIMESTAMPS, *ROUTE, "trip_miles", FARE
    )


def process_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the twelve raw months, write one folder per month, and read the result back."""
    lake_root = new_scratch_folder(spark, "lake")
    landing.land_deliveries(
        read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS
    )
    processing.process_year(spark, YEAR, raw_root=lake_root, output_root=lake_root)
    return read_month_folders(spark, lake_root)


def build_partitioned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the year's trips, assign trip IDs, and write one dataset partitioned by pickup month."""
    lake_root = new_scratch_folder(spark, "lake")
    landing.land_deliveries(
        read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS
    )
    return processing.build_partitioned_trips(
        spark, YEAR, lake_root, join(lake_root, "trips_table")
    )


def rebalance_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each month into at most ten evenly sized files and return file statistics."""
    root = new_scratch_folder(spark, "months")
    compaction.rebalance_months(
        read_table(spark, data_dir, "trips"), YEAR, root, MONTHS
    )
    return compaction.get_month_file_stats(spark, root)


def load_clustered_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned month folders into a table clustered by month and return its control totals."""
    lake_root = new_scratch_folder(spark, "lake")
    processing.process_deliveries(
        read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS
    )
    return warehouse.control_totals(
        warehouse.load_warehouse(spark, lake_root, *new_scratch_table(spark, "trips"))
    )


def publish_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily trip counts per provider as a table. A second write to the same table is rejected."""
    table, path = new_scratch_table(spark, "daily_trips")
    report = daily_trips(read_deliveries(spark, data_dir))
    write_table(report, table, path)
    with suppress(TableExistsError):
        write_table(report.filter("service_name = 'Uber'"), table, path)
    return spark.table(table)


def deliveries_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from fetched files to the metrics for both dashboard panels."""
    lake_root = new_scratch_folder(spark, "lake")
    trips = read_table(spark, data_dir, "trips")
    downloads = read_table(spark, data_dir, "downloads")
    return yearly_flow.run_year(
        trips, downloads, YEAR, lake_root, lake_root, *new_scratch_table(spark, "trips")
    ).panels


def verify_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use row hashes to verify that a year's processed zone and warehouse table match its raw zone."""
    lake_root, (table, path) = new_scratch_folder(spark, "lake"), new_scratch_table(
        spark, "trips"
    )
    landing.land_deliveries(
        read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS
    )
    processing.process_year(
        spark, YEAR, raw_root=lake_root, output_root=lake_root, max_files=None
    )
    warehouse.load_warehouse(spark, lake_root, table, path)
    return verification.verify_year(spark, YEAR, lake_root, lake_root, table)


def append_drifted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next year's deliveries to the trip table, handling schema drift."""
    table, path = new_scratch_table(spark, "trips")
    warehouse.create_trip_table(
        read_table(spark, data_dir, "trips"), table, str(YEAR), path
    )
    warehouse.append_deliveries(
        read_table(spark, data_dir, "later_trips"), table, str(YEAR + 1)
    )
    return warehouse.delivery_totals(spark.table(table))


def build_trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two years into a fact table with four dimensions and return totals per dimension member."""
    root = new_scratch_folder(spark, "star")
    zones = read_table(spark, data_dir, "zones")
    bases = read_table(spark, data_dir, "bases")
    for load_no, table in enumerate(("trips", "later_trips"), 1):
        star_schema.load_star(
            read_table(spark, data_dir, table), zones, bases, root, load_no
        )
    return star_schema.member_totals(spark, root)


def add_delivery_to_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load December's delivery into a dataset partitioned by pickup month, twice to exercise idempotency."""
    path = new_scratch_folder(spark, "by_pickup_month")
    december_file = monthly_file_name(YEAR, 12)
    trips = read_table(spark, data_dir, "trips")
    is_new = F.col("source_file") == december_file
    incremental.add_deliveries(trips.filter(~is_new), path)
    incremental.add_deliveries(trips.filter(is_new), path)
    incremental.add_deliveries(trips.filter(is_new), path)
    return incremental.partition_growth(spark, path, december_file)


def replace_resent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each republished month with its latest publication and return the year's monthly totals."""
    lake_root = new_scratch_folder(spark, "lake")
    processing.process_deliveries(
        read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS
    )
    republication.replace_resent_months(
        read_table(spark, data_dir, "resent_trips"), YEAR, lake_root
    )
    return republication.publication_totals(spark, lake_root)


def upsert_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert republished trips into the stored trip table and return the table."""
    path = new_scratch_folder(spark, "stored_trips")
    republication.init_trip_table(read_table(spark, data_dir, "trips"), path)
    republication.upsert_publications(read_table(spark, data_dir, "resent_trips"), path)
    return republication.read_stored_trips(spark, path)


def restate_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a snapshot of the market share report as of each republication."""
    trips = read_table(spark, data_dir, "trips")
    resent = read_table(spark, data_dir, "resent_trips")
    versions = restatement.market_share_versions(trips, resent, YEAR)
    return restatement.record_versions(
        versions, *new_scratch_table(spark, "market_share_history")
    )


def reconcile_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, removed and added rows for each republication."""
    trips = read_table(spark, data_dir, "trips")
    resent = read_table(spark, data_dir, "resent_trips")
    return reconciliation.reconcile_publications(
        trips, resent, new_scratch_folder(spark, "changes")
    )


def validate_and_quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept valid trips, quarantine invalid ones, and count trips by file and verdict."""
    root = new_scratch_folder(spark, "validation")
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return validation.validate_trips(
        trips, zones, join(root, "accepted"), join(root, "quarantine")
    )


def dedupe_across_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across deliveries and write each with the file it first appeared in."""
    return deduplication.write_distinct_trips(
        read_table(spark, data_dir, "trips"), new_scratch_folder(spark, "distinct")
    )


def number_trips_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all trips chronologically and export them in chunks of one million rows."""
    chunks = export.export_in_chunks(
        read_table(spark, data_dir, "trips"), new_scratch_folder(spark, "chunks")
    )
    return chunks.select("trip_no", "chunk_no", *export.TRIP_ORDER)


def convert_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV deliveries to typed Parquet and quarantine malformed lines."""
    root = new_scratch_folder(spark, "csv")
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return csv_deliveries.convert_csv(
        lines, join(root, "converted"), join(root, "quarantine")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV delivery's column types from all its values."""
    return csv_deliveries.infer_csv_types(read_table(spark, data_dir, "trip_csv_lines"))
