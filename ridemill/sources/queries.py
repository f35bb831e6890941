"""Named queries for the sources. Each reads the zone written by its upstream stage."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.functions.months import MONTHS
from ridemill.plans.landing import land_deliveries
from ridemill.plans.processing import process_deliveries
from ridemill.scratch import new_scratch_folder
from ridemill.sources.month_folders import read_month_folders
from ridemill.sources.parquet import read_parquet
from ridemill.sources.raw_zone import read_raw_months
from ridemill.sources.tables import YEAR, read_table, table_path


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips, inferring the schema from the files."""
    return read_parquet(spark, table_path(data_dir, "trips"))


def scan_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the year's raw zone into one DataFrame, tagging each trip with the month of its source folder."""
    lake_root = new_scratch_folder(spark, "lake")
    land_deliveries(read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS)
    return read_raw_months(spark, YEAR, lake_root)


def scan_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all processed month folders into one DataFrame."""
    lake_root = new_scratch_folder(spark, "lake")
    process_deliveries(read_table(spark, data_dir, "trips"), YEAR, lake_root, MONTHS)
    return read_month_folders(spark, lake_root)
