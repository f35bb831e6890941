"""Named queries for the sinks. Each writes the year's cleaned trips and reads the output back."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.functions.months import MONTHS
from ridemill.plans.processing import clean_deliveries
from ridemill.plans.warehouse import control_totals
from ridemill.scratch import new_scratch_folder, new_scratch_table
from ridemill.sinks import datasets, month_folders, warehouse
from ridemill.sources.month_folders import read_month_folders
from ridemill.sources.parquet import read_dataset
from ridemill.sources.tables import YEAR, read_table


def _read_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_deliveries(read_table(spark, data_dir, "trips"), YEAR).drop(
        "source_file"
    )


def write_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned trips to one folder per month, with at most ten files each, and return the control totals."""
    lake_root = new_scratch_folder(spark, "lake")
    month_folders.write_months(
        _read_cleaned_trips(spark, data_dir), YEAR, lake_root, MONTHS
    )
    return control_totals(read_month_folders(spark, lake_root))


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned trips as a dataset partitioned by delivery month and return its control totals."""
    path = new_scratch_folder(spark, "trips_table")
    cleaned_df = _read_cleaned_trips(spark, data_dir).drop("month_no")
    datasets.write_partitioned(cleaned_df, path, ["trip_month"])
    return control_totals(read_dataset(spark, path, cleaned_df.schema))


def write_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned trips to a new catalog table and return its control totals."""
    table, path = new_scratch_table(spark, "trips")
    warehouse.write_table(
        _read_cleaned_trips(spark, data_dir).drop("month_no"), table, path
    )
    return control_totals(spark.table(table))


def load_clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned trips to a table clustered by month and read all rows back."""
    table, path = new_scratch_table(spark, "trips")
    warehouse.write_clustered_table(
        _read_cleaned_trips(spark, data_dir).drop("month_no"), table, path
    )
    return spark.table(table)
