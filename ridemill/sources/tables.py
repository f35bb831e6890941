"""Read the input tables for the named queries from `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.filesystem import join
from ridemill.operators.cleaning import add_service_name
from ridemill.operators.deliveries import select_deliveries

# The year covered by the `trips` table and the named queries.
YEAR = 2022


def table_path(data_dir: str, table: str) -> str:
    return join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of `trips`, regardless of source file, and add `service_name`."""
    return add_service_name(read_table(spark, data_dir, "trips"))


def read_deliveries(
    spark: SparkSession, data_dir: str, table: str = "trips", year: int = YEAR
) -> DataFrame:
    """Read the rows from a year's twelve monthly files and add `month_no` and `service_name`."""
    return add_service_name(select_deliveries(read_table(spark, data_dir, table), year))
