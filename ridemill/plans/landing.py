"""Land monthly deliveries in the raw zone, preserving their rows and types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.concurrency import run_concurrently
from ridemill.filesystem import Location, join
from ridemill.functions.months import MONTHS, validate_months, monthly_file_name
from ridemill.operators.deliveries import select_deliveries
from ridemill.sinks.routed import write_by_routing_key
from ridemill.sources.parquet import read_parquet
from ridemill.sources.raw_zone import handle_missing_months, raw_folder

_HTTP_OK = 200


def get_fetched_months(downloads: DataFrame, year: int) -> list[int]:
    """Return the months with at least one successful download in the download log."""
    fetched_df = select_deliveries(
        downloads.filter(F.col("http_status") == _HTTP_OK), year
    )
    return sorted(fetched_df.agg(F.collect_set("month_no")).first()[0])


def land_deliveries(
    trips: DataFrame, year: int, raw_root: str, months: Iterable[int] | None = None
) -> None:
    """Overwrite raw month folders with rows from `trips`, routed by `source_file`.

    By default, only months with rows are overwritten. If `months` is given, exactly those months are
    overwritten, and any without rows are cleared. The table is read once, without a shuffle.
    """
    folders = {
        monthly_file_name(year, month_no): join(raw_root, raw_folder(year, month_no))
        for month_no in validate_months(months)
    }
    write_by_routing_key(trips, "source_file", folders, only_filled=months is None)


def read_file_schemas(
    spark: SparkSession,
    year: int,
    delivery_root: str,
    months: Iterable[int],
    prefix: str = "",
) -> dict[int, StructType]:
    """Read each monthly file's schema, which is also the schema of its raw folder after landing."""
    paths = {
        month_no: join(delivery_root, prefix + monthly_file_name(year, month_no))
        for month_no in months
    }
    return dict(
        zip(
            paths,
            run_concurrently(
                spark, lambda path: read_parquet(spark, path).schema, paths.values()
            ),
        )
    )


def land_files(
    spark: SparkSession,
    year: int,
    delivery_root: str,
    raw_root: str,
    prefix: str = "",
    *,
    schemas: Mapping[int, StructType] | None = None,
) -> list[int]:
    """Land the `<prefix>tripdata_<year>-MM.parquet` files from `delivery_root` and return their months.

    Each file keeps its own schema. Missing files are skipped with a warning.
    Pass `schemas` from `read_file_schemas` to avoid reading them again.
    """
    paths = {
        month_no: join(delivery_root, prefix + monthly_file_name(year, month_no))
        for month_no in MONTHS
    }
    available_months = [
        month_no for month_no, path in paths.items() if Location(spark, path).exists()
    ]
    handle_missing_months(
        sorted(paths.keys() - available_months), delivery_root, skip_missing=True
    )

    def land_month(month_no: int) -> None:
        folder = join(raw_root, raw_folder(year, month_no))
        df = read_parquet(spark, paths[month_no], schema=(schemas or {}).get(month_no))
        df.write.mode("overwrite").parquet(folder)

    run_concurrently(spark, land_month, available_months)
    return available_months


def land_fetched(
    trips: DataFrame, downloads: DataFrame, year: int, raw_root: str
) -> list[int]:
    """Land successfully fetched deliveries, warn about missing ones, and return the landed months."""
    months = get_fetched_months(downloads, year)
    handle_missing_months(
        sorted(set(MONTHS) - set(months)), "the download log", skip_missing=True
    )
    land_deliveries(trips, year, raw_root, months)
    return months


def landing_report(
    spark: SparkSession, year: int, raw_root: str, landed_months: Iterable[int]
) -> DataFrame:
    """Return the source file, raw folder, landing status and row count for each month of the year."""
    landed_months = validate_months(landed_months)
    values_sql = ", ".join(
        f"({month_no}, '{monthly_file_name(year, month_no)}', '{raw_folder(year, month_no)}', {month_no in landed_months})"
        for month_no in MONTHS
    )
    calendar_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS months(month_no, source_file, raw_folder, landed)"
    )
    if not landed_months:
        return calendar_df.withColumn("rows_landed", F.lit(0).cast("bigint"))

    # No columns are read, so counts come from the Parquet footers and schemas may differ between months.
    raw_df = spark.read.schema("unread int").parquet(
        *(join(raw_root, raw_folder(year, m)) for m in landed_months)
    )
    row_counts_df = (
        raw_df.groupBy(F.col("_metadata.file_path").alias("file"))
        .count()
        .groupBy(
            F.regexp_extract("file", "([^/]+/raw/[^/]+)/[^/]+$", 1).alias("raw_folder")
        )
        .agg(F.sum("count").alias("rows_landed"))
    )
    return (
        calendar_df.join(row_counts_df, "raw_folder", "left")
        .select(*calendar_df.columns, "rows_landed")
        .fillna(0)
    )
