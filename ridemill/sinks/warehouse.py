"""Write tables to the session catalog."""

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridemill.filesystem import Location

_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


class TableExistsError(RuntimeError):
    """Raised when a write is rejected because the target table already exists."""


def write_table(
    rows: DataFrame,
    table: str,
    path: str | None = None,
    *,
    mode: str = "errorifexists",
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write `rows` as a table. By default, fail if the table exists and leave it unchanged.

    If `path` is omitted, the catalog manages the table location. `table_format` and `options` are passed
    through to Spark, so any warehouse connector on the classpath can be used.
    """
    writer = rows.write.format(table_format).mode(mode).options(**options)
    if path is not None:
        writer = writer.option("path", Location(rows.sparkSession, path).uri)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(table)
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise TableExistsError(
                f"table {table} exists and was left as it is"
            ) from error
        raise


def write_clustered_table(
    cleaned_df: DataFrame,
    table: str,
    path: str | None = None,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace `table` with cleaned trips clustered by `trip_month`, using the given format and write options.

    Partitioning by month enables partition pruning, and sorting each file by pickup date lets
    date-range queries skip most pages. Both rely on a sort within each task, so no shuffle
    is needed.

    Rows are written to a staging table that is renamed only once complete, so a failed load leaves the
    live table unchanged. Loads alternate between two folders under `path`; the standby folder retains
    the previous load until the next one overwrites it.

    File format writers validate options only when opening a file, by which point every task attempt has
    already read and sorted its rows. To fail fast, `options` are first validated with an empty write.
    """
    spark = cleaned_df.sparkSession
    table_names = {
        "live": table,
        "new": re.sub("(`?)$", rf"_{uuid.uuid4().hex}\1", table, count=1),
    }
    clustered_df = cleaned_df.sortWithinPartitions("trip_month", "pickup_date")
    write_staging_table = partial(
        write_table,
        table=table_names["new"],
        path=None if path is None else _get_standby_folder(spark, table, path),
        mode="overwrite",
        table_format=table_format,
        **{**(options or {}), "partitionOverwriteMode": "static"},
    )
    if options and table_format.lower() in _FILE_FORMATS:
        # Write unpartitioned, because an empty partitioned write never opens a file.
        write_staging_table(cleaned_df.drop("trip_month").limit(0))
    write_staging_table(clustered_df, partition_by=["trip_month"])
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:live)", args={"live": table})
    spark.sql(
        "ALTER TABLE IDENTIFIER(:new) RENAME TO IDENTIFIER(:live)", args=table_names
    )
    if path is None and table_format.lower() in _FILE_FORMATS:
        # Renaming a managed table moves its files, leaving stale partition metadata in Spark's built-in catalog.
        spark.sql(
            "REPAIR TABLE IDENTIFIER(:live) SYNC PARTITIONS", args={"live": table}
        )


def _get_standby_folder(spark: SparkSession, table: str, path: str) -> str:
    """Return the folder for the next load, excluding the live table's location and preferring an empty one."""
    Location(spark, path).require_only("load_", f"load of {table}")
    folders = [Location(spark, path, name) for name in ("load_a", "load_b")]
    if spark.catalog.tableExists(table):
        details = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:live)", args={"live": table}
        ).collect()
        live_folder_names = [
            row.data_type.rpartition("/")[2]
            for row in details
            if row.col_name == "Location"
        ]
        folders = [
            folder
            for folder in folders
            if folder.uri.rpartition("/")[2] not in live_folder_names
        ]
    return min(folders, key=lambda folder: folder.first_data_entry() is not None).uri
