"""Warehouse loads for cleaned trips, and control totals for checking load completeness."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.amounts import trips_counted
from ridemill.operators.cleaning import add_service_name, fill_flags, fill_measures
from ridemill.operators.drift import SchemaDrift, cast_columns, detect_schema_drift
from ridemill.schema import MEASURES, quoted
from ridemill.sinks.warehouse import write_clustered_table, write_table
from ridemill.sources.month_folders import read_month_folders

log = logging.getLogger(__name__)


def load_warehouse(
    spark: SparkSession,
    output_root: str,
    table: str,
    path: str | None = None,
    months: Iterable[int] | None = None,
    *,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite `table` with the processed month folders, clustered by month, and return it.

    Loading with a different `table_format` or write `options` migrates the table. A failed load
    propagates its error and leaves the table unchanged.
    """
    write_clustered_table(
        read_month_folders(spark, output_root, months),
        table,
        path,
        table_format,
        options,
    )
    return spark.table(table)


def control_totals(cleaned_trips: DataFrame) -> DataFrame:
    """Return the row count, pickup date range and sum of each measure per `trip_month`."""
    return cleaned_trips.groupBy("trip_month").agg(
        trips_counted(),
        F.min("pickup_date").alias("first_pickup_date"),
        F.max("pickup_date").alias("last_pickup_date"),
        *(F.expr(f"sum({name}) AS {name}") for name in MEASURES),
    )


def create_trip_table(
    trips: DataFrame, table: str, load_name: str, path: str | None = None
) -> None:
    """Create a multi-year trip table, keeping `source_file`, adding the provider and filling nulls.

    The table is partitioned by load, which makes `append_deliveries` idempotent.
    """
    batch = _add_provider_and_fill_nulls(trips).withColumn(
        "load_name", F.lit(load_name)
    )
    write_table(
        batch, table, path, partition_by=["load_name"], partitionOverwriteMode="dynamic"
    )


def append_deliveries(incoming: DataFrame, table: str, load_name: str) -> SchemaDrift:
    """Append deliveries to a table created by `create_trip_table` and return the detected schema drift.

    Columns are matched by name. Columns whose type changed are cast to the table's type before nulls
    are filled, dropped columns are set to null, and new columns are added without rewriting existing
    files. Reusing a `load_name` overwrites that load.
    """
    spark = incoming.sparkSession
    stored = spark.table(table).drop("service_name", "load_name")
    drift = detect_schema_drift(stored, incoming)
    if drift:
        log.warning("schema of load %s differs from %s: %s", load_name, table, drift)
    if drift.added:
        columns_ddl = (
            incoming.selectExpr(*map(quoted, drift.added)).schema.toNullable().toDDL()
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({columns_ddl})",
            args={"table": table},
        )

    missing_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in drift.dropped.items()
    }
    conformed = cast_columns(incoming, dict(stored.dtypes)).withColumns(missing_columns)
    batch = _add_provider_and_fill_nulls(conformed).withColumn(
        "load_name", F.lit(load_name)
    )
    batch.selectExpr(*map(quoted, spark.table(table).columns)).write.insertInto(
        table, overwrite=True
    )
    return drift


def delivery_totals(table: DataFrame) -> DataFrame:
    """Return totals per file and provider for the columns that drifted between 2022 and 2023."""
    return table.groupBy("source_file", "service_name").agg(
        trips_counted(),
        *(F.sum(name).alias(name) for name in ("trip_time", "tips", "airport_fee")),
        F.count("on_scene_datetime").alias("on_scene_known"),
        F.sum(F.nanvl("zone_surcharge", F.lit(None))).alias("zone_surcharge"),
    )


def _add_provider_and_fill_nulls(trips: DataFrame) -> DataFrame:
    return fill_flags(fill_measures(add_service_name(trips)))
