"""Ingestion of republished monthly files.

Rows with the same `source_file` and `published_at` form one publication: a full snapshot of the file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.amounts import total_fares, trips_counted
from ridemill.functions.lookup import map_lookup
from ridemill.functions.months import month_number
from ridemill.functions.storage import safe_partition_value
from ridemill.operators.cleaning import DEFAULT_RULES, CleaningRules
from ridemill.operators.deliveries import select_deliveries
from ridemill.operators.joins import join_null_safe
from ridemill.plans.processing import clean_deliveries
from ridemill.schema import RESENT_SCHEMA, ROUTE, TRIP_COLUMNS
from ridemill.sinks.datasets import merge_partitions, write_partitioned
from ridemill.sinks.month_folders import write_months
from ridemill.sources.month_folders import get_committed_months, read_month_folders
from ridemill.sources.parquet import read_dataset

# Columns that match a republished row to a stored trip. The key is not necessarily unique.
MERGE_KEYS = ("pickup_datetime", "dispatching_base_num", *ROUTE, "source_file")


def replace_resent_months(
    resent: DataFrame, year: int, output_root: str, rules: CleaningRules = DEFAULT_RULES
) -> list[int]:
    """Overwrite each resent month's folder with its latest publication and return the replaced months.

    Folders that already contain that publication or a newer one are skipped.
    """
    receipts = get_committed_months(resent.sparkSession, output_root)
    stored_versions = {
        month_no: receipt.published_at or "" for month_no, receipt in receipts.items()
    }
    # At most twelve timestamps are collected. ISO strings match the receipt format and sort chronologically.
    latest = (
        select_deliveries(resent, year)
        .groupBy("month_no")
        .agg(F.max("published_at").cast("string"))
    )
    updates = {
        month_no: ts
        for month_no, ts in latest.collect()
        if ts > stored_versions.get(month_no, "")
    }

    cleaned = clean_deliveries(resent, year, updates, rules)
    latest_trips = cleaned.filter(
        F.col("published_at")
        == map_lookup(F.col("month_no"), updates).cast("timestamp_ntz")
    )
    write_months(
        latest_trips.drop("source_file", "published_at"),
        year,
        output_root,
        updates,
        published_at=updates,
    )
    return sorted(updates)


def publication_totals(
    spark: SparkSession, output_root: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return trip and fare totals per month folder and provider, with the folder's publication timestamp."""
    receipts = get_committed_months(spark, output_root)
    stored_versions = {
        month_no: receipt.published_at
        for month_no, receipt in receipts.items()
        if receipt.published_at
    }
    return (
        read_month_folders(spark, output_root)
        .groupBy("trip_month", "service_name")
        .agg(trips_counted(), total_fares())
        .withColumn("month_no", month_number("trip_month", rules.month_labels))
        .withColumn(
            "published_at",
            map_lookup(F.col("month_no"), stored_versions).cast("timestamp_ntz"),
        )
        .select("month_no", "service_name", "published_at", "trips", "fares")
    )


def as_first_publication(trips: DataFrame) -> DataFrame:
    """Add a null `published_at` so that original trips match the schema of resent trips."""
    return trips.withColumn("published_at", F.lit(None).cast("timestamp_ntz"))


def init_trip_table(trips: DataFrame, path: str) -> None:
    """Initialize the target table for `upsert_publications`, partitioned by source file."""
    write_partitioned(
        _to_storage_schema(as_first_publication(trips)),
        path,
        ["delivery"],
        replace_all=True,
    )


def read_stored_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_dataset(spark, path, RESENT_SCHEMA)


def upsert_publications(resent: DataFrame, path: str) -> None:
    """Upsert publications into the stored table: update matched trips, insert new ones, and never delete.

    Each trip is taken from the latest publication that contains it, so the merge is idempotent and
    order-independent. Only the partitions of resent files are read and rewritten.
    """
    merge_partitions(_to_storage_schema(resent), path, "delivery", _get_latest_records)


def _to_storage_schema(trips: DataFrame) -> DataFrame:
    projected = trips.selectExpr("source_file", "published_at", *TRIP_COLUMNS)
    return projected.withColumn("delivery", safe_partition_value(F.col("source_file")))


def _get_latest_records(stored: DataFrame, resent: DataFrame) -> DataFrame:
    """Return the rows from the latest publication of each merge key, preferring `resent` on ties.

    Uses an aggregation and a join rather than a window to handle skew. A window would send every row
    of a hot key to one task, whereas Spark can split a skewed join.
    """
    combined = stored.withColumn("_resent", F.lit(False)).unionByName(
        resent.withColumn("_resent", F.lit(True))
    )
    latest_versions = (
        combined.filter("published_at IS NOT NULL")
        .groupBy(*MERGE_KEYS)
        .agg(
            F.expr("max(published_at) AS _newest"),
            F.expr(
                "max(published_at) <=> max(published_at) FILTER (WHERE _resent) AS _take_resent"
            ),
        )
    )
    return (
        join_null_safe(combined, latest_versions, MERGE_KEYS, "left")
        .filter(
            "_newest IS NULL OR (published_at = _newest AND _resent = _take_resent)"
        )
        .drop("_resent", "_newest", "_take_resent")
    )
