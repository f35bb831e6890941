"""Named queries that apply each cleaning step in isolation to show its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions import lookup
from ridemill.functions.months import MONTH_LABELS, MONTHS
from ridemill.functions.providers import PROVIDERS
from ridemill.operators import cleaning, layout
from ridemill.operators.deliveries import select_deliveries
from ridemill.schema import FLAGS, LICENCE, MEASURES, TIMESTAMPS
from ridemill.sources.tables import YEAR, read_table


def trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and drop-off timestamps with the dates derived from them."""
    with_dates_df = cleaning.add_trip_dates(read_table(spark, data_dir, "trips"))
    return with_dates_df.select(
        "source_file", *TIMESTAMPS, "pickup_date", "dropoff_date"
    )


def service_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's licence and provider name."""
    with_service_df = cleaning.add_service_name(read_table(spark, data_dir, "trips"))
    return with_service_df.select("source_file", LICENCE, "service_name")


def month_from_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each delivered trip with its delivery month."""
    deliveries_df = select_deliveries(read_table(spark, data_dir, "trips"), YEAR)
    with_month_df = cleaning.add_delivery_month(deliveries_df, F.col("month_no"))
    return with_month_df.select("source_file", "pickup_datetime", "trip_month")


def month_from_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip with its pickup month."""
    with_month_df = cleaning.add_pickup_month(read_table(spark, data_dir, "trips"))
    return with_month_df.select("source_file", "pickup_datetime", "trip_month")


def unique_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique ID to every trip, including duplicates."""
    return cleaning.add_unique_id(read_table(spark, data_dir, "trips"))


def drop_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the pickup and drop-off timestamps and keep all other columns."""
    return cleaning.drop_timestamps(read_table(spark, data_dir, "trips"))


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight measure columns with null and NaN replaced by 0."""
    return cleaning.fill_measures(read_table(spark, data_dir, "trips")).select(
        "source_file", *MEASURES
    )


def fill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five flag columns with null replaced by N."""
    return cleaning.fill_flags(read_table(spark, data_dir, "trips")).select(
        "source_file", *FLAGS
    )


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's provider and pickup month label in dictionaries; unknown keys map to null."""
    return read_table(spark, data_dir, "trips").select(
        LICENCE,
        "pickup_datetime",
        lookup.map_lookup(F.col(LICENCE), PROVIDERS).alias("provider"),
        lookup.map_lookup(
            F.month("pickup_datetime"), dict(zip(MONTHS, MONTH_LABELS))
        ).alias("trip_month"),
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps and label trips by pickup month, without writing the result."""
    return cleaning.clean_trips(read_table(spark, data_dir, "trips"))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary delivered trips after cleaning, scanning only as much data as needed."""
    deliveries_df = select_deliveries(read_table(spark, data_dir, "trips"), YEAR)
    return layout.preview(
        cleaning.clean_trips(deliveries_df.drop("source_file", "month_no"))
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest raw trips, breaking ties deterministically."""
    trips = read_table(spark, data_dir, "trips")
    return layout.preview(
        trips, order_by=[*TIMESTAMPS, *trips.drop(*TIMESTAMPS).columns]
    )


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the trips into 18 evenly sized partitions without changing any rows."""
    return layout.rebalance(read_table(spark, data_dir, "trips"), 18)
