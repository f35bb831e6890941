"""Named queries for the streaming jobs.

Each query streams a table's files, runs until all available data is processed, and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridemill.filesystem import join
from ridemill.schema import RESENT_SCHEMA
from ridemill.scratch import new_scratch_folder
from ridemill.sources.parquet import read_dataset
from ridemill.sources.tables import YEAR, table_path
from ridemill.streaming import dashboard, ingest, turnaround, zone_activity
from ridemill.streaming.runtime import read_file_stream


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, "trips"))


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    root = new_scratch_folder(spark, "stream")
    return join(root, "output"), join(root, "checkpoint")


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries as their files arrive and append them to the processed dataset exactly once."""
    path, checkpoint = _new_stream_paths(spark)
    cleaned_df = ingest.clean_trip_stream(_trips(spark, data_dir), YEAR)
    ingest.append_by_month(cleaned_df, path, checkpoint).awaitTermination()
    return read_dataset(spark, path, cleaned_df.schema)


def stream_late_trip_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route trips that arrive after their day has closed to a side output, and count both outputs."""
    path, checkpoint = _new_stream_paths(spark)
    ingest.route_late_trips(
        _trips(spark, data_dir), YEAR, path, checkpoint
    ).awaitTermination()
    return ingest.count_routed_trips(spark, path)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream, regardless of how late a duplicate arrives."""
    path, checkpoint = _new_stream_paths(spark)
    ingest.pass_new_trips(_trips(spark, data_dir), path, checkpoint).awaitTermination()
    return ingest.read_emitted_trips(spark, path)


def stream_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's monthly trip counts and market share per provider as trips arrive."""
    path, checkpoint = _new_stream_paths(spark)
    dashboard.keep_market_share(
        _trips(spark, data_dir), YEAR, path, checkpoint
    ).awaitTermination()
    return read_dataset(spark, path, dashboard.MARKET_SHARE_SCHEMA)


def stream_latest_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals for each file's latest publication as republished rows arrive out of order."""
    path, checkpoint = _new_stream_paths(spark)
    resent_df = read_file_stream(
        spark, table_path(data_dir, "resent_trips"), RESENT_SCHEMA
    )
    dashboard.keep_latest_publication(resent_df, path, checkpoint).awaitTermination()
    return read_dataset(spark, path, dashboard.PUBLICATION_SCHEMA)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and fares per zone in sliding one-hour windows."""
    path, checkpoint = _new_stream_paths(spark)
    zone_activity.keep_demand_windows(
        _trips(spark, data_dir), path, checkpoint
    ).awaitTermination()
    return read_dataset(spark, path, zone_activity.WINDOW_SCHEMA)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone to detect busy periods, such as a crowd leaving an event."""
    path, checkpoint = _new_stream_paths(spark)
    zone_activity.keep_pickup_slots(
        _trips(spark, data_dir), path, checkpoint
    ).awaitTermination()
    return zone_activity.read_busy_sessions(spark, path)


def stream_dropoff_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a drop-off is soon followed by a pickup for the same provider and zone."""
    path, checkpoint = _new_stream_paths(spark)
    turnaround.keep_turnarounds(
        _trips(spark, data_dir), path, checkpoint
    ).awaitTermination()
    return turnaround.read_turnarounds(spark, path)
