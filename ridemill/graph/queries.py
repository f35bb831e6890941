"""The graph analyses as named queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.graph import fleet, retries, zone_network
from ridemill.sources.tables import YEAR, read_table, read_trips


def merge_near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips that were resubmitted with slightly different timestamps, linking retries transitively."""
    return retries.near_duplicate_groups(read_table(spark, data_dir, "trips"))


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of vehicle runs needed to serve each provider's daily trips."""
    return fleet.minimum_fleet_size(read_trips(spark, data_dir), YEAR)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the observed trip flows."""
    return zone_network.zone_flow_rank(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )


def fastest_airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times from each airport to all zones using shortest paths over observed routes."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return zone_network.fastest_airport_connections(trips, zones)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones that mostly exchange trips with each other."""
    return zone_network.zone_communities(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )
