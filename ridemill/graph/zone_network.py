"""Analyses of the zone graph, in which nodes are zones and edges are the trips between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.graph.communities import find_communities
from ridemill.graph.pagerank import pagerank
from ridemill.graph.shortest_paths import shortest_paths
from ridemill.operators.quantiles import exact_percentiles
from ridemill.operators.zones import filter_airport_zones, filter_by_zones
from ridemill.scratch import materialize

_EDGE_KEYS = ["source", "target"]


def _inter_zone_trips(trips: DataFrame) -> DataFrame:
    return trips.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    ).filter("source != target")


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return directed edges between distinct zones in `zones`, with the trip count as `weight`."""
    counts = (
        _inter_zone_trips(trips).groupBy(*_EDGE_KEYS).agg(F.count("*").alias("weight"))
    )
    return materialize(filter_by_zones(counts, zones, *_EDGE_KEYS))


def zone_flow_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's departure count, arrival count and PageRank score."""
    flows = zone_flows(trips, zones)
    traffic = (
        flows.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return (
        pagerank(zones.selectExpr("locationid AS node"), flows)
        .join(traffic, "node", "left")
        .fillna(0, ["departures", "arrivals"])
        .selectExpr("node AS locationid", "departures", "arrivals", "score")
    )


def fastest_airport_connections(
    trips: DataFrame, zones: DataFrame, min_trips: int = 2
) -> DataFrame:
    """Find the fastest path from each airport to every reachable zone.

    A route is an edge if it has at least `min_trips` trips with a positive duration. Its cost is their median duration.
    """
    timed_trips = _inter_zone_trips(trips).filter("trip_time > 0")
    medians = exact_percentiles(
        timed_trips, _EDGE_KEYS, F.col("trip_time"), {"cost": 50}, min_rows=min_trips
    )
    edges = materialize(filter_by_zones(medians, zones, *_EDGE_KEYS))
    return (
        shortest_paths(
            filter_airport_zones(zones).selectExpr("locationid AS origin"), edges
        )
        .filter("origin != node")
        .join(edges, F.expr("origin = source AND node = target"), "left")
        .selectExpr(
            "origin AS airport_id",
            "node AS locationid",
            "total AS total_seconds",
            "legs",
            "cost AS direct_seconds",
        )
    )


def zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones that mostly exchange trips with each other, using boroughs as initial labels."""
    boroughs = zones.selectExpr("locationid AS node", "borough AS community")
    return find_communities(zone_flows(trips, zones), boroughs).toDF(
        "locationid", "trip_ends", "community"
    )
