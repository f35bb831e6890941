"""Pre-load validation: accept valid trips and quarantine invalid ones with a failure reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.filesystem import Location, join
from ridemill.functions.amounts import trips_counted
from ridemill.operators.shares import share_of_total
from ridemill.schema import MEASURES, ROUTE, TIMESTAMPS, quoted, require_columns
from ridemill.sinks.routed import write_by_routing_key
from ridemill.sources.parquet import read_dataset

OK = "ok"

# Failure conditions in order of precedence. Null and NaN measures are allowed because cleaning fills them.
_VALIDATION_RULES = {
    "missing_time": "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
    "time_order": "dropoff_datetime < pickup_datetime",
    "unknown_zone": "_listed_pulocationid IS NULL OR _listed_dolocationid IS NULL",
    "negative_measure": " OR ".join(f"{name} < 0" for name in MEASURES),
}


def add_verdict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first validation rule each trip fails, or `ok`."""
    require_columns(trips, ["source_file", *TIMESTAMPS, *ROUTE, *MEASURES], "trips")
    require_columns(zones, ["locationid"], "zones")
    joined = trips
    for column in ROUTE:
        joined = joined.join(
            zones.selectExpr(f"locationid AS {column}", f"true AS _listed_{column}"),
            column,
            "left",
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'"
        for rule, condition in _VALIDATION_RULES.items()
    )
    return joined.selectExpr(
        *map(quoted, trips.columns), f"CASE {when_clauses} ELSE '{OK}' END AS verdict"
    )


def validate_trips(
    trips: DataFrame, zones: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Split `trips` into new accepted and quarantine datasets in one pass, and count by file and verdict.

    Accepted rows are written unchanged. The quarantine dataset is partitioned by `verdict`.
    """
    spark = trips.sparkSession
    for path in (accepted_path, quarantine_path):
        Location(spark, path).require_unused()
    output_paths = {
        OK: accepted_path,
        **{
            rule: join(quarantine_path, f"verdict={rule}") for rule in _VALIDATION_RULES
        },
    }
    write_by_routing_key(add_verdict(trips, zones), "verdict", output_paths)

    accepted = read_dataset(spark, accepted_path, "source_file string").withColumn(
        "verdict", F.lit(OK)
    )
    quarantined = read_dataset(
        spark, quarantine_path, "source_file string, verdict string"
    )
    counts = (
        accepted.union(quarantined)
        .groupBy("source_file", "verdict")
        .agg(trips_counted())
    )
    return counts.withColumn("share", share_of_total("trips", "source_file"))
