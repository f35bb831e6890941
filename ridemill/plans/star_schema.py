"""Warehouse star schema: `fact_trips` and the dimensions `dim_date`, `dim_zone`, `dim_base` and `dim_licence`.

Each dimension member's surrogate key is a 64-bit hash of its value, so keys are stable across loads and
facts get their foreign keys without a join or shuffle. A key collision fails the load before any facts
are written.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.concurrency import run_concurrently
from ridemill.filesystem import Location, join
from ridemill.functions.amounts import total_fares, trips_counted
from ridemill.functions.providers import PROVIDERS, service_name
from ridemill.operators.cleaning import add_trip_dates, fill_flags, fill_measures
from ridemill.operators.drift import cast_columns
from ridemill.operators.joins import join_null_safe
from ridemill.schema import EXTRA_CHARGES, FARE, FLAGS, LICENCE, MEASURES, TRIP_TYPES
from ridemill.scratch import materialize
from ridemill.sources.parquet import read_dataset

# Per dimension, maps the fact table's foreign keys to their source columns. Totals use the first key.
_DIMENSION_ROLES = {
    "date": {"pickup_date_key": "pickup_date", "dropoff_date_key": "dropoff_date"},
    "zone": {"pickup_zone_key": "pulocationid", "dropoff_zone_key": "dolocationid"},
    "base": {"base_key": "dispatching_base_num"},
    "licence": {"licence_key": LICENCE},
}
_FACT_TABLE = "fact_trips"
_MEMBER_SCHEMA = "member string, member_key bigint, first_load int"


class KeyCollisionError(RuntimeError):
    """Raised when two members of a dimension hash to the same surrogate key."""


def load_star(
    trips: DataFrame, zones: DataFrame, bases: DataFrame, root: str, load_no: int
) -> None:
    """Write `trips` to fact partition `load_no` and add new dimension members from the trips and lookup tables.

    Missing values reference each dimension's null member. Existing members and facts from other loads
    are never rewritten, and rerunning a load is idempotent. Dimensions are written before facts to
    preserve referential integrity.
    """
    spark = trips.sparkSession
    cleaned = fill_flags(fill_measures(add_trip_dates(cast_columns(trips, TRIP_TYPES))))
    sources = [
        (dimension, source)
        for dimension, roles in _DIMENSION_ROLES.items()
        for source in roles.values()
    ]
    candidate_members = [
        _unpivot_members(cleaned, sources),
        _unpivot_members(zones, [("zone", "locationid")]),
        _unpivot_members(bases, [("base", "base_num")]),
        _unpivot_members(
            spark.range(1), [(dimension, "NULL") for dimension in _DIMENSION_ROLES]
        ),
    ]
    members = materialize(reduce(DataFrame.union, candidate_members).distinct())

    def append_new_members(dimension: str) -> None:
        path = join(root, f"dim_{dimension}")
        Location(spark, path).make_folder()
        stored = read_dataset(spark, path, _MEMBER_SCHEMA)
        incoming = members.filter(F.col("dimension") == dimension)
        new_members = join_null_safe(
            incoming, stored.select("member"), ["member"], "left_anti"
        ).select(
            "member",
            _key("member").alias("member_key"),
            F.lit(load_no).alias("first_load"),
        )
        if (
            collision := stored.union(new_members)
            .groupBy("member_key")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise KeyCollisionError(
                f"two members of {dimension} have the key {collision.member_key}"
            )
        _add_dimension_attributes(dimension, new_members, zones).write.mode(
            "append"
        ).parquet(path)

    run_concurrently(spark, append_new_members, _DIMENSION_ROLES)
    keys = [
        _key(source).alias(key)
        for roles in _DIMENSION_ROLES.values()
        for key, source in roles.items()
    ]
    measures = [
        name
        for name in dict.fromkeys((*MEASURES, *EXTRA_CHARGES))
        if name in map(str.lower, cleaned.columns)
    ]
    cleaned.select(*keys, *measures, *FLAGS).write.mode("overwrite").parquet(
        join(root, _FACT_TABLE, f"load_no={load_no:d}")
    )


def member_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return trip and fare totals for every dimension member, by pickup date, pickup zone, base or licence."""
    foreign_keys = {
        dimension: next(iter(roles)) for dimension, roles in _DIMENSION_ROLES.items()
    }
    stack_args = ", ".join(
        f"'{dimension}', {key}" for dimension, key in foreign_keys.items()
    )
    totals = (
        spark.read.parquet(join(root, _FACT_TABLE))
        .selectExpr(
            FARE, f"stack({len(foreign_keys)}, {stack_args}) AS (dimension, member_key)"
        )
        .groupBy("dimension", "member_key")
        .agg(trips_counted(), total_fares())
    )
    dimensions = [
        read_dataset(spark, join(root, f"dim_{name}"), _MEMBER_SCHEMA).withColumn(
            "dimension", F.lit(name)
        )
        for name in _DIMENSION_ROLES
    ]
    return (
        reduce(DataFrame.union, dimensions)
        .join(totals, ["dimension", "member_key"], "left")
        .fillna(0, ["trips", "fares"])
        .select("dimension", "member", "member_key", "first_load", "trips", "fares")
    )


def _key(name: str) -> Column:
    return F.xxhash64(F.col(name).cast("string"))


def _unpivot_members(rows: DataFrame, sources: list[tuple[str, str]]) -> DataFrame:
    stack_args = ", ".join(
        f"'{dimension}', string({source})" for dimension, source in sources
    )
    return rows.selectExpr(
        f"stack({len(sources)}, {stack_args}) AS (dimension, member)"
    )


def _add_dimension_attributes(
    dimension: str, members: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the dimension attributes that reports filter and group by."""
    if dimension == "zone":
        return members.join(
            zones.withColumn("member", F.col("locationid").cast("string")),
            "member",
            "left",
        )
    if dimension == "licence":
        return members.withColumn("service_name", service_name("member", PROVIDERS))
    if dimension == "date":
        day = F.to_date("member")
        return members.withColumns(
            {
                "day": day,
                "year": F.year(day),
                "month_no": F.month(day),
                "weekday": F.dayname(day),
            }
        )
    return members
