"""Approximate metrics computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import is_positive, trips_counted
from ridemill.functions.providers import SERVICE_NAMES
from ridemill.functions.storage import row_hash
from ridemill.operators.shares import count_on_grid, share_of_total
from ridemill.schema import FARE, ROUTE, TRIP_KEY
from ridemill.sinks.datasets import write_partitioned
from ridemill.sources.parquet import read_dataset

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
_SUMMARY_SCHEMA = "month_no int, trips bigint, trip_sketch binary, route_sketch binary"

_Z_95 = 1.96


def store_month_summaries(trips: DataFrame, path: str) -> None:
    """Store each month's row count and HyperLogLog sketches of its distinct trips and routes.

    Only the months in `trips` are overwritten, so adding a delivery scans only that delivery.
    """
    route_hash = F.when(
        F.expr(" AND ".join(f"{column} IS NOT NULL" for column in ROUTE)),
        F.xxhash64(*ROUTE),
    )
    summaries = trips.groupBy("month_no").agg(
        trips_counted(),
        F.hll_sketch_agg(row_hash(TRIP_KEY), _SKETCH_BITS).alias("trip_sketch"),
        F.hll_sketch_agg(route_hash, _SKETCH_BITS).alias("route_sketch"),
    )
    write_partitioned(summaries, path, ["month_no"])


def distinct_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct trips and routes per month and for the year (month 0), using only stored summaries."""
    summaries = read_dataset(spark, path, _SUMMARY_SCHEMA)
    with_year_rows = summaries.withColumn(
        "month_no", F.expr("explode(array(month_no, 0))")
    )
    year_placeholder = spark.sql("SELECT 0 AS month_no, 0L AS trips")
    return (
        with_year_rows.unionByName(year_placeholder, allowMissingColumns=True)
        .groupBy("month_no")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("trip_sketch", True)).alias(
                "distinct_trips"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("route_sketch", True)).alias(
                "distinct_routes"
            ),
        )
    )


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate fare quantiles per month and provider. Each is an observed fare within 1/`accuracy` of the true rank."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return (
        trips.filter(is_positive(FARE))
        .groupBy("month_no", "service_name")
        .agg(
            trips_counted(),
            F.percentile_approx(FARE, list(quantiles.values()), accuracy).alias(
                "fares"
            ),
        )
        .selectExpr(
            "* EXCEPT (fares)",
            *(f"fares[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_routes(trips: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find routes that account for at least 1/`inverse_support` of all trips with a known route.

    Route cardinality within a city is low enough that a task's partial counts are no larger than a
    frequent-items sketch, and they merge in parallel. The returned counts are therefore exact.
    """
    route_counts = (
        trips.dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_trips"))
    )
    total = route_counts.agg(F.sum("estimated_trips")).scalar()
    return route_counts.withColumn("total_trips", total).filter(
        f"estimated_trips * {inverse_support:d} >= total_trips"
    )


def sampled_market_share(
    trips: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate market share from a Bernoulli sample, with the margin of error at 95% confidence."""
    counts = count_on_grid(
        trips.select("service_name").sample(fraction, seed), service_name=SERVICE_NAMES
    )
    share = F.col("estimated_share")
    margin_of_error = _Z_95 * F.sqrt(
        F.try_divide(share * (1 - share), F.sum("trips").over(Window.partitionBy()))
    )
    return (
        counts.withColumn("estimated_share", share_of_total("trips"))
        .withColumn("margin", margin_of_error)
        .withColumnRenamed("trips", "sample_trips")
    )
