"""Service level reports: wait times, shared rides and wheelchair-accessible rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.times import SECOND, micros_between
from ridemill.operators.quantiles import exact_percentiles
from ridemill.operators.zones import UNKNOWN_BOROUGH, add_zone_columns

# Prefixes of the request and match flags; "wav" is a wheelchair-accessible vehicle.
RIDE_TYPES = ("shared", "wav")


def shared_and_accessible_rides(trips: DataFrame) -> DataFrame:
    """Count requests, fulfilled requests and unrequested matches per month, provider and ride type."""

    def build_counts_sql(ride_type: str) -> str:
        requested = f"{ride_type}_request_flag <=> 'Y'"
        matched = f"{ride_type}_match_flag <=> 'Y'"
        return f"""struct(count(1) AS trips,
                          count_if({requested}) AS requested,
                          count_if({requested} AND {matched}) AS fulfilled,
                          count_if(NOT {requested} AND {matched}) AS unrequested) AS {ride_type}"""

    group_keys = ["month_no", "service_name"]
    return (
        trips.groupBy(*group_keys)
        .agg(*(F.expr(build_counts_sql(ride_type)) for ride_type in RIDE_TYPES))
        .unpivot(group_keys, list(RIDE_TYPES), "ride_type", "tally")
        .selectExpr(
            *group_keys,
            "ride_type",
            "tally.*",
            "try_divide(tally.fulfilled, tally.requested) AS fulfilment_rate",
        )
    )


def wait_time_percentiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact percentiles of request-to-pickup seconds by provider, borough and wheelchair request."""
    wait_times = trips.filter("pickup_datetime >= request_datetime").withColumns(
        {
            "wait": micros_between("request_datetime", "pickup_datetime") / SECOND,
            "wav_requested": F.expr("wav_request_flag <=> 'Y'"),
        }
    )
    enriched = add_zone_columns(
        wait_times, zones, "pulocationid", borough="borough"
    ).fillna(UNKNOWN_BOROUGH, ["borough"])
    group_keys = ["service_name", "borough", "wav_requested"]
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    summary = exact_percentiles(
        enriched,
        group_keys,
        F.col("wait"),
        percentiles,
        sums={"prompt": F.expr("int(wait <= 600)")},
    )
    return summary.selectExpr(
        *group_keys,
        "row_count AS trips",
        *percentiles,
        "prompt / row_count AS within_10_minutes",
    )
