"""Null-safe and as-of joins, which Spark does not offer as named join types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.times import HOUR, time_bucket, to_micros
from ridemill.schema import quoted
from ridemill.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
    *,
    block: int = HOUR,
    lane_rows: int = 1_000_000,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys, 0 to `tolerance` microseconds earlier.

    `right` must be unique on the keys and timestamp. Its columns are null where there is no match.

    To avoid a range join, both sides are unioned and partitioned by key and time block of `block`
    microseconds. A window over one summary row per block carries the latest earlier right row into each
    block, regardless of its age. A skewed block with more than `lane_rows` left rows, including
    duplicates, is salted, and its right rows are replicated to every salt value.
    """
    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    payload = F.struct(right_time, *value_cols).alias("_offer")
    lookup_df = right.dropna(subset=[*keys, right_time]).select(
        *keys, _time_block_id(right_time, block), payload
    )
    lookup_df = materialize(lookup_df)
    probe_df = left.select("*", _time_block_id(left_time, block))
    combined_df = lookup_df.unionByName(probe_df, allowMissingColumns=True)
    block_keys = [*keys, "_block"]
    right_ts = F.col("_offer")[right_time]
    is_left = F.isnull("_offer")

    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = materialize(
        combined_df.groupBy(*block_keys)
        .agg(
            F.max_by("_offer", right_ts).alias("_offer"),
            F.ceil(F.count_if(is_left) / lane_rows).alias("_lanes"),
        )
        .withColumn(
            "_offer", F.last("_offer", ignorenulls=True).over(prior_blocks_window)
        )
        .filter("_lanes > 0")
    )
    carryover_df = blocks_df.filter(~is_left).drop("_lanes")
    skewed_df = blocks_df.filter("_lanes > 1").drop("_offer")

    num_salts = F.coalesce("_lanes", F.lit(1))
    salts = F.when(is_left, F.array(F.pmod("_lot", num_salts))).otherwise(
        F.sequence(F.lit(0), num_salts - 1)
    )
    salted_probe_df = probe_df.withColumn(
        "_lot", F.xxhash64(F.spark_partition_id(), left_time)
    )
    events_df = lookup_df.unionByName(carryover_df).unionByName(
        salted_probe_df, allowMissingColumns=True
    )
    forward_fill_window = (
        Window.partitionBy(*block_keys, "_lane")
        .orderBy(F.coalesce(left_time, right_ts), is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.col(left_time) - F.col("_latest")[right_time] <= F.expr(
        f"INTERVAL {tolerance:d} MICROSECONDS"
    )
    return (
        join_null_safe(events_df, materialize(skewed_df), block_keys, "left")
        .withColumn("_lane", F.explode(salts))
        .withColumn(
            "_latest", F.last("_offer", ignorenulls=True).over(forward_fill_window)
        )
        .filter(is_left)
        .withColumn("_latest", F.when(within_tolerance, F.col("_latest")))
        .select(*map(quoted, left.columns), "_latest.*")
    )


def _time_block_id(time_col: str, block: int) -> Column:
    return time_bucket(to_micros(time_col), block).alias("_block")
