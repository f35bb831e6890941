"""Stratified random sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.joins import join_null_safe
from ridemill.operators.quantiles import find_bucket_for_rank
from ridemill.scratch import materialize

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, lot: Column
) -> DataFrame:
    """Sample exactly `ceil(stratum_rows / one_in)` rows per stratum and add the `stratum_rows` column.

    `lot` must be a deterministic, uniformly distributed 64-bit hash per row, such as `row_position_hash`.
    The rows with the lowest hashes are selected. A histogram of the hashes' leading bits locates each
    stratum's cutoff, so only the sampled rows and 1/4,096 of the rest are shuffled.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    bucketed_df = df.withColumn("_lot", lot).withColumn(
        "_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS)
    )
    histogram_df = (
        bucketed_df.groupBy(*strata, "_bucket")
        .agg(F.expr("count(1) AS _rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(Window.partitionBy(*strata)))
        .withColumn("_rank", F.expr(f"(stratum_rows + {one_in - 1:d}) div {one_in:d}"))
    )
    cutoffs_df = (
        find_bucket_for_rank(histogram_df, strata)
        .withColumnRenamed("_bucket", "_cut")
        .drop("_rows")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket", *strata).orderBy("_lot")
    )
    return (
        join_null_safe(bucketed_df, materialize(cutoffs_df), strata)
        .filter("_bucket <= _cut")
        .withColumn("_place", rank_in_bucket)
        .filter("_bucket < _cut OR _place <= _rank")
        .drop("_lot", "_bucket", "_cut", "_rank", "_place")
    )
