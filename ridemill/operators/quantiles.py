"""Compute exact percentiles for groups of any size.

Spark's `percentile` holds all values of a group in one task's memory. This module uses a histogram to
locate the value range containing the target rank, refines that range until it is small, and sorts only
the values inside it. Every pass aggregates before it shuffles.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import magnitude_bucket
from ridemill.operators.joins import join_null_safe
from ridemill.scratch import materialize

_INITIAL_RESOLUTION = 32
_REFINEMENT_BUCKETS = 4096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percents: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
    min_rows: int = 1,
    sort_limit: int = 5_000_000,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value` for each group.

    The result has the keys, `row_count`, a column for each of `percents`, and one for each of
    `sums`, which are aggregated in the same scan. Rows with a null or NaN value are excluded, as are
    groups with fewer than `min_rows` remaining rows. No range of more than `sort_limit` rows is sorted.
    """
    sums = sums or {}
    values_df = df.withColumn("_value", value).filter(
        "_value IS NOT NULL AND NOT isnan(_value)"
    )
    ranges_df = materialize(
        _compute_initial_ranges(values_df, keys, percents, sums, min_rows)
    )
    values_df = values_df.select(*keys, "_value")
    passthrough_cols = [*keys, "row_count", *sums]

    needs_refinement = F.expr(
        f"_rows > {sort_limit:d} AND double(_low) < double(_high)"
    )
    while not ranges_df.filter(needs_refinement).isEmpty():
        bucket = F.expr(
            f"floor(try_divide(_value - _low, _high - _low) * {_REFINEMENT_BUCKETS})"
        )
        refined_df = _refine_ranges(
            values_df,
            ranges_df.filter(needs_refinement),
            keys,
            passthrough_cols,
            bucket,
        )
        ranges_df = materialize(
            ranges_df.filter(~needs_refinement).unionByName(refined_df)
        )

    percentiles_df = _refine_ranges(
        values_df, ranges_df, keys, passthrough_cols, F.col("_value")
    )
    return percentiles_df.groupBy(*passthrough_cols).agg(
        *(
            F.max(F.when(F.col("_name") == name, F.col("_low"))).alias(name)
            for name in percents
        )
    )


def find_bucket_for_rank(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the histogram bucket (`_bucket`, `_rows`) that contains each group's 1-based `_rank`.

    In the result, `_rank` is relative to that bucket.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_in_bucket = F.expr("_rank + _rows") - F.sum("_rows").over(cumulative_window)
    return histogram_df.withColumn("_rank", rank_in_bucket).filter(
        "_rank BETWEEN 1 AND _rows"
    )


def _bucket_stats_exprs() -> list[Column]:
    return [
        F.expr("count(1) AS _rows"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    ]


def _compute_initial_ranges(
    values_df: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    sums: Mapping[str, Column],
    min_rows: int,
) -> DataFrame:
    """Return the range `_low` to `_high` and the target `_rank` within it for each group and percentile."""
    group_window = Window.partitionBy(*keys)
    percentile_map = F.map_from_arrays(
        F.lit(list(percents)), F.lit(list(percents.values()))
    )
    histogram_df = (
        values_df.groupBy(
            *keys,
            magnitude_bucket(F.col("_value"), _INITIAL_RESOLUTION).alias("_bucket"),
        )
        .agg(
            *_bucket_stats_exprs(),
            *(F.sum(column).alias(name) for name, column in sums.items()),
        )
        .withColumns(
            {
                "row_count": F.sum("_rows").over(group_window),
                **{n: F.sum(n).over(group_window) for n in sums},
            }
        )
        .filter(F.col("row_count") >= min_rows)
        .select("*", F.explode(percentile_map).alias("_name", "_percent"))
        .withColumn("_rank", F.expr("greatest((row_count * _percent + 99) div 100, 1)"))
    )
    return find_bucket_for_rank(histogram_df, [*keys, "_name"]).drop(
        "_bucket", "_percent"
    )


def _refine_ranges(
    values_df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    passthrough_cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Split each range into buckets and keep the one containing the target rank."""
    histogram_df = (
        join_null_safe(values_df, ranges_df, keys)
        .filter("_value BETWEEN _low AND _high")
        .groupBy(*passthrough_cols, "_name", "_rank", bucket.alias("_bucket"))
        .agg(*_bucket_stats_exprs())
        .repartition(*keys)
    )
    return find_bucket_for_rank(histogram_df, [*keys, "_name"]).drop("_bucket")
