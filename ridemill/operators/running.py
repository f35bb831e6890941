"""Maximum and minimum of a running total, computed without forcing each group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_extremes(
    deltas_df: DataFrame, keys: Sequence[str], order_col: str, block: Column
) -> DataFrame:
    """Compute the extremes of the running total of `rise - fall`, grouped by `keys` and ordered by `order_col`.

    Deltas with the same `order_col` value are applied together. Returns one row per group with the sums
    of `rise` and `fall`, the maximum running total (`peak`), the first `order_col` value that reaches it
    (`peak_at`), and the minimum (`trough`). The initial total of 0 before the first delta is excluded.

    `block` must be a non-decreasing function of `order_col`, such as the hour of a time of day. Each block
    is accumulated independently from 0 and aggregated to one row, then offset by the net change of the
    preceding blocks. This distributes a large group across as many tasks as it has blocks.
    """
    sum_exprs = [F.sum("rise").alias("rise"), F.sum("fall").alias("fall")]
    net_change = F.expr("rise - fall")
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_stats_df = (
        deltas_df.groupBy(*keys, order_col)
        .agg(*sum_exprs)
        .withColumn("_block", block)
        .withColumn("_level", F.sum(net_change).over(block_window))
        .groupBy(*keys, "_block")
        .agg(
            *sum_exprs,
            *_extremes_agg_exprs(F.col("_level"), F.col("_level"), order_col)
        )
    )
    return (
        block_stats_df.withColumn(
            "_opening",
            F.coalesce(F.sum(net_change).over(prior_blocks_window), F.lit(0)),
        )
        .groupBy(*keys)
        .agg(
            *sum_exprs,
            *_extremes_agg_exprs(
                F.expr("_opening + peak"), F.expr("_opening + trough"), "peak_at"
            )
        )
    )


def _extremes_agg_exprs(high: Column, low: Column, order_col: str) -> list[Column]:
    return [
        F.max(high).alias("peak"),
        F.min_by(order_col, F.struct(-high, order_col)).alias("peak_at"),
        F.min(low).alias("trough"),
    ]
