"""Aggregation helpers for shares of a total and zero-filled counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(value_col: str, *partition_cols: str) -> Column:
    """Divide `value_col` by its sum within `partition_cols`, returning null if the sum is 0.

    Uses a window function, so apply it only to small aggregated reports, never to trip-level data.
    """
    return F.try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*partition_cols))
    )


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of dates from `start_date` to `end_date`, inclusive."""
    return F.expr(
        f"sequence(DATE '{start_date.isoformat()}', DATE '{end_date.isoformat()}')"
    )


def count_on_grid(df: DataFrame, **dimensions: Column | Sequence) -> DataFrame:
    """Count rows as `trips` by the given dimensions, filling missing combinations with 0.

    Each dimension maps a column name to a fixed list of values, such as the days of a year or provider names.
    """
    grid_df = df.sparkSession.range(1, numPartitions=1).select(F.lit(0).alias("trips"))
    for name, values in dimensions.items():
        grid_df = grid_df.withColumn(
            name,
            F.explode(values if isinstance(values, Column) else F.lit(list(values))),
        )
    observed_df = df.select(*dimensions, F.lit(1).alias("trips"))
    return (
        observed_df.unionByName(grid_df)
        .groupBy(*dimensions)
        .agg(F.sum("trips").alias("trips"))
    )
