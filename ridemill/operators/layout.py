"""Helpers for repartitioning, limiting and replicating rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_SLICE = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for shuffles that must not be coalesced.

    Adaptive execution coalesces partitions by compressed size, and duplicate rows compress to almost nothing.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to `num_rows` rows, optionally sorting by `order_by` first for a repeatable result."""
    if order_by:
        df = df.orderBy(*(F.asc_nulls_last(name) for name in order_by))
    return df.limit(num_rows)


def rebalance(
    df: DataFrame, num_partitions: int, narrow_to: int | None = None
) -> DataFrame:
    """Repartition evenly into `num_partitions`, optionally coalescing to `narrow_to` to limit output files."""
    repartitioned_df = df.repartition(num_partitions)
    return (
        repartitioned_df if narrow_to is None else repartitioned_df.coalesce(narrow_to)
    )


def repartition_with_salt(
    df: DataFrame, group_id: Column, num_groups: int, num_files: int, salt: Column
) -> DataFrame:
    """Give each zero-based `group_id` its own `num_files` partitions, distributing its rows by `salt`."""
    if num_files < 1:
        raise ValueError(f"the number of files must be at least 1, got {num_files}")
    partition_id = (group_id * num_files + F.pmod(salt, F.lit(num_files))).cast("int")
    return (
        df.withColumn("_file_no", partition_id)
        .repartitionById(num_groups * num_files, "_file_no")
        .drop("_file_no")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Counts are split into chunks and repartitioned first, so a very large count is not exploded in one task.
    """
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(
            "_left",
            F.explode(F.sequence(count_col, F.lit(1), F.lit(-_COPIES_PER_SLICE))),
        )
        .repartition(get_shuffle_partitions(df))
        .withColumn(
            "_copy", F.expr(f"explode(sequence(1, least(_left, {_COPIES_PER_SLICE})))")
        )
        .drop(count_col, "_left", "_copy")
    )
