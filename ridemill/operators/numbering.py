"""Assign consecutive row numbers in a global order without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.layout import get_shuffle_partitions
from ridemill.schema import quoted
from ridemill.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Prepend `output_col`, a consecutive 1-based row number ordered by `order_by`.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding
    partitions. The input partition ID is the last range key, so heavily tied rows stay as distributed
    as they were on read. The sorted rows are materialized because Spark resamples range bounds on every run.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df), *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = (
        sorted_df.groupBy("_range")
        .agg(F.expr("count(1) AS _rows"), F.expr("min(_serial) AS _first"))
        .select(
            "_range",
            (
                F.sum("_rows").over(cumulative_window) - F.expr("_rows + _first - 1")
            ).alias("_offset"),
        )
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of data volume.
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        F.expr("_serial + _offset").alias(output_col), *map(quoted, df.columns)
    )
