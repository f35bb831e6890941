"""Export trips in numbered chunks for tools limited to a million rows at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.numbering import number_rows
from ridemill.schema import LICENCE, ROUTE, TIMESTAMPS
from ridemill.sinks.datasets import write_new_dataset

CHUNK_ROWS = 1_000_000
TRIP_ORDER = (*TIMESTAMPS, *ROUTE, LICENCE, "source_file")


def export_in_chunks(
    trips: DataFrame, path: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Assign `trip_no` in chronological order, write the trips to a new dataset at `path`, and return it.

    The output is partitioned by `chunk_no`. Numbering is independent of input partitioning and order,
    except for rows that tie on the sort keys.
    """
    if chunk_rows < 1:
        raise ValueError(f"chunk_rows must be at least 1, got {chunk_rows}")
    numbered_df = number_rows(
        trips, [F.asc_nulls_last(name) for name in TRIP_ORDER], "trip_no"
    )
    chunked_df = numbered_df.withColumn(
        "chunk_no", F.expr(f"int((trip_no - 1) div {chunk_rows:d} + 1)")
    )
    return write_new_dataset(
        chunked_df.sortWithinPartitions("chunk_no", "trip_no"), path, ["chunk_no"]
    )
