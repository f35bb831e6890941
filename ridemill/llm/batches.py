"""Apply vectorized functions to a text column in size-limited Arrow batches to bound task memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridemill.llm import ragged
from ridemill.llm.frames import text_or_empty, with_fields

# Texts are never split across batches, so a text above this limit gets its own batch.
BATCH_BYTES = 2 << 20
# Just under two batches, so the row that takes Spark over this limit rarely ends up in a third batch.
TRANSFER_BYTES = 4_000_000
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
Task = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def add_text_columns(
    df: DataFrame, text_col: str, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each batch of texts. Nulls are treated as empty strings."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            for batch_slice in ragged.batch_slices(
                pc.binary_length(texts).to_numpy(), BATCH_BYTES
            ):
                yield _record_batch(
                    compute(texts[batch_slice]), arrow_schema
                ).to_struct_array()
        _release_freed_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return with_fields(
        df, F.arrow_udf(compute_batches, spark_schema)(text_or_empty(text_col))
    )


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply `task` to each partition's Arrow batches and return the resulting rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (_record_batch(columns, arrow_schema) for columns in task(batches))
        _release_freed_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame,
    task: Task,
    schema: str,
    text_cols: Sequence[str] = ("text",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run `map_batches` with batches limited by the byte size of `text_cols`. Null texts are treated as empty."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in text_cols)
            yield from (
                batch[batch_slice]
                for batch_slice in ragged.batch_slices(sizes, batch_bytes)
            )

    filled_df = df.withColumns({name: text_or_empty(name) for name in text_cols})
    return map_batches(filled_df, lambda batches: task(split_batches(batches)), schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to `TRANSFER_BYTES`, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several times that amount outside the JVM heap. The
    setting is read at execution time, so it must not be reset after the plan is built.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, TRANSFER_BYTES)


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so Arrow and glibc would otherwise retain peak allocations."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
