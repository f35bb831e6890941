"""Path-safe partition values, and row hashes based on column values or file position."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.schema import quoted


def safe_partition_value(value: Column) -> Column:
    """Return `value` if it is safe in a partition directory name, or a hash of it otherwise.

    Empty, very long and non-ASCII values do not round-trip through paths on every file system.
    """
    is_safe = value.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,127}\z")
    return F.when(is_safe, value).otherwise(F.concat(F.lit("-"), F.sha2(value, 256)))


def row_hash(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit hash of `columns`. Spark's hash skips nulls, so (null, 7) and (7, null) collide."""
    return F.expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in map(quoted, columns))})"
    )


def row_position_hash(seed: int = 0) -> Column:
    """Return a pseudorandom 64-bit hash of each row's file position in a Parquet scan.

    Unlike a hash of the values, it distinguishes duplicate rows. Unlike `rand`, it is deterministic
    regardless of input splits and task retries.
    """
    return F.expr(
        f"xxhash64({seed:d}, _metadata.file_name, _metadata.file_size, _metadata.row_index)"
    )
