"""Write a DataFrame to multiple arbitrarily named folders in a single pass."""

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.concurrency import run_concurrently
from ridemill.filesystem import Location, join
from ridemill.schema import to_sql_literals, quoted
from ridemill.sinks.staging import publish_staged, staging_folder

Key = TypeVar("Key", int, str)


def write_by_routing_key(
    df: DataFrame,
    routing_col: str,
    folders: Mapping[Key, str],
    *,
    only_filled: bool = False,
    even_files: bool = False,
) -> list[Key]:
    """Overwrite each folder with the rows whose `routing_col` matches its key, and return the keys written.

    The routing column is dropped, as are rows with unmatched keys. A folder with no matching rows gets
    one empty file that preserves the schema, or is left unchanged if `only_filled` is set.
    All folders must be on the same file system and must not be nested within each other.

    `partitionBy` only produces `column=value` folder names, and a filtered write per folder would rescan
    the input each time. Instead, this stages a single partitioned write and then publishes each partition.
    """
    if not folders:
        return []
    spark = df.sparkSession
    schema = df.drop(routing_col).schema
    key_literals = to_sql_literals(*map(str, folders))
    indexed_df = df.filter(
        f"string({quoted(routing_col)}) IN ({key_literals})"
    ).withColumn(
        routing_col,
        F.expr(f"array_position(array({key_literals}), string({quoted(routing_col)}))"),
    )
    with staging_folder(spark, next(iter(folders.values()))) as staging_path:
        indexed_df.write.partitionBy(routing_col).parquet(staging_path)
        partition_dirs = {
            key: f"{routing_col}={index}" for index, key in enumerate(folders, 1)
        }
        staged_dirs = set(Location(spark, staging_path).children())
        keys_to_publish = [
            key
            for key in folders
            if partition_dirs[key] in staged_dirs or not only_filled
        ]
        run_concurrently(
            spark,
            lambda key: publish_staged(
                spark,
                join(staging_path, partition_dirs[key]),
                folders[key],
                schema,
                even_files,
            ),
            keys_to_publish,
        )
    return keys_to_publish
