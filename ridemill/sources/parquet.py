"""Read Parquet files and datasets."""

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridemill.concurrency import run_concurrently
from ridemill.filesystem import Location, join
from ridemill.operators.deliveries import with_source_file
from ridemill.operators.drift import union_with_schema_drift
from ridemill.schema import quoted


def read_parquet(
    spark: SparkSession,
    *paths: str,
    nested: bool = False,
    schema: StructType | None = None
) -> DataFrame:
    """Read files, folders or globs into one DataFrame with schema merging enabled.

    `nested` enables recursive file lookup, which disables partition discovery.
    Pass a known `schema` to skip the Spark job that reads the Parquet footers.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.options(mergeSchema=True, recursiveFileLookup=nested).parquet(*paths)


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    transform_scan: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read multiple folders in a single scan, falling back to a union by name if their column types differ."""
    merged_df = _read_if_schemas_match(spark, folders)
    if merged_df is not None:
        return transform_scan(merged_df)
    return union_with_schema_drift(
        run_concurrently(
            spark, lambda folder: transform_scan(read_parquet(spark, folder)), folders
        )
    )


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly file, a folder of monthly files or a combined table, including each row's `source_file`."""
    merged_df = _read_if_schemas_match(spark, [path])
    if merged_df is not None:
        return with_source_file(merged_df)
    return read_folders(
        spark,
        [join(path, name) for name in Location(spark, path).data_entries()],
        with_source_file,
    )


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset with an explicit schema.

    Preserves the type and position of partition columns, and supports empty datasets.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


def _read_if_schemas_match(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame | None:
    try:
        return read_parquet(spark, *paths)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    return None
