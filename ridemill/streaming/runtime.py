"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridemill.filesystem import Location
from ridemill.operators.deliveries import with_source_file
from ridemill.schema import DELIVERED_SCHEMA

_STREAMING = "org.apache.spark.sql.execution.streaming"

# For state that grows with the number of trips: store it on executor disks and use changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MAX_BYTES_PER_BATCH = 256 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str = DELIVERED_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet directory or single file at `path` as a stream.

    Raw monthly files without a `source_file` column are supported. A backlog is processed in
    micro-batches of `files_per_batch` files, or 256 GiB by default.
    """
    location = Location(spark, path)
    if location.is_file():
        # Spark streams only from directories and globs, so use a glob that matches just this file.
        path = f"{location.parent_uri}/{{{location.uri.rpartition('/')[2]}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_BATCH}
    )
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest it has seen.
    return with_source_file(
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with an available-now trigger, or a processing-time trigger if `interval` is set.

    A new checkpoint requires an unused output `path`, as reprocessing would duplicate existing output.
    `settings` apply only to this query, and values already set on the session take precedence.
    """
    output = Location(spark, path)
    if not Location(spark, checkpoint).first_data_entry():
        output.require_unused()
    output.make_folder()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_conf_defaults(spark, settings or {}):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to unset keys. This suffices because a query copies the session config on start."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
