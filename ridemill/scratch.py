"""Working space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results go there, not into executor memory, so they outlive the loss of an executor.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ridemill.filesystem import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class TempFolder(Location):
    """A uniquely named temporary folder. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


_scratch_folders: list[TempFolder] = []
_scratch_tables: list[str] = []


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    local_folder = tempfile.mkdtemp(prefix="ridemill-")
    atexit.register(shutil.rmtree, local_folder, ignore_errors=True)
    sc.setCheckpointDir(f"file://{local_folder}")
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path for a single job run and register it for cleanup."""
    folder = TempFolder(spark, _get_scratch_root(spark), prefix)
    _scratch_folders.append(folder)
    return folder.uri


def new_scratch_table(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return a unique table name and a scratch folder path for its data files."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    _scratch_tables.append(name)
    return name, new_scratch_folder(spark, prefix)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` to scratch storage with the given Parquet `options` and read it back.

    This truncates the lineage and replaces Spark's size estimate with the actual size. A downstream
    join broadcasts the result if it is under `spark.sql.autoBroadcastJoinThreshold`; otherwise it
    shuffles both sides, and adaptive query execution splits skewed partitions.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "step")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables and folders. DataFrames that read from them become invalid."""
    while _scratch_tables:
        spark.sql(f"DROP TABLE IF EXISTS {_scratch_tables.pop()}")
    while _scratch_folders:
        _scratch_folders.pop().remove()
