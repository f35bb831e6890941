"""Test helpers for building synthetic trips and inspecting job output files."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ridemill.functions.months import monthly_file_name
from ridemill.schema import FLAGS, TRIP_TYPES

NOON = datetime(2022, 1, 10, 12)

_ARROW_TYPES = {
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
    "bigint": "int64",
    "double": "float64",
}
TRIP_SCHEMA = pa.schema(
    {"source_file": "string"}
    | {name: _ARROW_TYPES[dtype] for name, dtype in TRIP_TYPES.items()}
)
RESENT_SCHEMA = TRIP_SCHEMA.insert(1, pa.field("published_at", pa.timestamp("us")))


def at(seconds: float) -> datetime:
    """Return `NOON` offset by `seconds`."""
    return NOON + timedelta(seconds=seconds)


def make_trip(month: int = 1, **overrides) -> dict:
    """Build a default trip record in the source file for `month`, with `overrides` applied."""
    return {
        "source_file": monthly_file_name(2022, month),
        "hvfhs_license_num": "HV0003",
        "dispatching_base_num": "B1",
        "request_datetime": at(-240),
        "pickup_datetime": NOON,
        "dropoff_datetime": at(600),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 2.5,
        "trip_time": 600,
        "base_passenger_fare": 10.0,
        "driver_pay": 7.0,
        **dict.fromkeys(
            (
                "tolls",
                "bcf",
                "sales_tax",
                "congestion_surcharge",
                "airport_fee",
                "tips",
            ),
            0.0,
        ),
        **dict.fromkeys(FLAGS, "N"),
        **overrides,
    }


def write_source_file(path: Path, *trips: dict, **type_overrides: pa.DataType) -> None:
    """Write a raw monthly file without `source_file`, casting any columns listed in `type_overrides`."""
    table = pa.Table.from_pylist(list(trips), TRIP_SCHEMA).drop_columns("source_file")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.cast(
            pa.schema(
                {f.name: type_overrides.get(f.name, f.type) for f in table.schema}
            )
        ),
        path,
    )


def _arrow_to_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_trips_df(spark: SparkSession, *trips: dict) -> DataFrame:
    return _arrow_to_df(spark, pa.Table.from_pylist(list(trips), TRIP_SCHEMA))


def make_resent_trips_df(spark: SparkSession, *trips: dict) -> DataFrame:
    return _arrow_to_df(spark, pa.Table.from_pylist(list(trips), RESENT_SCHEMA))


def make_df(spark: SparkSession, columns: str, rows) -> DataFrame:
    """Build a DataFrame from tuples and space-separated column names, inferring the column types."""
    return _arrow_to_df(
        spark, pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Each write uses new file names, so equal sets mean no rewrite."""
    return {path for path in directory.rglob("part-*.parquet") if path.is_file()}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
