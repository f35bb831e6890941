"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ridemill.definitions import with_shared_views

TABLES = (
    "trips",
    "resent_trips",
    "later_trips",
    "trip_csv_lines",
    "zones",
    "bases",
    "downloads",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")`. Unlike capturing stdout, this is thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB on the tables in `data_dir` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE TABLE {table} AS FROM read_parquet(?)", [str(file_pattern)]
            )
        result = conn.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query with the shared views available and return its rows."""
    return run_sql(data_dir, with_shared_views(query))[1]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance on doubles to allow for summation order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_rows_subset(
    subset: Iterable[Sequence], superset: Iterable[Sequence]
) -> None:
    """Assert that no row occurs more often in `subset` than in `superset`."""
    assert not Counter(map(repr, subset)) - Counter(map(repr, superset))


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[Sequence]:
    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_row_sort_key
    )


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return exact_values, [
        (index, math.isnan(value), 0 if math.isnan(value) else value)
        for index, value in doubles
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
