"""Identify a year's monthly deliveries by source file in a table loaded from many files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.months import validate_months, monthly_file_name
from ridemill.schema import to_sql_literals


def select_deliveries(
    df: DataFrame, year: int, months: Iterable[int] | None = None
) -> DataFrame:
    """Keep rows whose `source_file` exactly matches one of the year's monthly files, and add `month_no`.

    Other files, such as `.tmp` copies, are excluded. The filter is an IN list, so it can be pushed
    down and checked against Parquet row-group statistics.
    """
    file_names_sql = to_sql_literals(
        *(monthly_file_name(year, month_no) for month_no in validate_months(months))
    )
    month_no = F.expr(
        "try_cast(substring(source_file, -length('MM.parquet'), length('MM')) AS int)"
    )
    return df.filter(f"source_file IN ({file_names_sql or 'NULL'})").withColumn(
        "month_no", month_no
    )


def with_source_file(scan: DataFrame) -> DataFrame:
    """Populate `source_file` from the metadata of a direct file scan, as published files lack this column.

    Where it is absent or null, it is set to the file name with any publisher prefix before `tripdata_`
    removed. Part files in a directory named like a monthly file use the directory name.
    """
    delivery_name = F.regexp_extract(
        "_metadata.file_path", r"(tripdata_[^/]*[.]parquet[^/]*)(/part-[^/]*)?$", 1
    )
    file_name = F.coalesce(F.nullif(delivery_name, F.lit("")), "_metadata.file_name")
    if "source_file" in scan.columns:
        return scan.withColumn("source_file", F.coalesce("source_file", file_name))
    return scan.select(file_name.alias("source_file"), "*")
