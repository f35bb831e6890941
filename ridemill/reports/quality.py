"""Audits of raw trips: what is missing, what cleaning will change, and what arrives late."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from ridemill.functions.amounts import trips_counted
from ridemill.functions.lookup import map_lookup
from ridemill.functions.providers import service_name, tidy_code
from ridemill.operators.shares import share_of_total
from ridemill.schema import FLAGS, LICENCE, MEASURES, quoted

# A profiled value travels in the one of these slots that holds it exactly; the others are null.
_SLOT_TYPES = {
    "whole": "bigint",
    "real": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}


def map_licence_codes(
    trips: DataFrame, dictionary: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Every licence code as delivered, with its trips and what `dictionary` calls its tidied form.

    This shows how much of `Others` is only an untidy spelling of a known provider. With `strict`, a
    null or unknown code fails the job and is named.
    """
    codes = trips.groupBy(LICENCE).agg(trips_counted())
    return codes.select(
        LICENCE,
        service_name().alias("service_name"),
        tidy_code(LICENCE).alias("tidy_code"),
        map_lookup(tidy_code(LICENCE), dictionary, strict).alias("mapped_name"),
        "trips",
        (F.col("trips") / trips.agg(trips_counted()).scalar()).alias("share"),
    )


def audit_null_fills(trips: DataFrame) -> DataFrame:
    """Per file and filled column: how many values cleaning replaces, and the mean before and after."""
    known = {name: f"nanvl(double({name}), NULL)" for name in MEASURES}
    tallies = [
        *(
            f"struct(count({value}) AS known, sum({value}) AS total) AS {name}"
            for name, value in known.items()
        ),
        *(
            f"struct(count({name}) AS known, double(NULL) AS total) AS {name}"
            for name in FLAGS
        ),
    ]
    return (
        trips.groupBy("source_file")
        .agg(trips_counted(), *map(F.expr, tallies))
        .unpivot(["source_file", "trips"], [*MEASURES, *FLAGS], "column_name", "tally")
        .withColumn("is_measure", F.col("column_name").isin(list(MEASURES)))
        .selectExpr(
            "source_file",
            "column_name",
            "trips",
            "trips - tally.known AS filled",
            "try_divide(tally.total, tally.known) AS mean_before",
            "if(is_measure, zeroifnull(tally.total) / trips, NULL) AS mean_after",
        )
    )


def delivery_vs_pickup_month(trips: DataFrame, year: int) -> DataFrame:
    """Each delivery's trips by how many calendar months after their pickup they came."""
    months_late = F.expr(
        f"({year:d} - year(pickup_datetime)) * 12 + month_no - month(pickup_datetime)"
    )
    counts = trips.groupBy("month_no", months_late.alias("months_late")).agg(
        trips_counted()
    )
    return counts.withColumn("share", share_of_total("trips", "month_no"))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Per column: null, NaN and blank values, the exact number of distinct ones, and their extremes.

    One scan counts each (column, value) pair, and all figures come from those counts. That is one
    narrow shuffle, where a `count(DISTINCT ...)` per column would shuffle rows as wide as the table.
    """
    cells = ", ".join(
        f"{index}, {_typed_slots_sql(column)}"
        for index, column in enumerate(rows.schema)
    )
    values = (
        rows.selectExpr(
            f"stack({len(rows.columns)}, {cells}) AS (column_no, {', '.join(_SLOT_TYPES)})"
        )
        .groupBy("column_no", *_SLOT_TYPES)
        .count()
        .selectExpr(
            "*",
            f"{' AND '.join(f'{slot} IS NULL' for slot in _SLOT_TYPES)} AS is_null",
            "coalesce(double(whole), nanvl(real, NULL)) AS number",
        )
    )
    counted = {
        "null_count": "is_null",
        "nan_count": "isnan(real)",
        "blank_count": "trim(text) = ''",
    }
    figures = values.groupBy("column_no").agg(
        *(
            F.expr(f"sum(count) FILTER (WHERE {condition}) AS {name}")
            for name, condition in counted.items()
        ),
        F.expr("count_if(NOT is_null AND NOT isnan(real)) AS distinct_values"),
        F.expr("min(number) AS min_number"),
        F.expr("max(number) AS max_number"),
        F.expr("max(length(text)) AS max_length"),
    )
    names = rows.sparkSession.tvf.posexplode(F.lit(rows.columns)).toDF(
        "column_no", "column_name"
    )
    is_text = F.col("column_name").isin(
        [c.name for c in rows.schema if isinstance(c.dataType, StringType)]
    )
    return (
        names.join(figures, "column_no", "left")
        .fillna(0, [*counted, "distinct_values"])
        .withColumn("max_length", F.when(is_text, F.col("max_length")))
        .drop("column_no")
    )


def _typed_slots_sql(column: StructField) -> str:
    kinds = {"whole": IntegralType, "real": NumericType, "moment": TimestampNTZType}
    own = next(
        (slot for slot, kind in kinds.items() if isinstance(column.dataType, kind)),
        "text",
    )
    return ", ".join(
        f"cast({quoted(column.name) if slot == own else 'NULL'} AS {kind})"
        for slot, kind in _SLOT_TYPES.items()
    )
