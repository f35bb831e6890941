"""Detect and reconcile schema drift between deliveries."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.text_values import parse_as
from ridemill.schema import TRIP_TYPES, quoted

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between the stored and incoming schemas; `retyped` holds (stored type, incoming type)."""

    added: dict[str, str]
    dropped: dict[str, str]
    retyped: dict[str, tuple[str, str]]

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def detect_schema_drift(stored_df: DataFrame, incoming_df: DataFrame) -> SchemaDrift:
    """Compare two schemas by column name, ignoring order and case."""
    old_types = _get_column_types(stored_df)
    new_types = _get_column_types(incoming_df)
    return SchemaDrift(
        added={
            name: dtype
            for name, dtype in incoming_df.dtypes
            if name.lower() not in old_types
        },
        dropped={
            name: dtype
            for name, dtype in stored_df.dtypes
            if name.lower() not in new_types
        },
        retyped={
            name: (dtype, new_types[name])
            for name, dtype in old_types.items()
            if new_types.get(name, dtype) != dtype
        },
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, skipping any that are absent or already have that type.

    Strings that cannot be parsed become null. A number that an integer column cannot represent
    exactly fails the job, since rounding it would silently change the data.
    """
    target_types = {name.lower(): dtype for name, dtype in types.items()}
    cast_exprs = {
        name: _cast_column(name, dtype, target_types[name.lower()])
        for name, dtype in df.dtypes
        if target_types.get(name.lower(), dtype) != dtype
    }
    return df.withColumns(cast_exprs) if cast_exprs else df


def union_with_schema_drift(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Numeric types are widened. A column that is a string in only some inputs is cast to its
    published type if it has one, and otherwise to string, which is lossless.
    """
    types_by_column = defaultdict(set)
    for df in dfs:
        for name, dtype in _get_column_types(df).items():
            types_by_column[name].add(dtype)
    mixed_string_cols = [
        name
        for name, dtypes in types_by_column.items()
        if "string" in dtypes and len(dtypes) > 1
    ]
    target_types = {name: TRIP_TYPES.get(name, "string") for name in mixed_string_cols}
    conformed_dfs = (cast_columns(df, target_types) for df in dfs)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        conformed_dfs,
    )


def _get_column_types(df: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in df.dtypes}


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    value = F.col(quoted(name))
    if source_type == "string":
        return parse_as(value, target_type)
    if target_type not in _INTEGER_TYPES:
        return value.cast(target_type)
    int_value = value.try_cast(target_type)
    is_safe_cast = value.isNull() | F.isnan(value) | (int_value == value)
    error_message = F.concat(
        F.lit(f"{name} is {target_type} and cannot hold "), value.cast("string")
    )
    return F.when(is_safe_cast, int_value).otherwise(F.raise_error(error_message))
