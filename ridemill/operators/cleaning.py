"""Cleaning steps for raw trips, and the pipeline that combines them.

Every step is a projection: no row is dropped, nothing is shuffled, unknown columns pass through,
and the same code works for batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ridemill.functions.lookup import map_lookup
from ridemill.functions.months import MONTH_LABELS, MONTHS, month_label
from ridemill.functions.providers import PROVIDERS, service_name
from ridemill.operators.drift import cast_columns
from ridemill.schema import (
    FLAGS,
    LICENCE,
    MEASURES,
    TIMESTAMPS,
    TRIP_TYPES,
    require_columns,
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration: provider names, month labels and the columns whose nulls are filled."""

    providers: Mapping[str, str] = field(default_factory=PROVIDERS.copy)
    month_labels: Sequence[str] = MONTH_LABELS
    measures: Sequence[str] = MEASURES
    flags: Sequence[str] = FLAGS

    def __post_init__(self) -> None:
        if len(self.month_labels) != len(MONTHS) or len(set(self.month_labels)) != len(
            MONTHS
        ):
            raise ValueError("month_labels must be twelve different labels")

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (LICENCE, *TIMESTAMPS, *self.measures, *self.flags)


DEFAULT_RULES = CleaningRules()


def add_trip_dates(trips: DataFrame) -> DataFrame:
    """Add `pickup_date` and `dropoff_date`, null where the timestamp is null or cannot be parsed."""
    return trips.withColumns(
        {
            "pickup_date": F.expr("try_cast(pickup_datetime AS date)"),
            "dropoff_date": F.expr("try_cast(dropoff_datetime AS date)"),
        }
    )


def add_service_name(
    trips: DataFrame, providers: Mapping[str, str] = PROVIDERS
) -> DataFrame:
    """Add a non-null `service_name` by mapping the licence number to its provider."""
    return trips.withColumn("service_name", service_name(LICENCE, providers))


def add_delivery_month(
    trips: DataFrame, month_no: int | Column, labels: Sequence[str] = MONTH_LABELS
) -> DataFrame:
    """Add `trip_month` from the delivery month, regardless of the trip timestamps."""
    if isinstance(month_no, int):
        return trips.withColumn("trip_month", F.lit(labels[MONTHS.index(month_no)]))
    return trips.withColumn("trip_month", month_label(month_no, labels))


def add_pickup_month(
    trips: DataFrame, labels: Sequence[str] = MONTH_LABELS, strict: bool = False
) -> DataFrame:
    """Add `trip_month` from the pickup month. A null pickup yields null, or raises an error if `strict`."""
    month_no = F.expr("month(try_cast(pickup_datetime AS date))")
    return trips.withColumn(
        "trip_month", map_lookup(month_no, dict(zip(MONTHS, labels)), strict)
    )


def add_unique_id(trips: DataFrame) -> DataFrame:
    """Add `unique_id`, which is unique within a run and needs no shuffle.

    The values depend on the partitioning. For deterministic IDs, see `number_rows`.
    """
    return trips.withColumn("unique_id", F.monotonically_increasing_id())


def drop_timestamps(trips: DataFrame) -> DataFrame:
    """Drop the pickup and drop-off timestamp columns."""
    return trips.drop(*TIMESTAMPS)


def fill_measures(trips: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace null and NaN measures with 0, casting non-numeric columns to a numeric type first."""
    require_columns(trips, measures)
    numeric_cols = {
        column.name.lower()
        for column in trips.schema
        if isinstance(column.dataType, NumericType)
    }
    target_types = {
        name: TRIP_TYPES.get(name, "double")
        for name in measures
        if name.lower() not in numeric_cols
    }
    return cast_columns(trips, target_types).fillna(0, list(measures))


def fill_flags(trips: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Replace null flags with "N". Blank and lowercase values are left unchanged."""
    require_columns(trips, flags)
    return cast_columns(trips, dict.fromkeys(flags, "string")).fillna("N", list(flags))


def clean_trips(
    trips: DataFrame,
    delivery_month: int | Column | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Replace the two timestamps with dates, add provider and month, and fill missing measures and flags.

    `trip_month` is the label of `delivery_month` if provided, and of the pickup month otherwise.
    """
    require_columns(trips, rules.required_columns)
    enriched_df = add_service_name(add_trip_dates(trips), rules.providers)
    if delivery_month is None:
        with_month_df = add_pickup_month(enriched_df, rules.month_labels)
    else:
        with_month_df = add_delivery_month(
            enriched_df, delivery_month, rules.month_labels
        )
    return fill_flags(
        fill_measures(drop_timestamps(with_month_df), rules.measures), rules.flags
    )
