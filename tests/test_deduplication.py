"""Tests for trip deduplication. All trips are synthetic."""

import math
import re

import pytest
from pyspark.sql import functions as F

from ridemill.functions.months import monthly_file_name
from ridemill.plans.deduplication import distinct_trips, write_distinct_trips
from ridemill.schema import TRIP_COLUMNS, TRIP_TYPES
from tests.builders import at, make_trip, make_trips_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows


def get_plan_operators(df):
    """Return the physical plan's shuffle, sort and aggregate operators in execution order."""
    return re.findall(
        r"^\(\d+\) (Exchange|Sort|\w+Aggregate)\b", get_physical_plan(df), re.MULTILINE
    )


def kept(trip, first_month, copy_count, file_count):
    return (
        *map(trip.get, TRIP_COLUMNS),
        first_month and monthly_file_name(2022, first_month),
        copy_count,
        file_count,
    )


def make_distinct_trips(count):
    return [make_trip(pickup_datetime=at(second)) for second in range(count)]


def test_plan_sorts_once_without_pre_shuffle_aggregation(spark):
    assert get_plan_operators(
        distinct_trips(make_trips_df(spark, *make_distinct_trips(50), make_trip(2)))
    ) == ["Exchange", "Sort"]


@pytest.mark.parametrize(
    "options",
    [{}, {"max_rows_per_task": 2}],
    ids=["shuffled as read", "combined first"],
)
def test_duplicates_are_matched_on_exact_values(spark, options):
    nan_trip = make_trip(tips=math.nan)
    null_trip = make_trip(tips=None)
    # The last two trips cause a hash collision because Spark's hash functions skip nulls.
    unique_trips = [make_trip(wav_match_flag=flag) for flag in ("n", "N ", "")] + [
        make_trip(tolls=None),
        make_trip(bcf=None),
    ]
    rows = [
        make_trip(3, tips=0.0),
        make_trip(2, tips=-0.0),
        make_trip(3, tips=0.0),
        nan_trip,
        make_trip(5, tips=-math.nan),
        null_trip,
        null_trip,
        *unique_trips,
    ]
    rows += [{}, {}, {**null_trip, "source_file": None}]

    result = collect_rows(distinct_trips(make_trips_df(spark, *rows), **options))

    expected = [
        kept(make_trip(), 2, 3, 2),
        kept(nan_trip, 1, 2, 2),
        kept(null_trip, 1, 3, 1),
        kept({}, None, 2, 0),
    ]
    expected += [kept(trip, 1, 1, 1) for trip in unique_trips]
    assert sorted(map(repr, result)) == sorted(map(repr, expected))


def test_empty_input_writes_empty_dataset_with_full_schema(spark, tmp_path):
    result_df = write_distinct_trips(make_trips_df(spark), str(tmp_path))

    assert result_df.dtypes == [
        *TRIP_TYPES.items(),
        ("first_file", "string"),
        ("copies", "bigint"),
        ("files", "bigint"),
    ]
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    "rows",
    [make_distinct_trips(2000), [make_trip(tips=float(tips)) for tips in range(2000)]],
    ids=["times", "only tips"],
)
def test_partitions_are_balanced_regardless_of_which_column_varies(spark, rows):
    result_df = distinct_trips(make_trips_df(spark, *rows), max_rows_per_task=100)

    partition_sizes = [
        size
        for _, size in collect_rows(result_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == 20
        and sum(partition_sizes) == 2000
        and max(partition_sizes) < 150
    )


def test_skewed_duplicates_are_pre_aggregated_before_shuffle(spark):
    unique_trips = make_distinct_trips(400)[1:]

    result_df = distinct_trips(
        make_trips_df(spark, *[make_trip(7), make_trip(4)] * 100, *unique_trips),
        max_rows_per_task=100,
    )

    assert get_plan_operators(result_df) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "Sort",
    ]
    assert_same_rows(
        result_df,
        [kept(make_trip(), 4, 200, 2), *(kept(trip, 1, 1, 1) for trip in unique_trips)],
    )
