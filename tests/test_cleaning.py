import calendar
import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ridemill.functions.lookup import map_lookup
from ridemill.operators import queries
from ridemill.operators.cleaning import CleaningRules, add_pickup_month, clean_trips
from ridemill.operators.drift import (
    SchemaDrift,
    cast_columns,
    detect_schema_drift,
    union_with_schema_drift,
)
from ridemill.schema import MissingColumnsError
from tests.builders import make_df, make_trip, make_trips_df
from tests.comparison import (
    assert_rows_subset,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)


def collect_cleaned_column(spark, column, *trips, **options):
    return [
        value
        for (value,) in collect_rows(
            clean_trips(make_trips_df(spark, *trips), **options).select(column)
        )
    ]


def test_provider_lookup_requires_exact_license_match(spark):
    license_nums = ["HV0003", "HV0005", "HV0004", "hv0003", "HV0003 ", "", None]
    service_names = collect_cleaned_column(
        spark,
        "service_name",
        *(make_trip(hvfhs_license_num=license_num) for license_num in license_nums),
    )
    assert service_names == ["Uber", "Lyft"] + ["Others"] * 5


def test_trip_month_uses_delivery_month_or_falls_back_to_pickup(spark):
    trips = [
        make_trip(pickup_datetime=datetime(2022, 2, 28, 23, 59)),
        make_trip(pickup_datetime=None),
    ]
    assert collect_cleaned_column(spark, "trip_month", *trips, delivery_month=3) == [
        "March",
        "March",
    ]
    assert collect_cleaned_column(spark, "trip_month", *trips) == ["Febuary", None]


def test_derives_dates_across_year_boundary(spark):
    year_end_trip = make_trip(
        pickup_datetime=datetime(2022, 12, 31, 23, 50),
        dropoff_datetime=datetime(2023, 1, 1, 0, 10),
    )
    dates_df = clean_trips(make_trips_df(spark, year_end_trip)).select(
        "pickup_date", "dropoff_date"
    )
    assert collect_rows(dates_df) == [(date(2022, 12, 31), date(2023, 1, 1))]


def test_fills_only_missing_values_in_configured_columns(spark):
    assert collect_cleaned_column(
        spark, "tips", *(make_trip(tips=tip) for tip in (None, math.nan, -5.0))
    ) == [0, 0, -5]
    assert collect_cleaned_column(
        spark,
        "wav_match_flag",
        *(make_trip(wav_match_flag=f) for f in (None, " ", "y")),
    ) == ["N", " ", "y"]
    assert collect_cleaned_column(spark, "sales_tax", make_trip(sales_tax=None)) == [
        None
    ]


def test_cleans_columns_with_mismatched_types(spark):
    drifted_df = make_trips_df(spark, make_trip()).withColumns(
        {
            "tips": F.lit("n/a"),
            "tolls": F.lit("1.5"),
            "wav_match_flag": F.lit(None).cast("int"),
            "pickup_datetime": F.lit("soon"),
        }
    )
    result_df = clean_trips(drifted_df).select(
        "tips", "tolls", "wav_match_flag", "pickup_date", "trip_month"
    )
    assert collect_rows(result_df) == [(0.0, 1.5, "N", None, None)]


def test_unknown_columns_pass_through_in_original_position(spark):
    trips_df = make_trips_df(spark, make_trip()).withColumn(
        "odd.name", F.lit(None).cast("double")
    )
    assert clean_trips(trips_df).columns[-5:] == [
        "odd.name",
        "pickup_date",
        "dropoff_date",
        "service_name",
        "trip_month",
    ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="pickup_datetime, airport_fee"):
        clean_trips(
            make_trips_df(spark, make_trip()).drop("airport_fee", "pickup_datetime")
        )


def test_rules_configure_providers_month_labels_and_fill_columns(spark):
    rules = CleaningRules(
        {"HV0004": "Via"},
        calendar.month_name[1:],
        measures=["sales_tax"],
        flags=["wav_match_flag"],
    )
    trips_df = make_trips_df(
        spark, make_trip(hvfhs_license_num="HV0004", sales_tax=None, tips=None)
    )
    result_df = clean_trips(trips_df, 2, rules).select(
        "service_name", "trip_month", "sales_tax", "tips"
    )
    assert collect_rows(result_df) == [("Via", "February", 0.0, None)]
    with pytest.raises(ValueError, match="twelve"):
        CleaningRules(month_labels=["January"])


@pytest.mark.parametrize("name", ["O'Neil", "back\\slash\\", "${env:HOME}", "ü\n%_"])
def test_provider_lookup_supports_special_characters(spark, name):
    rules = CleaningRules(providers={name: name})
    assert collect_cleaned_column(
        spark,
        "service_name",
        make_trip(hvfhs_license_num=name),
        make_trip(),
        rules=rules,
    ) == [name, "Others"]


def test_cleaning_is_single_projection_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(queries.clean_trips(spark, sample_dir))
    assert "Exchange" not in plan
    assert plan.count(") Project") == 1


@pytest.mark.parametrize(("key", "named"), [("b", "'b'"), (None, "null")])
def test_strict_lookup_error_includes_missing_key(spark, key, named):
    keys_df = make_df(spark, "key", [("a",), (key,)])
    assert collect_rows(keys_df.select(map_lookup(F.col("key"), {"a": "A"}))) == [
        ("A",),
        (None,),
    ]
    with pytest.raises(SparkRuntimeException, match=f"no dictionary entry for {named}"):
        keys_df.select(map_lookup(F.col("key"), {"a": "A"}, strict=True)).collect()


def test_strict_pickup_month_raises_on_null_pickup(spark):
    with pytest.raises(SparkRuntimeException, match="null"):
        add_pickup_month(
            make_trips_df(spark, make_trip(pickup_datetime=None)), strict=True
        ).collect()


def test_detects_schema_drift_by_column_name(spark):
    drift = detect_schema_drift(
        spark.sql("SELECT 1L a, 1D b, 'x' c"), spark.sql("SELECT 1D d, 'x' b, 1L A")
    )
    assert drift == SchemaDrift(
        added={"d": "double"},
        dropped={"c": "string"},
        retyped={"b": ("double", "string")},
    )
    assert not detect_schema_drift(
        spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 2 b, 1 a")
    )


def test_narrowing_cast_raises_instead_of_rounding(spark):
    cast_df = cast_columns(
        make_df(spark, "n", [(3.0,), (math.nan,), (None,)]), {"n": "bigint"}
    )
    assert collect_rows(cast_df) == [(3,), (None,), (None,)]
    with pytest.raises(SparkRuntimeException, match="n is bigint and cannot hold 3.5"):
        cast_columns(make_df(spark, "n", [(3.5,)]), {"n": "bigint"}).collect()


def test_union_with_schema_drift_preserves_all_values(spark):
    dfs = [
        make_df(spark, "tips code tolls", [(1.5, 7, 1)]),
        make_df(spark, "code tips tolls new", [("x", "2", 0.5, True)]),
    ]
    assert_same_rows(
        union_with_schema_drift(dfs), [(1.5, "7", 1.0, None), (2.0, "x", 0.5, True)]
    )


def test_ids_are_unique_even_for_duplicate_rows(spark, data_dir):
    rows = collect_rows(queries.unique_id(spark, data_dir))
    assert len({row[-1] for row in rows} - {None}) == len(rows)
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(data_dir, "FROM trips"))


def test_preview_returns_up_to_five_cleaned_trips(spark, data_dir):
    preview_rows = collect_rows(queries.preview_trips(spark, data_dir))
    delivered_trips_sql = "SELECT * EXCLUDE (source_file) FROM cleaned_by_pickup SEMI JOIN deliveries USING (source_file)"
    all_rows = fetch_sql_rows(data_dir, delivered_trips_sql)
    assert len(preview_rows) == min(5, len(all_rows))
    assert_rows_subset(preview_rows, all_rows)
