from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from ridemill.plans import queries, star_schema
from ridemill.plans.star_schema import KeyCollisionError, load_star, member_totals
from tests.builders import list_parquet_files, make_df, make_trip, make_trips_df
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture
def lookups(spark):
    return make_df(spark, "locationid borough", [(1, "North"), (7, "South")]), make_df(
        spark, "base_num", [("B1",)] * 2
    )


def test_dimension_members_and_totals_match_sql_definition(spark, data_dir):
    rows = collect_rows(queries.build_trip_star_schema(spark, data_dir))
    expected_sql = (
        files("ridemill.plans")
        .joinpath("sql/build_trip_star_schema_members.sql")
        .read_text("utf-8")
    )
    assert_same_rows(
        [row[:2] + row[3:] for row in rows], fetch_sql_rows(data_dir, expected_sql)
    )
    assert len({(row[0], row[2]) for row in rows if row[2] is not None}) == len(rows)


def test_incremental_load_is_append_only_and_idempotent(spark, tmp_path, lookups):
    load_star(
        make_trips_df(spark, make_trip(), make_trip(dispatching_base_num=None)),
        *lookups,
        tmp_path,
        1
    )
    files_before = list_parquet_files(tmp_path)

    for _ in range(2):
        load_star(
            make_trips_df(spark, make_trip(dispatching_base_num="", tips=None)),
            *lookups,
            tmp_path,
            2
        )

    assert files_before < list_parquet_files(tmp_path)
    bases = (
        member_totals(spark, tmp_path)
        .filter("dimension = 'base'")
        .select("member", "first_load", "trips")
    )
    assert_same_rows(bases, [("B1", 1, 1), (None, 1, 1), ("", 2, 1)])
    zones = spark.read.parquet(str(tmp_path / "dim_zone")).select("member", "borough")
    assert_same_rows(zones, [("1", "North"), ("2", None), ("7", "South"), (None, None)])
    licences = spark.read.parquet(str(tmp_path / "dim_licence")).select(
        "member", "service_name"
    )
    assert_same_rows(licences, [("HV0003", "Uber"), (None, "Others")])
    assert spark.read.parquet(str(tmp_path / "fact_trips")).dropna().count() == 3


def test_surrogate_key_collision_aborts_load(spark, tmp_path, lookups, monkeypatch):
    monkeypatch.setattr(star_schema, "_key", lambda name: F.lit(1).cast("long"))
    with pytest.raises(KeyCollisionError):
        load_star(make_trips_df(spark, make_trip()), *lookups, tmp_path, 1)
    assert not (tmp_path / "fact_trips").exists()
