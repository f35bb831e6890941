import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridemill.functions.months import monthly_file_name
from ridemill.operators.cleaning import add_service_name, clean_trips
from ridemill.operators.deliveries import select_deliveries
from ridemill.plans.backfill import InboxListing, backfill, totals_by_year
from ridemill.plans.landing import land_deliveries
from ridemill.plans.processing import process_year
from ridemill.plans.verification import (
    StageMismatchError,
    require_stages_match,
    verify_year,
)
from ridemill.plans.warehouse import append_deliveries, create_trip_table
from ridemill.plans.yearly_flow import run_year
from ridemill.reports import market, queries
from ridemill.schema import MissingColumnsError
from ridemill.scratch import new_scratch_table
from ridemill.sinks.warehouse import (
    TableExistsError,
    write_clustered_table,
    write_table,
)
from tests.builders import (
    at,
    list_parquet_files,
    make_df,
    make_trip,
    make_trips_df,
    write_source_file,
)
from tests.comparison import assert_same_rows, get_physical_plan

SECONDS_PER_DAY = 86400


@pytest.fixture
def table(spark):
    return new_scratch_table(spark, "test")[0]


def make_downloads_df(spark, *months):
    return make_df(
        spark,
        "source_file http_status",
        [(monthly_file_name(2022, month), 200) for month in months],
    )


def test_write_table_does_not_overwrite_existing_table(spark, table):
    write_table(spark.sql("SELECT 1 AS n"), table)
    with pytest.raises(TableExistsError, match=table):
        write_table(spark.sql("SELECT 2 AS n"), table)
    assert_same_rows(spark.table(table), [(1,)])


def test_clustered_table_is_partitioned_by_month_and_sorted_by_date(
    spark, table, tmp_path
):
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(pickup_datetime=at(day * SECONDS_PER_DAY))
            for day in (5, 30, 1, 25, 3)
        ),
    ).coalesce(1)

    write_clustered_table(clean_trips(trips_df), table, str(tmp_path))

    dates_by_partition = {
        file.parent.name: pq.ParquetFile(file).read()["pickup_date"].to_pylist()
        for file in list_parquet_files(tmp_path)
    }
    assert {
        partition: [date.day for date in dates]
        for partition, dates in dates_by_partition.items()
    } == {
        "trip_month=January": [11, 13, 15],
        "trip_month=Febuary": [4, 9],
    }


def test_load_does_not_overwrite_directory_with_unrelated_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_clustered_table(
            clean_trips(make_trips_df(spark, make_trip())), table, str(tmp_path)
        )
    assert (tmp_path / "notes.txt").exists()


def test_relative_table_path_resolves_against_working_directory(spark, table, tmp_path):
    write_table(spark.sql("SELECT 1 AS n"), table, os.path.relpath(tmp_path))
    assert list_parquet_files(tmp_path)


def test_append_with_schema_drift_is_idempotent_and_preserves_existing_files(
    spark, table, tmp_path
):
    create_trip_table(
        make_trips_df(spark, make_trip(tips=1.0, on_scene_datetime=at(0))),
        table,
        "2022",
        str(tmp_path),
    )
    existing_files = list_parquet_files(tmp_path)
    drifted_columns = {
        "tips": F.lit("3,50"),
        "trip_time": F.lit(None).cast("int"),
        "zone_surcharge": F.lit(1.5),
    }
    drifted_df = (
        make_trips_df(spark, make_trip())
        .drop("on_scene_datetime")
        .withColumns(drifted_columns)
    )

    drift = append_deliveries(
        drifted_df.select(sorted(drifted_df.columns)), table, "2023"
    )
    append_deliveries(drifted_df, table, "2023")

    assert drift.added == {"zone_surcharge": "double"}
    assert drift.dropped == {"on_scene_datetime": "timestamp_ntz"}
    assert drift.retyped == {
        "trip_time": ("bigint", "int"),
        "tips": ("double", "string"),
    }
    assert existing_files < list_parquet_files(tmp_path)
    stored_df = spark.table(table).select(
        "tips", "trip_time", "on_scene_datetime", "zone_surcharge"
    )
    assert_same_rows(stored_df, [(1.0, 600, at(0), None), (0.0, 0, None, 1.5)])


def test_run_year_is_idempotent(spark, table, tmp_path):
    trips_df = make_trips_df(
        spark,
        make_trip(1),
        make_trip(2),
        make_trip(2, hvfhs_license_num="HV0005"),
        make_trip(2),
        make_trip(3),
    )

    for _ in range(2):
        result = run_year(
            trips_df,
            make_downloads_df(spark, 1, 2, 2),
            2022,
            tmp_path,
            tmp_path,
            table,
            str(tmp_path / "table"),
        )

    assert result.skipped_months == list(range(3, 13))
    assert spark.table(table).count() == 4
    providers_df = result.panels.filter("panel = 'provider'")
    assert_same_rows(
        providers_df,
        [("provider", 0, "Uber", 3, 0.75), ("provider", 0, "Lyft", 1, 0.25)],
    )


def test_verification_detects_stale_stage_despite_matching_row_counts(
    spark, table, tmp_path
):
    run_year(
        make_trips_df(spark, make_trip(1), make_trip(2), make_trip(3)),
        make_downloads_df(spark, 1, 2, 3),
        2022,
        tmp_path,
        tmp_path,
        table,
    )
    land_deliveries(
        make_trips_df(
            spark, make_trip(2, tips=1.0), make_trip(3, tips=1.0), make_trip(4)
        ),
        2022,
        tmp_path,
        [2, 3, 4],
    )
    process_year(spark, 2022, tmp_path, tmp_path, [3])

    verification_df = verify_year(spark, 2022, tmp_path, tmp_path, table)

    with pytest.raises(
        StageMismatchError, match="processed Febuary, loaded March, processed April"
    ):
        require_stages_match(verification_df)
    assert_same_rows(
        verification_df.drop("trip_month"),
        [
            (1, 1, 1, 1, True, True),
            (2, 1, 1, 1, False, True),
            (3, 1, 1, 1, True, False),
            (4, 1, 0, 0, False, True),
        ],
    )


def test_no_table_is_loaded_when_cleaning_fails(spark, table, tmp_path):
    with pytest.raises(MissingColumnsError):
        run_year(
            make_trips_df(spark, make_trip(1)).drop("tips"),
            make_downloads_df(spark, 1),
            2022,
            tmp_path,
            tmp_path,
            table,
        )
    assert not spark.catalog.tableExists(table)


@pytest.mark.parametrize("providers", [["Lyft"], None, []])
def test_provider_filter_does_not_change_market_share(spark, providers):
    trips_df = add_service_name(
        select_deliveries(
            make_trips_df(spark, make_trip(), make_trip(hvfhs_license_num="HV0005")),
            2022,
        )
    )
    expected = [(1, "January", name, 1, 0.5) for name in providers or ["Lyft", "Uber"]]
    assert_same_rows(market.monthly_provider_drilldown(trips_df, providers), expected)


def test_market_share_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(queries.market_share(spark, sample_dir))
    assert "ReadSchema: struct<source_file:string,hvfhs_license_num:string>" in plan
    assert "PushedFilters: [In(source_file" in plan


@pytest.mark.parametrize("managed", [True, False])
def test_failed_reload_preserves_table_and_retry_changes_format(
    spark, table, tmp_path, managed
):
    path = None if managed else str(tmp_path)
    cleaned_df = clean_trips(make_trips_df(spark, make_trip(), make_trip(tips=2.0)))
    for _ in range(2):
        write_clustered_table(cleaned_df, table, path)
    failing_df = cleaned_df.filter(
        "tips = 0 OR isnull(raise_error('disk full' || rand()))"
    )
    with pytest.raises(Exception, match="disk full"):
        write_clustered_table(failing_df, table, path, "orc")
    assert_same_rows(spark.table(table), cleaned_df)

    write_clustered_table(cleaned_df, table, path, "orc", {"compression": "zlib"})

    assert spark.table(table).dtypes == cleaned_df.dtypes
    assert_same_rows(spark.table(table), cleaned_df)
    assert all(
        name.endswith(".zlib.orc")
        for (name,) in spark.table(table).select("_metadata.file_name").collect()
    )
    assert [
        catalog_table.name
        for catalog_table in spark.catalog.listTables(pattern=f"{table}*")
    ] == [table]


@pytest.mark.parametrize("managed", [True, False])
def test_invalid_write_option_fails_load_before_reading_rows(
    spark, table, tmp_path, managed
):
    write_source_file(tmp_path / "trips.parquet", make_trip(), make_trip(tips=2.0))
    cleaned_df = clean_trips(spark.read.parquet(str(tmp_path / "trips.parquet")))
    path = None if managed else str(tmp_path / "table")
    write_clustered_table(cleaned_df, table, path)
    # The read failure and the invalid write option are both injected for this test.
    unreadable_df = cleaned_df.filter("isnull(raise_error('unreadable' || rand()))")

    with pytest.raises(Exception, match='NumberFormatException.*"large"'):
        write_clustered_table(
            unreadable_df, table, path, "orc", {"orc.stripe.size": "large"}
        )
    with pytest.raises(Exception, match="unreadable"):
        write_clustered_table(
            unreadable_df, table, path, "orc", {"compression": "zlib"}
        )

    assert_same_rows(spark.table(table), cleaned_df)
    assert [
        catalog_table.name
        for catalog_table in spark.catalog.listTables(pattern=f"{table}*")
    ] == [table]


@pytest.mark.parametrize(
    "trips", [[], [make_trip(), make_trip(), {}]], ids=["no rows", "repeats and nulls"]
)
def test_write_option_validation_leaves_no_extra_rows_or_files(
    spark, table, tmp_path, trips
):
    cleaned_df = clean_trips(make_trips_df(spark, *trips))

    write_clustered_table(
        cleaned_df, table, str(tmp_path), options={"compression": "gzip"}
    )

    assert spark.table(table).dtypes == cleaned_df.dtypes
    assert_same_rows(spark.table(table), cleaned_df)
    assert all(
        file.match("trip_month=*/*.gz.parquet") for file in list_parquet_files(tmp_path)
    )


def test_backfill_handles_schema_drift_and_preserves_months_missing_from_inbox(
    spark, table, tmp_path
):
    first_inbox = tmp_path / "first"
    second_inbox = tmp_path / "second"
    lake = str(tmp_path / "lake")
    write_source_file(
        first_inbox / "hv_tripdata_2022-12.parquet",
        make_trip(tips=1.0),
        make_trip(tips=None),
    )
    write_source_file(
        second_inbox / "hv_tripdata_2023-01.parquet",
        make_trip(tips=2.5),
        tips=pa.string(),
        trip_time=pa.int32(),
    )
    ignored_files = [
        "hv_tripdata_2023-01.parquet.tmp",
        "hv_tripdata_2023-13.parquet",
        "tripdata_2023-02.parquet",
    ]
    for name in ignored_files:
        write_source_file(second_inbox / name, make_trip())
    backfill(spark, first_inbox, "hv_", lake, lake, table)
    december_files = list_parquet_files(tmp_path / "lake")

    for _ in range(2):
        assert backfill(spark, second_inbox, "hv_", lake, lake, table) == InboxListing(
            {2023: [1]}, ignored_files
        )

    assert december_files < list_parquet_files(tmp_path / "lake")
    assert pq.read_table(tmp_path / "lake/2023/raw/jan")["tips"].to_pylist() == ["2.5"]
    expected = [
        (2022, 12, "Uber", 2, 1.0, 20.0, 1200, 1.0),
        (2023, 1, "Uber", 1, 1.0, 10.0, 600, 2.5),
    ]
    assert_same_rows(totals_by_year(spark.table(table)), expected)


def test_backfill_infers_schema_once_per_source_file(spark, table, tmp_path):
    def count_backfill_jobs(months):
        root = tmp_path / f"{len(months)} months"
        sc = spark.sparkContext
        for month in months:
            write_source_file(
                root / "inbox" / monthly_file_name(2022, month), make_trip()
            )
        sc.setLocalProperty("spark.jobGroup.id", str(root))
        try:
            backfill(spark, root / "inbox", "", root / "lake", root / "lake", table)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(str(root)))

    # Each additional month adds three Spark jobs: schema inference, landing and cleaning.
    assert count_backfill_jobs([1, 2]) - count_backfill_jobs([1]) == 3


def test_backfill_merges_part_schemas_and_preserves_empty_files_nulls_and_duplicates(
    spark, table, tmp_path
):
    inbox = tmp_path / "inbox"
    lake = tmp_path / "lake"
    january_dir = inbox / monthly_file_name(2022, 1)
    write_source_file(january_dir / "part-0.parquet", make_trip(), make_trip(), {})
    extra_column_table = (
        pq.read_table(january_dir)
        .slice(0, 1)
        .append_column("weather", pa.array(["rain"]))
    )
    pq.write_table(extra_column_table, january_dir / "part-1.parquet")
    write_source_file(inbox / monthly_file_name(2022, 2), tips=pa.string())

    backfill(spark, inbox, "", lake, lake, table)

    february_dtypes = dict(spark.read.parquet(str(lake / "2022/raw/feb")).dtypes)
    assert february_dtypes["tips"] == "string" and "weather" not in february_dtypes
    expected = [
        ("Uber", 10.0, None),
        ("Uber", 10.0, None),
        ("Others", 0.0, None),
        ("Uber", 10.0, "rain"),
    ]
    assert_same_rows(
        spark.table(table).select("service_name", "base_passenger_fare", "weather"),
        expected,
    )
