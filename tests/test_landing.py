import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridemill.functions.months import monthly_file_name
from ridemill.plans.landing import (
    land_deliveries,
    land_fetched,
    land_files,
    landing_report,
)
from ridemill.sources.raw_zone import MissingMonthsError, read_raw_months
from tests.builders import list_parquet_files, make_df, make_trip, make_trips_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows


def test_only_fetched_months_are_written(spark, tmp_path, caplog):
    trips_df = make_trips_df(
        spark, make_trip(6), make_trip(6), make_trip(9, tips=None), make_trip(10)
    )
    statuses = [(6, 200), (6, 200), (9, 200), (9, 500), (10, None)]
    attempts = [(monthly_file_name(2022, month), status) for month, status in statuses]

    assert land_fetched(
        trips_df, make_df(spark, "source_file http_status", attempts), 2022, tmp_path
    ) == [6, 9]

    assert {month_dir.name for month_dir in (tmp_path / "2022/raw").iterdir()} == {
        "june",
        "sept",
    }
    assert "aug, oct, nov" in caplog.text
    september_df = spark.read.parquet(str(tmp_path / "2022/raw/sept"))
    assert september_df.dtypes == trips_df.dtypes[1:]
    assert_same_rows(
        september_df, make_trips_df(spark, make_trip(9, tips=None)).drop("source_file")
    )
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("routed")
    ]


def test_rerun_overwrites_requested_months_even_when_empty(spark, tmp_path):
    raw_root = tmp_path / "a lake's 100%"
    land_deliveries(
        make_trips_df(spark, make_trip(1), make_trip(1), make_trip(2), make_trip(3)),
        2022,
        raw_root,
        [1, 2, 3],
    )
    march_files = list_parquet_files(raw_root / "2022/raw/mar")

    land_deliveries(
        make_trips_df(spark, make_trip(1), make_trip(3), make_trip(3)),
        2022,
        raw_root,
        [1, 2],
    )

    report_df = (
        landing_report(spark, 2022, raw_root, [1, 2, 3])
        .filter("landed")
        .select("month_no", "rows_landed")
    )
    assert_same_rows(report_df, [(1, 1), (2, 0), (3, 1)])
    assert list_parquet_files(raw_root / "2022/raw/mar") == march_files


def test_landed_file_schemas_are_merged_on_read(spark, tmp_path):
    pq.write_table(
        pa.table({"airport_fee": pa.array([None], pa.int32())}),
        tmp_path / "x_tripdata_2021-01.parquet",
    )
    pq.write_table(
        pa.table({"new": ["n"], "airport_fee": [2.5]}),
        tmp_path / "x_tripdata_2021-07.parquet",
    )

    assert land_files(spark, 2021, tmp_path, tmp_path / "lake", prefix="x_") == [1, 7]

    raw_df = read_raw_months(spark, 2021, tmp_path / "lake", skip_missing=True)
    assert_same_rows(raw_df, [(1, "jan", None, None), (7, "july", 2.5, "n")])


def test_scan_reads_only_requested_month_directories(spark, tmp_path):
    land_deliveries(
        make_trips_df(
            spark, make_trip(6), make_trip(6, hvfhs_license_num="HV0005"), make_trip(7)
        ),
        2022,
        tmp_path,
        [6, 7],
    )

    filtered_df = read_raw_months(
        spark, 2022, tmp_path, [6, 9], licence="HV0005", skip_missing=True
    )

    assert collect_rows(filtered_df.select("month_slug", "hvfhs_license_num")) == [
        ("june", "HV0005")
    ]
    assert all("/june/" in path for path in filtered_df.inputFiles())
    assert "EqualTo(hvfhs_license_num,HV0005)" in get_physical_plan(filtered_df)
    with pytest.raises(MissingMonthsError, match="sept, dec") as exc_info:
        read_raw_months(spark, 2022, tmp_path, [6, 9, 12])
    assert exc_info.value.months == [9, 12]
    with pytest.raises(ValueError, match="1 to 12"):
        read_raw_months(spark, 2022, tmp_path, [0])


def test_landing_writes_only_non_empty_months_and_preserves_data_on_failure(
    spark, tmp_path
):
    land_deliveries(make_trips_df(spark, make_trip(1)), 2022, tmp_path)
    january_files = list_parquet_files(tmp_path)
    failing_df = make_trips_df(spark, make_trip(1)).filter(
        "isnull(raise_error('unreadable' || rand()))"
    )
    with pytest.raises(Exception, match="unreadable"):
        land_deliveries(failing_df, 2022, tmp_path)

    land_deliveries(make_trips_df(spark, make_trip(12)), 2022, tmp_path)

    assert january_files < list_parquet_files(tmp_path)
    assert {month_dir.name for month_dir in (tmp_path / "2022/raw").iterdir()} == {
        "jan",
        "dec",
    }
