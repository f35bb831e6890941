import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridemill.functions.months import month_slug
from ridemill.plans import processing, queries
from ridemill.plans.compaction import (
    compact_partitions,
    get_month_file_stats,
    rebalance_months,
)
from ridemill.plans.export import export_in_chunks
from ridemill.plans.incremental import add_deliveries, partition_growth
from ridemill.plans.processing import (
    build_partitioned_trips,
    process_deliveries,
    process_year,
    progress_report,
)
from ridemill.plans.validation import validate_trips
from ridemill.schema import MissingColumnsError
from ridemill.sinks import datasets
from ridemill.sinks.month_folders import write_months
from ridemill.sources.month_folders import (
    COMMIT_MARKER_FILE,
    get_committed_months,
    read_month_folders,
)
from ridemill.sources.raw_zone import MissingMonthsError
from tests.builders import (
    TRIP_SCHEMA,
    at,
    list_parquet_files,
    make_df,
    make_trip,
    make_trips_df,
)
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)


def write_raw_file(root, month, *trips, name="part", change=lambda table: table):
    folder = root / "2022/raw" / month_slug(month)
    folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(trips), TRIP_SCHEMA).drop_columns("source_file")
    pq.write_table(change(table), folder / f"{name}.parquet")


def test_each_month_preserves_its_own_schema(spark, tmp_path):
    def apply_schema_drift(table):
        retyped = table.drop_columns("airport_fee").append_column(
            "airport_fee", pa.array([None], pa.int32())
        )
        return retyped.append_column("weather", pa.array(["rain"]))

    write_raw_file(tmp_path, 1, make_trip(airport_fee=2.5))
    write_raw_file(tmp_path, 9, make_trip(), change=apply_schema_drift)

    assert process_year(spark, 2022, tmp_path, tmp_path, skip_missing=True) == [1, 9]

    january_table = pq.read_table(tmp_path / "trips_data/jan")
    assert "weather" not in january_table.column_names
    assert january_table["trip_month"].to_pylist() == ["January"]
    year_df = read_month_folders(spark, tmp_path).select(
        "trip_month", "airport_fee", "weather"
    )
    assert_same_rows(year_df, [("January", 2.5, None), ("September", 0.0, "rain")])


def test_missing_input_raises_before_writing(spark, tmp_path):
    write_raw_file(tmp_path, 1, make_trip())
    write_raw_file(
        tmp_path,
        2,
        make_trip(),
        change=lambda table: table.drop_columns(["tips", "bcf"]),
    )

    with pytest.raises(MissingMonthsError, match="mar"):
        process_year(spark, 2022, tmp_path, tmp_path, [1, 3])
    with pytest.raises(
        MissingColumnsError, match="feb lacks required columns: bcf, tips"
    ):
        process_year(spark, 2022, tmp_path, tmp_path, [1, 2])
    assert not (tmp_path / "trips_data").exists()


def test_rerun_overwrites_only_requested_months_and_respects_max_files(spark, tmp_path):
    for i in range(5):
        write_raw_file(tmp_path, 1, make_trip(), name=f"part{i}")
    write_raw_file(tmp_path, 2, make_trip())
    process_year(spark, 2022, tmp_path, tmp_path, [1, 2], max_files=None)
    february_files = list_parquet_files(tmp_path / "trips_data/feb")

    process_year(spark, 2022, tmp_path, tmp_path, [1], max_files=1)

    assert len(list_parquet_files(tmp_path / "trips_data/jan")) == 1
    assert list_parquet_files(tmp_path / "trips_data/feb") == february_files
    assert_same_rows(
        progress_report(spark, tmp_path),
        [(1, "January", 2, 5, 50.0), (2, "Febuary", 1, 1, 10.0)],
    )
    with pytest.raises(FileExistsError, match="holds 2022"):
        process_year(spark, 2023, tmp_path, tmp_path, resume=True)


def test_resume_reprocesses_only_uncommitted_months(spark, tmp_path, monkeypatch):
    months = [1, 2, 3]
    for month in months:
        write_raw_file(tmp_path, month, make_trip(), make_trip())
    write_month = processing.write_month

    def fail_in_february(cleaned_df, root, month, *args):
        if month == 1:
            return write_month(cleaned_df, root, month, *args)
        if month == 2:
            cleaned_df.limit(1).write.parquet(str(tmp_path / "trips_data/feb"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(processing, "write_month", fail_in_february)
        process_year(spark, 2022, tmp_path, tmp_path, months)
    january_files = list_parquet_files(tmp_path / "trips_data/jan")

    assert process_year(spark, 2022, tmp_path, tmp_path, months, resume=True) == [2, 3]
    assert process_year(spark, 2022, tmp_path, tmp_path, months, resume=True) == []

    assert list_parquet_files(tmp_path / "trips_data/jan") == january_files
    progress = progress_report(spark, tmp_path).select(
        "month_no", "written_in_run", "trips"
    )
    assert_same_rows(progress, [(1, 1, 2), (2, 2, 2), (3, 2, 2)])


@pytest.mark.parametrize("damage", ["lost file", "extra file", "torn receipt"])
def test_corrupt_month_folder_is_treated_as_uncommitted(spark, tmp_path, damage):
    write_raw_file(tmp_path, 1, make_trip())
    process_year(spark, 2022, tmp_path, tmp_path, [1])
    (file,) = list_parquet_files(tmp_path / "trips_data/jan")
    if damage == "lost file":
        file.unlink()
    elif damage == "extra file":
        shutil.copy(file, file.with_name("part-extra.parquet"))
    else:
        file.with_name(f".{COMMIT_MARKER_FILE}.crc").unlink()
        file.with_name(COMMIT_MARKER_FILE).write_text('{"year": 2022, "ru')

    with pytest.raises(MissingMonthsError, match="jan"):
        read_month_folders(spark, tmp_path)
    assert process_year(spark, 2022, tmp_path, tmp_path, [1], resume=True) == [1]


def test_partitioned_dataset_contains_all_cleaned_trips_with_unique_ids(
    spark, data_dir
):
    dataset = queries.build_partitioned_trips(spark, data_dir)
    rows = collect_rows(dataset)

    expected_sql = "SELECT * EXCLUDE (source_file) FROM cleaned_by_pickup SEMI JOIN deliveries USING (source_file)"
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(data_dir, expected_sql))
    assert len({row[-1] for row in rows} - {None}) == len(rows)


def test_rebuilding_partitioned_dataset_drops_stale_months(spark, tmp_path):
    path = str(tmp_path / "dataset")
    write_raw_file(tmp_path, 1, make_trip(pickup_datetime=datetime(2022, 5, 1)))
    build_partitioned_trips(spark, 2022, tmp_path, path, skip_missing=True)
    write_raw_file(tmp_path, 1, make_trip(), make_trip(pickup_datetime=None))

    dataset = build_partitioned_trips(spark, 2022, tmp_path, path, skip_missing=True)

    assert_same_rows(dataset.select("trip_month"), [("January",), (None,)])
    assert "PartitionFilters: [isnotnull(trip_month" in get_physical_plan(
        dataset.filter("trip_month = 'January'")
    )
    with pytest.raises(FileExistsError, match="no partition by trip_month"):
        build_partitioned_trips(spark, 2022, tmp_path, str(tmp_path), skip_missing=True)


def test_rebalance_months_preserves_rows_and_balances_files(spark, data_dir):
    month_stats = collect_rows(queries.rebalance_month_files(spark, data_dir))

    totals_sql = """SELECT month_no, count(*), sum(base_passenger_fare)
                FROM filled JOIN deliveries USING (source_file) GROUP BY month_no"""
    assert_same_rows(
        [row[:3] for row in month_stats], fetch_sql_rows(data_dir, totals_sql)
    )
    assert all(
        1 <= num_files <= 10 and max_rows <= 0.15 * trips + 100
        for _, trips, _, num_files, max_rows in month_stats
    )


def test_rebalance_months_distributes_duplicate_rows_across_files(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([make_trip(4)] * 3000, TRIP_SCHEMA),
        tmp_path / "copies.parquet",
    )

    rebalance_months(
        spark.read.parquet(str(tmp_path / "copies.parquet")),
        2022,
        tmp_path,
        [4],
        max_files=3,
    )

    ((month, trips, _, num_files, max_rows),) = collect_rows(
        get_month_file_stats(spark, tmp_path, [4])
    )
    assert (month, trips, num_files) == (4, 3000, 3)
    assert max_rows < 1100


def test_delivery_with_late_trips_does_not_rewrite_existing_files(spark, tmp_path):
    path = str(tmp_path)
    december_trip = make_trip(12, pickup_datetime=datetime(2022, 12, 5))
    add_deliveries(
        make_trips_df(spark, make_trip(1), make_trip(1, pickup_datetime=None)), path
    )
    files_before = list_parquet_files(tmp_path)

    for _ in range(2):
        add_deliveries(make_trips_df(spark, december_trip, make_trip(12)), path)

    assert files_before < list_parquet_files(tmp_path)
    growth = partition_growth(spark, path, december_trip["source_file"]).drop("fares")
    assert_same_rows(
        growth, [("2022-01", 1, 1, 2), ("2022-12", 0, 1, 1), ("unknown", 1, 0, 1)]
    )


def test_validation_splits_rows_without_changing_them(spark, tmp_path):
    valid = make_trip(tips=None, dropoff_datetime=at(0))
    invalid = make_trip(dropoff_datetime=at(-1), tolls=-1.0)
    trips = make_trips_df(spark, valid, invalid)
    zones = make_df(spark, "locationid", [(1,), (2,)])
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(MissingColumnsError, match="tolls"):
        validate_trips(trips.drop("tolls"), zones, accepted_path, quarantine_path)
    assert not list(tmp_path.iterdir())

    validate_trips(trips, zones, accepted_path, quarantine_path)

    assert_same_rows(spark.read.parquet(accepted_path), make_trips_df(spark, valid))
    assert_same_rows(
        spark.read.parquet(quarantine_path),
        make_trips_df(spark, invalid).selectExpr("*", "'time_order'"),
    )
    with pytest.raises(FileExistsError, match="accepted"):
        validate_trips(trips, zones, accepted_path, quarantine_path)


def test_export_writes_a_folder_per_chunk_with_all_columns(spark, tmp_path):
    trips = make_trips_df(
        spark,
        *(
            make_trip(pickup_datetime=time)
            for time in (None, at(3), at(1), at(2), at(1))
        ),
    )

    chunks = export_in_chunks(trips, str(tmp_path), chunk_rows=2)

    assert {file.parent.name for file in list_parquet_files(tmp_path)} == {
        "chunk_no=1",
        "chunk_no=2",
        "chunk_no=3",
    }
    assert set(chunks.columns) == {"trip_no", "chunk_no", *trips.columns}
    expected = [
        (1, 1, at(1)),
        (2, 1, at(1)),
        (3, 2, at(2)),
        (4, 2, at(3)),
        (5, 3, None),
    ]
    assert_same_rows(chunks.select("trip_no", "chunk_no", "pickup_datetime"), expected)


def test_writing_one_month_leaves_other_months_unchanged(spark, tmp_path):
    process_deliveries(make_trips_df(spark, make_trip(1), make_trip(2)), 2022, tmp_path)
    files_before = list_parquet_files(tmp_path)

    assert process_deliveries(make_trips_df(spark, make_trip(12)), 2022, tmp_path) == [
        12
    ]

    assert files_before < list_parquet_files(tmp_path)
    assert list(get_committed_months(spark, tmp_path)) == [1, 2, 12]
    assert process_deliveries(
        make_trips_df(spark, make_trip(12)), 2022, tmp_path, [2]
    ) == [2]
    assert_same_rows(
        read_month_folders(spark, tmp_path).select("trip_month"),
        [("January",), ("December",)],
    )


def test_write_months_writes_at_most_ten_files_per_month(spark, tmp_path):
    df = spark.range(480, numPartitions=24).selectExpr(
        "id", "int(id % 2 + 1) AS month_no"
    )
    for _ in range(2):
        write_months(df, 2022, tmp_path)
        assert all(
            1 <= len(list_parquet_files(tmp_path / "trips_data" / slug)) <= 10
            for slug in ("jan", "feb")
        )
        assert_same_rows(read_month_folders(spark, tmp_path), df.select("id"))


def test_corrected_delivery_replaces_original(spark, tmp_path):
    misdated = datetime(2010, 12, 5)
    add_deliveries(
        make_trips_df(
            spark,
            make_trip(11, pickup_datetime=misdated),
            make_trip(12, pickup_datetime=misdated),
        ),
        tmp_path,
    )

    add_deliveries(
        make_trips_df(spark, make_trip(12, pickup_datetime=datetime(2022, 12, 5))),
        tmp_path,
    )

    growth = partition_growth(spark, str(tmp_path), make_trip(12)["source_file"]).drop(
        "fares"
    )
    assert_same_rows(growth, [("2010-12", 1, 0, 1), ("2022-12", 0, 1, 1)])


@pytest.fixture
def scattered(spark, tmp_path):
    """Write a fragmented dataset with six files each in the May and null partitions, and two in June."""
    month_expr = (
        "CASE WHEN id < 200 THEN 'June' WHEN id % 3 > 0 THEN 'May' END AS trip_month"
    )
    df = spark.range(800, numPartitions=8).selectExpr(
        "id", "1D AS base_passenger_fare", month_expr
    )
    df.write.partitionBy("trip_month").parquet(str(tmp_path / "dataset"))
    return df


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, tmp_path, scattered
):
    path = str(tmp_path / "dataset")
    june_files = list_parquet_files(tmp_path / "dataset/trip_month=June")

    report = collect_rows(
        compact_partitions(spark, path, max_files=3, rows_per_file=200)
    )

    expected = [
        ("June", 2, False, 2, 200, 200.0),
        ("May", 6, True, 2, 400, 400.0),
        (None, 6, True, 2, 200, 200.0),
    ]
    assert_same_rows([row[:4] + row[5:] for row in report], expected)
    assert all(max_rows < 0.7 * trips for *_, max_rows, trips, _ in report)
    assert_same_rows(spark.read.parquet(path), scattered)
    compacted_files = list_parquet_files(tmp_path)
    assert compact_partitions(spark, path, max_files=3).filter("rewritten").isEmpty()
    assert june_files < compacted_files == list_parquet_files(tmp_path)


def test_interrupted_compaction_recovers_on_next_run(
    spark, tmp_path, scattered, monkeypatch
):
    def fail_during_overwrite(*_):
        list_parquet_files(tmp_path / "dataset/trip_month=May").pop().unlink()
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(datasets, "write_partitioned", fail_during_overwrite)
        compact_partitions(spark, str(tmp_path / "dataset"), max_files=3)

    compact_partitions(spark, str(tmp_path / "dataset"), max_files=3)

    assert_same_rows(spark.read.parquet(str(tmp_path / "dataset")), scattered)
    assert len(list_parquet_files(tmp_path / "dataset/trip_month=May")) == 1
