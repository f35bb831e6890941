import math
import shutil
from datetime import datetime

import pytest

from ridemill.plans.processing import process_deliveries
from ridemill.plans.reconciliation import reconcile_publications
from ridemill.plans.republication import (
    publication_totals,
    read_stored_trips,
    replace_resent_months,
    init_trip_table,
    upsert_publications,
)
from ridemill.plans.restatement import (
    HistoryConflictError,
    market_share_versions,
    record_versions,
)
from ridemill.scratch import new_scratch_table
from ridemill.sinks import datasets
from tests.builders import (
    list_parquet_files,
    make_resent_trips_df,
    make_trip,
    make_trips_df,
)
from tests.comparison import assert_same_rows

SPRING = datetime(2023, 3, 12, 2, 30)
SUMMER = datetime(2023, 7, 1, 0, 0, 0, 5)

ORIGINAL_TRIPS = [
    make_trip(1),
    make_trip(2, pulocationid=None),
    make_trip(2, pulocationid=None),
    make_trip(2, pulocationid=5),
]
FIRST_RESENT_BATCH = [
    make_trip(2, pulocationid=None, tips=1.0, published_at=SPRING),
    make_trip(2, pulocationid=7, published_at=SPRING),
]
SECOND_RESENT_BATCH = [
    make_trip(2, pulocationid=None, tips=2.0, published_at=SUMMER)
] * 3
EXPECTED_MERGED_ROWS = [
    (1, 0.0, None),
    (5, 0.0, None),
    (7, 0.0, SPRING),
    *[(None, 2.0, SUMMER)] * 3,
]


def read_stored_tips(spark, path):
    return read_stored_trips(spark, path).select("pulocationid", "tips", "published_at")


def test_only_months_with_a_newer_publication_are_replaced(spark, tmp_path):
    process_deliveries(make_trips_df(spark, *ORIGINAL_TRIPS), 2022, tmp_path, [1, 2])
    january_files = list_parquet_files(tmp_path / "trips_data/jan")
    resent_df = make_resent_trips_df(
        spark,
        *FIRST_RESENT_BATCH,
        *SECOND_RESENT_BATCH,
        make_trip(5, published_at=SPRING)
    )

    assert replace_resent_months(resent_df, 2022, tmp_path) == [2, 5]
    assert replace_resent_months(resent_df, 2022, tmp_path) == []
    assert (
        replace_resent_months(
            make_resent_trips_df(spark, *FIRST_RESENT_BATCH), 2022, tmp_path
        )
        == []
    )

    assert list_parquet_files(tmp_path / "trips_data/jan") == january_files
    totals = publication_totals(spark, tmp_path).select(
        "month_no", "published_at", "trips"
    )
    assert_same_rows(totals, [(1, None, 1), (2, SUMMER, 3), (5, SPRING, 1)])


@pytest.mark.parametrize(
    "order",
    [
        [FIRST_RESENT_BATCH, SECOND_RESENT_BATCH],
        [SECOND_RESENT_BATCH, FIRST_RESENT_BATCH, SECOND_RESENT_BATCH],
    ],
    ids=["in order", "reversed and repeated"],
)
def test_upsert_publications_is_order_independent(spark, tmp_path, order):
    init_trip_table(make_trips_df(spark, *ORIGINAL_TRIPS), str(tmp_path))
    january_files = list_parquet_files(tmp_path / "delivery=tripdata_2022-01.parquet")

    for publication in order:
        upsert_publications(make_resent_trips_df(spark, *publication), str(tmp_path))

    assert_same_rows(read_stored_tips(spark, str(tmp_path)), EXPECTED_MERGED_ROWS)
    assert january_files and january_files < list_parquet_files(tmp_path)
    assert not list_parquet_files(tmp_path / "_staging")


def test_upsert_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    init_trip_table(make_trips_df(spark, *ORIGINAL_TRIPS), str(tmp_path))
    resent_df = make_resent_trips_df(spark, *FIRST_RESENT_BATCH, *SECOND_RESENT_BATCH)

    def fail_during_overwrite(*_):
        shutil.rmtree(tmp_path / "delivery=tripdata_2022-02.parquet")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(datasets, "write_partitioned", fail_during_overwrite)
        upsert_publications(resent_df, str(tmp_path))
    upsert_publications(resent_df, str(tmp_path))

    assert_same_rows(read_stored_tips(spark, str(tmp_path)), EXPECTED_MERGED_ROWS)


def test_reconciliation_writes_each_unmatched_row(spark, tmp_path):
    old_df = make_trips_df(spark, *[make_trip(tips=math.nan)] * 3, make_trip(tips=None))
    new_df = make_resent_trips_df(
        spark,
        make_trip(tips=math.nan, published_at=SPRING),
        make_trip(tips=0.0, published_at=SPRING),
    )

    summary = reconcile_publications(old_df, new_df, str(tmp_path))

    assert_same_rows(summary.drop("source_file"), [(SPRING, 4, 2, 1, 3, 1, 40.0, 20.0)])
    changes = spark.read.parquet(str(tmp_path)).select("change", "tips")
    assert_same_rows(
        changes,
        [
            ("removed", math.nan),
            ("removed", math.nan),
            ("removed", None),
            ("added", 0.0),
        ],
    )


def test_version_history_is_append_only(spark, tmp_path):
    table = new_scratch_table(spark, "history")[0]
    trips = make_trips_df(spark, *ORIGINAL_TRIPS)

    def record_history(*resent):
        return record_versions(
            market_share_versions(trips, make_resent_trips_df(spark, *resent), 2022),
            table,
            str(tmp_path),
        )

    record_history(*FIRST_RESENT_BATCH)
    files_before = list_parquet_files(tmp_path)
    history = record_history(*FIRST_RESENT_BATCH, *SECOND_RESENT_BATCH)

    assert files_before < list_parquet_files(tmp_path)
    with pytest.raises(HistoryConflictError, match="version 1"):
        record_history(
            *FIRST_RESENT_BATCH,
            *SECOND_RESENT_BATCH,
            make_trip(1, published_at=datetime(2023, 1, 1))
        )
    uber_history = history.filter("service_name = 'Uber'").select(
        "version_no", "as_of", "trips", "trips_change"
    )
    assert_same_rows(
        uber_history, [(0, None, 4, None), (1, SPRING, 3, -1), (2, SUMMER, 4, 1)]
    )
