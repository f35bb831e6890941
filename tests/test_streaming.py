"""Test that each stream matches its batch definition with out-of-order micro-batches and a crash restart."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridemill.definitions import sql_definition
from ridemill.schema import DELIVERED_SCHEMA, RESENT_SCHEMA
from ridemill.sources.parquet import read_dataset
from ridemill.streaming import dashboard, ingest, queries, turnaround, zone_activity
from ridemill.streaming.runtime import read_file_stream
from tests.builders import (
    TRIP_SCHEMA,
    at,
    list_parquet_files,
    make_trip,
    write_source_file,
)
from tests.comparison import assert_matches_sql, assert_same_rows


class StreamFeeder:
    """Split a table into two input files and run a streaming query after writing each one."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        (folder / "inbox").mkdir()

    def arrivals(self, schema=DELIVERED_SCHEMA):
        return read_file_stream(
            self.spark, str(self.folder / "inbox"), schema, files_per_batch=1
        )

    def run(self, start_query, table="trips", schema=DELIVERED_SCHEMA):
        rows = pq.read_table(f"{self.data_dir}/{table}.parquet")
        shuffled_indices = random.Random(6).sample(range(len(rows)), len(rows))
        for batch_id in range(2):
            pq.write_table(
                rows.take(shuffled_indices[batch_id::2]),
                self.folder / f"inbox/{batch_id}.parquet",
            )
            start_query(
                self.arrivals(schema), self.output, self.checkpoint
            ).awaitTermination()
        # Simulate a crash between writing the last batch and committing it, so the restart replays that batch.
        for commit_file in (self.folder / "checkpoint/commits").glob("*1*"):
            commit_file.unlink()
        restarted_query = start_query(
            self.arrivals(schema), self.output, self.checkpoint
        )
        restarted_query.awaitTermination()
        assert restarted_query.lastProgress["batchId"] == 1

    def assert_ends_as(self, query, actual_df):
        assert_matches_sql(actual_df, self.data_dir, sql_definition(query))


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamFeeder(spark, awkward_dir, tmp_path)


def test_cleaned_trips_are_appended_exactly_once(spark, feed):
    def start_query(stream_df, *paths):
        return ingest.append_by_month(ingest.clean_trip_stream(stream_df, 2022), *paths)

    feed.run(start_query)
    output_files = list_parquet_files(feed.folder / "output")
    start_query(feed.arrivals(), feed.output, feed.checkpoint).awaitTermination()

    assert list_parquet_files(feed.folder / "output") == output_files
    assert all(file.parent.name.startswith("trip_month=") for file in output_files)
    feed.assert_ends_as(
        queries.stream_clean_deliveries, spark.read.parquet(feed.output)
    )


def test_late_trips_are_routed_to_side_output_exactly_once(spark, feed):
    feed.run(lambda stream_df, *paths: ingest.route_late_trips(stream_df, 2022, *paths))
    feed.assert_ends_as(
        queries.stream_late_trip_routing, ingest.count_routed_trips(spark, feed.output)
    )


def test_trips_are_deduplicated_across_batches(spark, feed):
    conf_before = spark.conf.getAll
    feed.run(ingest.pass_new_trips)
    feed.assert_ends_as(
        queries.stream_dedupe_trips, ingest.read_emitted_trips(spark, feed.output)
    )
    assert spark.conf.getAll == conf_before


def test_polling_stream_processes_files_on_arrival(spark, feed):
    query = dashboard.keep_market_share(
        feed.arrivals(), 2022, feed.output, feed.checkpoint, "100 milliseconds"
    )
    try:
        for licence, expected in [
            ("HV0003", [("Uber", 1.0)]),
            ("HV0005", [("Uber", 0.5), ("Lyft", 0.5)]),
        ]:
            # Write outside the input folder and hard-link the file in, so the stream never reads a partial file.
            pq.write_table(
                pa.Table.from_pylist(
                    [make_trip(hvfhs_license_num=licence)], TRIP_SCHEMA
                ),
                feed.folder / licence,
            )
            (feed.folder / f"inbox/{licence}.parquet").hardlink_to(
                feed.folder / licence
            )
            # Wait twice: the first call can return on a trigger that listed the folder just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(
                spark.read.parquet(feed.output).select(
                    "service_name", "share_of_month"
                ),
                expected,
            )
    finally:
        query.stop()


def test_new_checkpoint_with_existing_output_raises(spark, feed):
    spark.range(1).write.parquet(feed.output)
    with pytest.raises(FileExistsError, match="output"):
        ingest.pass_new_trips(feed.arrivals(), feed.output, feed.checkpoint)


def test_only_latest_publication_is_kept(spark, feed):
    feed.run(dashboard.keep_latest_publication, "resent_trips", RESENT_SCHEMA)
    output_df = read_dataset(spark, feed.output, dashboard.PUBLICATION_SCHEMA)
    feed.assert_ends_as(queries.stream_latest_publication, output_df)


def test_late_trips_update_demand_windows(spark, feed):
    feed.run(zone_activity.keep_demand_windows)
    output_df = read_dataset(spark, feed.output, zone_activity.WINDOW_SCHEMA)
    feed.assert_ends_as(queries.stream_zone_demand_windows, output_df)


def test_late_trips_merge_into_busy_sessions(spark, feed):
    feed.run(zone_activity.keep_pickup_slots)
    feed.assert_ends_as(
        queries.stream_zone_busy_spells,
        zone_activity.read_busy_sessions(spark, feed.output),
    )


def test_dropoffs_match_pickups_across_batches(spark, feed):
    feed.run(turnaround.keep_turnarounds)
    feed.assert_ends_as(
        queries.stream_dropoff_next_pickup,
        turnaround.read_turnarounds(spark, feed.output),
    )


def test_raw_source_files_are_fully_ingested_across_restarts(spark, feed):
    for name in (
        "tripdata_2022-01.parquet",
        "hv_tripdata_2022-02.parquet",
        "hv_tripdata_2022-02.parquet.tmp",
    ):
        write_source_file(feed.folder / "inbox" / name, make_trip(), make_trip())
        cleaned_df = ingest.clean_trip_stream(feed.arrivals(), 2022)
        ingest.append_by_month(
            cleaned_df, feed.output, feed.checkpoint
        ).awaitTermination()

    expected = [
        ("tripdata_2022-01.parquet", "January"),
        ("tripdata_2022-02.parquet", "Febuary"),
    ] * 2
    assert_same_rows(
        spark.read.parquet(feed.output).select("source_file", "trip_month"), expected
    )


def test_turnaround_batch_reads_only_affected_day_partitions(spark, feed):
    def write_trip_file(name, day, offset, duration=600, **overrides):
        times = {
            "pickup_datetime": at(day * 86400 + offset),
            "dropoff_datetime": at(day * 86400 + offset + duration),
        }
        write_source_file(
            feed.folder / f"inbox/{name}.parquet", make_trip(**times, **overrides)
        )

    for day in range(4):
        write_trip_file(day, day, 0)
    turnaround.keep_turnarounds(
        feed.arrivals(), feed.output, feed.checkpoint
    ).awaitTermination()
    # Corrupt the state files for every day but the first, so the next batch fails if it reads them.
    other_day_files = [
        file
        for file in list_parquet_files(feed.folder / "checkpoint")
        if "day=2022-01-10" not in file.parts
    ]
    assert len(other_day_files) == 3
    for file in other_day_files:
        file.write_bytes(b"not Parquet")

    write_trip_file("late", 0, 660, pulocationid=2, dolocationid=3)
    write_trip_file("unusable", 1, 0, duration=0)
    turnaround.keep_turnarounds(
        feed.arrivals(), feed.output, feed.checkpoint
    ).awaitTermination()

    expected = [(2, "Uber", 4, 1, 60.0), (3, "Uber", 1, 0, None)]
    assert_same_rows(turnaround.read_turnarounds(spark, feed.output), expected)
