from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridemill.catalog import named_queries
from ridemill.cli import main
from tests.builders import TRIP_SCHEMA, make_trip, write_source_file
from tests.comparison import assert_same_rows


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_readme_documents_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in named_queries() if f"| `{name}` |" not in readme] == []


def test_land_process_load_and_verify_end_to_end(spark, tmp_path, capsys):
    source_table = pa.Table.from_pylist(
        [make_trip(), make_trip(tips=None)], TRIP_SCHEMA
    ).drop_columns("source_file")
    pq.write_table(source_table, tmp_path / "tripdata_2022-09.parquet")
    raw_args = ["--year", "2022", "--raw-root", str(tmp_path)]
    output_args = ["--output-root", str(tmp_path)]

    assert main(["land", *raw_args, "--deliveries", str(tmp_path)]) == 0
    assert main(["process", *raw_args, *output_args]) == 1
    assert "error: no complete data for jan, feb" in capsys.readouterr().err
    assert main(["process", *raw_args, *output_args, "--skip-missing"]) == 0
    assert main(["load", *output_args, "--table", "loaded_by_command"]) == 0
    assert (
        main(["verify", *raw_args, *output_args, "--table", "loaded_by_command"]) == 0
    )

    assert_same_rows(
        spark.table("loaded_by_command").select("trip_month", "tips"),
        [("September", 0.0)] * 2,
    )


def test_follow_processes_available_files_and_exits(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    report_dir = tmp_path / "report"
    source_dir.mkdir()
    pq.write_table(
        pa.Table.from_pylist([make_trip(3)], TRIP_SCHEMA), source_dir / "first.parquet"
    )
    path_args = [
        "--source",
        str(source_dir),
        "--output",
        str(report_dir),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]

    assert (
        main(["follow", "--stream", "market-share", "--year", "2022", *path_args]) == 0
    )

    assert_same_rows(
        spark.read.parquet(str(report_dir / "report=live")), [(3, "Uber", 1, 1.0)]
    )


def test_query_saves_result_as_parquet(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "market_share",
                "--tables",
                sample_dir,
                "--save",
                str(tmp_path / "shares"),
            ]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "shares")["service_name"].to_pylist()) == [
        "Lyft",
        "Others",
        "Uber",
    ]


def test_run_year_and_validate_accept_published_monthly_files(spark, tmp_path):
    write_source_file(
        tmp_path / "inbox/hv_tripdata_2022-01.parquet", make_trip(), make_trip()
    )
    write_source_file(
        tmp_path / "inbox/tripdata_2022-02.parquet",
        make_trip(pulocationid=9),
        airport_fee=pa.int32(),
    )
    downloads = {
        "source_file": [make_trip(1)["source_file"], make_trip(2)["source_file"]],
        "http_status": [200, 200],
    }
    pq.write_table(pa.table(downloads), tmp_path / "downloads")
    pq.write_table(pa.table({"locationid": [1, 2]}), tmp_path / "zones")

    def build_path_args(*options):
        return [
            f"--trips={tmp_path / 'inbox'}",
            *(f"--{option}={tmp_path / option}" for option in options),
        ]

    assert (
        main(
            [
                "run-year",
                "--year=2022",
                "--table=published",
                *build_path_args("downloads", "raw-root", "output-root"),
            ]
        )
        == 0
    )
    assert main(["validate", *build_path_args("zones", "output", "quarantine")]) == 0

    assert_same_rows(
        spark.table("published").select("trip_month"),
        [("January",), ("January",), ("Febuary",)],
    )
    assert (
        pq.read_table(tmp_path / "output")["source_file"].to_pylist()
        == [make_trip(1)["source_file"]] * 2
    )
    assert pq.read_table(tmp_path / "quarantine")["source_file"].to_pylist() == [
        make_trip(2)["source_file"]
    ]
