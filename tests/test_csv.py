"""Tests for CSV ingestion. All input is synthetic, and some of it is intentionally malformed."""

import csv
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ridemill.plans.csv_deliveries import CSV_TYPES, convert_csv
from ridemill.sources.csv_files import UnclosedQuoteError, csv_to_parquet, read_lines
from tests.builders import list_parquet_files, make_df, session_settings
from tests.comparison import assert_same_rows


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    files = {
        "a b+c%.csv": [f"line {i}" * (i % 7) for i in range(1, 400)],
        "short.txt": ["x", "", "ü"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", "utf-8")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path))

    assert_same_rows(
        lines,
        [
            (name, line_no, text)
            for name, texts in files.items()
            for line_no, text in enumerate(texts, 1)
        ],
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    quarantine_dir = tmp_path / "quarantine"
    source_dir.mkdir()
    (source_dir / "a.csv").write_text(
        'tips,remark\n1.5,"x, ""y"""\nlots,z\n2,"open\n3\n'
    )
    (source_dir / "b.csv").write_text("remark,unknown,tips\n,?,-2\n")
    (source_dir / "c.csv").write_text('"tips\n1\n')
    (source_dir / "d.CSV").write_text("tips\n1\n")

    converted_df = convert_csv(
        read_lines(spark, str(source_dir)), str(output_dir), str(quarantine_dir)
    )

    expected = [("a.csv", 1.5, 'x, "y"', None), ("b.csv", -2.0, None, None)]
    assert_same_rows(
        converted_df.select("source_file", "tips", "remark", "tolls"), expected
    )
    assert {file.parent.name for file in list_parquet_files(output_dir)} == {
        "a.parquet",
        "b.parquet",
        "c.parquet",
    }
    assert_same_rows(
        spark.read.parquet(str(quarantine_dir)).drop("file"),
        [
            ("a.csv", 3, "lots,z", "tips is no double"),
            ("a.csv", 4, '2,"open', "broken quoting"),
            ("a.csv", 5, "3", "wrong number of fields"),
            ("c.csv", 2, "1", "no readable header"),
        ],
    )


def test_csv_to_parquet_infers_schema_and_writes_next_to_source(spark, tmp_path):
    (tmp_path / "x.csv").write_text(
        'n,when,note\n1,2022-03-13 02:30:00,"a ""b"""\n,,\n'
    )

    output_path = csv_to_parquet(spark, str(tmp_path / "x.csv"))

    assert output_path == str(tmp_path / "x.parquet")
    converted_df = spark.read.parquet(output_path)
    assert converted_df.dtypes == [
        ("n", "bigint"),
        ("when", "timestamp_ntz"),
        ("note", "string"),
    ]
    assert_same_rows(
        converted_df, [(1, datetime(2022, 3, 13, 2, 30), 'a "b"'), (None, None, None)]
    )
    assert csv_to_parquet(spark, str(tmp_path / "x.csv.bak")) is None


def test_quoted_newline_raises_unless_multiline_is_enabled(spark, tmp_path):
    (tmp_path / "x.csv").write_text('n,note\n1,"first\nsecond, third"\n')
    with pytest.raises(UnclosedQuoteError, match="first"):
        csv_to_parquet(spark, str(tmp_path / "x.csv"))
    output_path = csv_to_parquet(spark, str(tmp_path / "x.csv"), multiline=True)
    assert_same_rows(spark.read.parquet(output_path), [(1, "first\nsecond, third")])


def convert_in_splits(spark, path):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        return spark.read.parquet(csv_to_parquet(spark, str(path), multiline=True))


@pytest.mark.parametrize(
    ("note", "line_end"),
    [
        ('a "b", c', "\n"),
        ('a\n"b",\n\nü', "\n"),
        ("a\r\nb,\r", "\n"),
        ('\n"b",\n', "\r\n"),
    ],
)
def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path, note, line_end):
    rows = [
        (i, note * 300 if i == 200 else note if i % 3 else "plain") for i in range(400)
    ]
    with open(tmp_path / "x.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", 'the "note"'), *rows]
        )

    converted_df = convert_in_splits(spark, tmp_path / "x.csv")

    assert converted_df.dtypes == [("n", "bigint"), ('the "note"', "string")]
    assert_same_rows(converted_df, rows)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path / "x.parquet")
        )
        <= 100
    )


def test_split_files_preserve_partition_columns_and_blank_records(spark, tmp_path):
    for day in ("mon", "tue"):
        (tmp_path / "x.csv" / f"day={day}").mkdir(parents=True)
        (tmp_path / "x.csv" / f"day={day}" / "notes.csv").write_text(
            "note\n" + "word\n  \n" * 300
        )

    converted_df = convert_in_splits(spark, tmp_path / "x.csv")

    assert_same_rows(
        converted_df,
        [(note, day) for note in ("word", "  ") for day in ("mon", "tue")] * 300,
    )
    assert len(list_parquet_files(tmp_path / "x.parquet")) > 2


def test_unescaped_quote_does_not_cause_mid_record_split(spark, tmp_path):
    (tmp_path / "x.csv").write_text('n,note\n0,5"\n' + '1,"first\n2,second"\n' * 200)
    assert_same_rows(
        convert_in_splits(spark, tmp_path / "x.csv"),
        [(0, '5"'), *[(1, "first\n2,second")] * 200],
    )


def convert_csv_files(spark, base_dir, files):
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    paths = str(base_dir / "out"), str(base_dir / "quarantine")
    return convert_csv(
        make_df(spark, "source_file line_no line_text", lines), *paths, files=files
    )


def test_every_file_gets_output_with_full_schema_and_escaped_name(spark, tmp_path):
    files = {
        "dec 2021.csv": ["tips", "1"],
        "header.csv": ["tips"],
        "empty.csv": [],
        "_a/../ü*.csv": ["tips", "2", "x"],
    }

    converted_df = convert_csv_files(spark, tmp_path, files)

    assert_same_rows(
        converted_df.select("source_file", "tips"),
        [("dec 2021.csv", 1.0), ("_a/../ü*.csv", 2.0)],
    )
    columns_by_output = {
        file.parent.name: pq.read_schema(file).names
        for file in list_parquet_files(tmp_path / "out")
    }
    expected_names = (
        "dec 2021.parquet",
        "header.parquet",
        "empty.parquet",
        "%5Fa%2F..%2F%C3%BC%2A.parquet",
    )
    assert columns_by_output == dict.fromkeys(
        expected_names, ["source_file", *CSV_TYPES]
    )


def test_rerun_removes_stale_rows_and_preserves_other_files(spark, tmp_path):
    initial_files = {
        "mended.csv": ["tips", "x"],
        "spoiled.csv": ["tips", "1"],
        "other.csv": ["tips", "2", "y"],
    }
    convert_csv_files(spark, tmp_path, initial_files)

    converted_df = convert_csv_files(
        spark, tmp_path, {"mended.csv": ["tips", "3"], "spoiled.csv": ["tips", "z"]}
    )

    assert_same_rows(
        converted_df.select("source_file", "tips"),
        [("mended.csv", 3.0), ("other.csv", 2.0)],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("line_text"),
        [("y",), ("z",)],
    )
    assert {path.name for path in tmp_path.iterdir()} == {"out", "quarantine"}
