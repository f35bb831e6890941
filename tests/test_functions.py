"""Tests for column expressions against plain Python. Inputs are synthetic, and most are intentionally malformed."""

from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from ridemill.functions.storage import safe_partition_value
from ridemill.functions.text_values import csv_fields, parse_as
from ridemill.functions.times import (
    HOUR,
    from_micros,
    time_bucket,
    to_micros,
    year_month,
)
from tests.builders import make_df
from tests.comparison import collect_rows


def split_csv_reference(line):
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "bare" if state in ("start", "bare") else "quoted"
    return None if state == "quoted" else fields


def test_csv_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",\\😀', repeat=length)
    ]
    fields_df = make_df(spark, "line", zip(lines)).select(
        "line", csv_fields(F.col("line"))
    )
    assert dict(collect_rows(fields_df)) == {
        line: split_csv_reference(line) for line in lines
    }


def try_parse_timestamp(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_only_valid_timestamps_are_parsed(spark):
    dates = product(
        ["0000", "0001", "1900", "2000", "2022"],
        ["00", "02", "03", "04", "13"],
        ["00", "13", "29", "31"],
    )
    times = ["02:30:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60"]
    texts = [f"{'-'.join(date_parts)} {time}" for date_parts in dates for time in times]
    parsed_df = make_df(spark, "text", zip(texts)).select(
        "text", parse_as(F.col("text"), "timestamp_ntz")
    )
    assert dict(collect_rows(parsed_df)) == {
        text: try_parse_timestamp(text) for text in texts
    }


def test_timestamp_arithmetic_is_unaffected_by_dst_and_epoch_boundaries(spark):
    boundaries = [
        datetime(2022, 3, 13, 2),
        datetime(2022, 11, 6, 1),
        datetime(1970, 1, 1),
        datetime(1000, 2, 1),
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1, HOUR)
    ]
    micros = to_micros("time")

    result_df = make_df(spark, "time", zip(timestamps)).select(
        from_micros(micros),
        from_micros(time_bucket(micros, HOUR) * HOUR),
        year_month(F.col("time")),
    )

    assert collect_rows(result_df) == [
        (t, t.replace(minute=0, second=0, microsecond=0), f"{t:%Y-%m}")
        for t in timestamps
    ]


def test_unsafe_names_map_to_distinct_safe_partition_values(spark):
    unsafe_names = ["", "..", "_hidden", "a/b", "ü", "x" * 300, "line\n"]
    names_df = make_df(spark, "name", zip(["tripdata_2022-01.parquet", *unsafe_names]))

    safe_name, *digests = (
        value
        for (value,) in collect_rows(
            names_df.select(safe_partition_value(F.col("name")))
        )
    )

    assert safe_name == "tripdata_2022-01.parquet"
    assert len(
        {
            digest
            for digest in digests
            if digest.lstrip("-").isalnum() and len(digest) < 100
        }
    ) == len(unsafe_names)
