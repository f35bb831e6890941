"""Type inference and Parquet conversion for CSV deliveries.

The input has one row per line (`source_file`, `line_no`, `line_text`), as returned by `read_lines`.
Column order varies between files, so each line is parsed using its own file's header. Headers are
joined to the lines to avoid collecting a whole file in a single task.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.concurrency import run_concurrently
from ridemill.filesystem import Location, join
from ridemill.functions.text_values import csv_fields, parse_as
from ridemill.schema import FLAGS, LICENCE, MEASURES, TIMESTAMPS, TRIP_TYPES, quoted
from ridemill.scratch import materialize
from ridemill.sinks.datasets import get_partition_values
from ridemill.sinks.staging import publish_staged, staging_folder
from ridemill.sources.csv_files import CSV_SUFFIX, PARQUET_SUFFIX
from ridemill.sources.parquet import read_dataset

CSV_TYPES = {
    **{name: TRIP_TYPES[name] for name in (LICENCE, *TIMESTAMPS, *MEASURES, *FLAGS)},
    "remark": "string",
}

_REJECTED_COLUMNS = ("source_file", "line_no", "line_text", "fault")
_MAX_STEM_LENGTH = 200


def parse_lines(lines: DataFrame, types: Mapping[str, str] = CSV_TYPES) -> DataFrame:
    """Parse the data lines of `.csv` files into typed columns, recording any parse error in `fault`.

    Empty fields and columns missing from the header are null. Duplicate header names use the first occurrence.
    """
    positions = F.transform(
        F.lit(list(types)), lambda name: F.array_position("names", name).cast("int") - 1
    )
    layouts_df = _parse_headers(lines).select(
        "source_file", F.array_size("names").alias("_width"), positions.alias("_at")
    )
    selected_fields = F.expr(
        "transform(_at, position -> nullif(get(_fields, position), ''))"
    )
    raw_values = {name: F.get("_texts", index) for index, name in enumerate(types)}
    typed_df = (
        _parse_data_lines(lines)
        .join(materialize(layouts_df), "source_file", "left")
        .withColumn("_texts", selected_fields)
        .withColumns(
            {name: parse_as(raw_values[name], dtype) for name, dtype in types.items()}
        )
    )

    parse_error = (
        F.when(F.isnull("_width"), "no readable header")
        .when(F.isnull("_fields"), "broken quoting")
        .when(F.expr("array_size(_fields) != _width"), "wrong number of fields")
    )
    for name, dtype in types.items():
        if dtype != "string":
            parse_error = parse_error.when(
                raw_values[name].isNotNull() & F.isnull(quoted(name)),
                f"{name} is no {dtype}",
            )
    return typed_df.withColumn("fault", parse_error).selectExpr(
        "source_file", "line_no", "line_text", "fault", *map(quoted, types)
    )


def convert_csv(
    lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    types: Mapping[str, str] = CSV_TYPES,
    files: Iterable[str] | None = None,
) -> DataFrame:
    """Convert each `NAME.csv` to `<output_path>/NAME.parquet` and return all rows in the output folder.

    Malformed lines are quarantined verbatim in `<quarantine_path>/file=NAME.parquet`. Both outputs of each
    input file are overwritten, even if the result is empty; outputs of other files are preserved. Pass the
    input file names as `files` so that empty files also get an output. It defaults to the files in `lines`.
    """
    spark = lines.sparkSession
    file_names = (
        get_partition_values(_filter_csv_lines(lines), "source_file")
        if files is None
        else files
    )
    file_names = [name for name in file_names if name.endswith(CSV_SUFFIX)]
    parsed_df = parse_lines(lines, types)
    accepted_schema = parsed_df.select("source_file", *map(quoted, types)).schema
    rejected_schema = parsed_df.select(*_REJECTED_COLUMNS).schema

    with staging_folder(spark, output_path) as output_staging, staging_folder(
        spark, quarantine_path
    ) as quarantine_staging:
        # Write accepted and rejected lines in one pass. Rejected lines are serialized as JSON in `source_file`,
        # so the files of accepted lines have no extra columns and can be published without a rewrite.
        parsed_df.select(
            F.nvl2(
                "fault", F.to_json(F.struct(*_REJECTED_COLUMNS)), "source_file"
            ).alias("source_file"),
            *map(quoted, types),
            F.isnull("fault").alias("accepted"),
            F.sha2("source_file", 256).alias("file_key"),
        ).write.partitionBy("accepted", "file_key").parquet(output_staging)
        staged_df = read_dataset(
            spark,
            output_staging,
            "source_file string, accepted boolean, file_key string",
        )
        rejected_fields = F.inline(F.array(F.from_json("source_file", rejected_schema)))
        rejected_df = staged_df.filter("NOT accepted").select(
            rejected_fields, "file_key"
        )
        rejected_df.hint("rebalance", "file_key").write.partitionBy("file_key").parquet(
            quarantine_staging
        )

        def publish_outputs(csv_name: str) -> None:
            folder = f"file_key={hashlib.sha256(csv_name.encode()).hexdigest()}"
            output_name = get_output_name(csv_name)
            publish_staged(
                spark,
                join(output_staging, "accepted=true", folder),
                join(output_path, output_name),
                accepted_schema,
            )
            rejects_src = join(quarantine_staging, folder)
            rejects_dest = join(quarantine_path, f"file={output_name}")
            if (
                Location(spark, rejects_src).exists()
                or Location(spark, rejects_dest).exists()
            ):
                publish_staged(spark, rejects_src, rejects_dest, rejected_schema)

        run_concurrently(spark, publish_outputs, file_names)
    Location(spark, output_path).make_folder()
    return spark.read.schema(accepted_schema).parquet(
        output_path, recursiveFileLookup=True
    )


def get_output_name(csv_name: str) -> str:
    """Map `NAME.csv` to `NAME.parquet`, percent-encoding path-unsafe characters and prefixes Spark treats as hidden."""
    stem = quote(csv_name.removesuffix(CSV_SUFFIX), safe=" +()")
    stem = re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", stem)
    if not 0 < len(stem) <= _MAX_STEM_LENGTH:
        stem = f"{stem[:_MAX_STEM_LENGTH]}%-{hashlib.sha256(csv_name.encode()).hexdigest()[:32]}"
    return stem + PARQUET_SUFFIX


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Return the non-empty value count and narrowest compatible type for each column of each file.

    Repeated headers and lines that do not match the header's field count are ignored.
    """
    headers_df = materialize(_parse_headers(lines))
    is_valid_line = F.expr(
        "array_size(_fields) = array_size(names) AND line_text != header_text"
    )
    values_df = (
        _parse_data_lines(lines)
        .join(headers_df, "source_file")
        .select(
            "source_file",
            F.posexplode(F.when(is_valid_line, F.col("_fields"))).alias(
                "position", "value"
            ),
        )
    )
    type_stats_df = (
        values_df.filter("value != ''")
        .groupBy(
            "source_file",
            "position",
            _infer_narrowest_type(F.col("value")).alias("kind"),
        )
        .count()
        .groupBy("source_file", "position")
        .agg(
            F.sum("count").alias("filled_values"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )
    columns_df = headers_df.select(
        "source_file", F.posexplode("names").alias("position", "column_name")
    )
    return columns_df.join(
        type_stats_df, ["source_file", "position"], "left"
    ).selectExpr(
        "source_file",
        "position + 1 AS column_no",
        "column_name",
        "coalesce(filled_values, 0) AS filled_values",
        """CASE WHEN kinds IS NULL THEN 'empty'
                WHEN size(kinds) = 1 THEN kinds[0]
                WHEN kinds = array('bigint', 'double') THEN 'double'
                ELSE 'string' END AS inferred_type""",
    )


def _infer_narrowest_type(value: Column) -> Column:
    return (
        F.when(parse_as(value, "bigint").isNotNull(), "bigint")
        .when(parse_as(value, "double").isNotNull(), "double")
        .when(parse_as(value, "timestamp_ntz").isNotNull(), "timestamp")
        .otherwise("string")
    )


def _filter_csv_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("source_file").endswith(CSV_SUFFIX))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return one header row per non-empty file; `names` is null if the header has malformed quoting."""
    return (
        _filter_csv_lines(lines)
        .filter("line_no = 1")
        .select(
            "source_file",
            F.col("line_text").alias("header_text"),
            csv_fields(F.col("line_text")).alias("names"),
        )
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    return (
        _filter_csv_lines(lines)
        .filter("line_no > 1")
        .withColumn("_fields", csv_fields(F.col("line_text")))
    )
