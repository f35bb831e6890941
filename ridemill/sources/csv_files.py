"""Read CSV files as numbered lines for strict parsing, or convert them directly to Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.schema import quoted
from ridemill.scratch import materialize, new_scratch_folder

CSV_SUFFIX = ".csv"
PARQUET_SUFFIX = ".parquet"

# Timestamps have no time zone, and integer width should not depend on the values in a single file.
_STORAGE_TYPE_OVERRIDES = {"timestamp": "timestamp_ntz", "int": "bigint"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}
_FIELD_PATTERN = '(?>"[^"]*+(?:""[^"]*+)*+"|[^",\r]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def read_lines(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """Read a folder's files ending in `suffix` as `source_file`, `line_no` (1-based) and `line_text`.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the
    line counts of the file's preceding splits, which avoids sorting or shuffling them.
    """
    lines_df = spark.read.text(path, pathGlobFilter=f"*{suffix}").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _serial",
        "value AS line_text",
    )
    # Materialize once: split boundaries depend on the cluster size, which can change between scans.
    lines_df = materialize(lines_df)
    cumulative_window = (
        Window.partitionBy("source_file")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        lines_df.groupBy("source_file", "_split")
        .agg(F.expr("count(1) AS _rows"), F.expr("min(_serial) AS _first"))
        .withColumn(
            "_offset",
            F.sum("_rows").over(cumulative_window) - F.expr("_rows + _first - 1"),
        )
    )
    return lines_df.join(materialize(offsets_df), ["source_file", "_split"]).selectExpr(
        "source_file", "_serial + _offset AS line_no", "line_text"
    )


class UnclosedQuoteError(ValueError):
    """Raised when a CSV line ends inside a quoted field."""


def csv_to_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    mode: str = "errorifexists",
    multiline: bool = False,
) -> str | None:
    """Convert a well-formed CSV with a header to Parquet in the same folder, and return the output path.

    Accepts any columns. Types are inferred from all values unless `schema` is given, and empty fields
    become null. Paths without a `.csv` suffix are skipped and return None. A malformed line fails the
    job; see `ridemill.plans.csv_deliveries` for deliveries that contain malformed lines.

    Line breaks in quoted fields require `multiline`; otherwise `UnclosedQuoteError` is raised before
    anything is written. In both modes a task reads at most about `spark.sql.files.maxPartitionBytes`,
    because large multiline files are first split at record boundaries into scratch storage. Reading
    falls back to one task per file only if quotes or carriage returns violate RFC 4180.
    """
    if not path.endswith(CSV_SUFFIX):
        return None
    if not multiline:
        unclosed_line = (
            spark.read.text(path)
            .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
            .first()
        )
        if unclosed_line:
            raise UnclosedQuoteError(
                f"{path} needs multiline=True or is broken at: {unclosed_line.value[:200]}"
            )
    multiline = multiline and not _has_one_record_per_line(spark, path)
    source_path = _split_at_record_boundaries(spark, path) if multiline else path
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline)
    if schema is None:
        inferred_types = reader.csv(source_path, inferSchema=True).dtypes
        schema = ", ".join(
            f"{quoted(name)} {_STORAGE_TYPE_OVERRIDES.get(dtype, dtype)}"
            for name, dtype in inferred_types
        )
    target_path = path.removesuffix(CSV_SUFFIX) + PARQUET_SUFFIX
    reader.csv(source_path, schema=schema).write.mode(mode).parquet(target_path)
    return target_path


def _has_one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Check whether line-based parsing, which skips whitespace-only records, would read every record."""
    line = F.col("value")
    is_partial_record = line.contains('"') & ~line.rlike(_RECORD_PATTERN)
    return (
        spark.read.text(path)
        .filter(is_partial_record | line.rlike(r"\A[\x00- ]++\z"))
        .isEmpty()
    )


def _split_at_record_boundaries(spark: SparkSession, path: str) -> str:
    """Rewrite the CSV as one file per input split, each with a header, and return the output folder.

    Returns `path` unchanged if splitting is unnecessary or unsafe.

    A line starts inside a quoted field if the preceding lines contain an odd number of quotes. Quotes are
    counted per split and accumulated across the file's splits, so no task has to read a whole file.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if text_df.filter("_metadata.file_block_start > 0").isEmpty():
        return path
    partition_cols = [quoted(name) for name in text_df.columns[1:]]
    lines_df = materialize(
        text_df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _serial",
            "regexp_count(value, '\"') AS _quotes",
        )
    )
    splits_df = materialize(_find_split_boundaries(lines_df, partition_cols))
    lines_df = lines_df.join(splits_df.drop(*text_df.columns[1:]), ["_file", "_split"])
    if not _is_strictly_quoted(lines_df):
        return path

    data_cols = [
        name
        for name in spark.read.csv(path, **_CSV_OPTIONS, multiLine=True).columns
        if quoted(name) not in partition_cols
    ]
    header = F.lit(",".join('"' + name.replace('"', '""') + '"' for name in data_cols))
    headers_df = splits_df.filter("_split > 0 AND _cut IS NOT NULL").select(
        "_piece",
        F.lit(-1),
        F.lit(-1),
        F.concat(header, F.when(F.col("_crlf"), "\r").otherwise("")),
        *partition_cols,
    )
    chunk_id_expr = "if(_serial >= _cut, _piece, _earlier_piece) AS _piece"
    chunks_df = (
        lines_df.selectExpr(
            chunk_id_expr, "_split", "_serial", "value", *partition_cols
        )
        .union(headers_df)
        .repartitionById(splits_df.count(), "_piece")
        .sortWithinPartitions(*partition_cols, "_split", "_serial")
    )
    target_path = new_scratch_folder(spark, "csv-pieces")
    # Disable any session-level maxRecordsPerFile, which could split a chunk in the middle of a record.
    chunks_df.select("value", *partition_cols).write.partitionBy(
        *text_df.columns[1:]
    ).option("maxRecordsPerFile", 0).text(target_path)
    return target_path


def _find_split_boundaries(lines_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Find the line (`_cut`) where each split's output chunk (`_piece`) starts, or null if no record starts in it.

    Lines before `_cut` continue a record from the previous chunk (`_earlier_piece`).
    """
    preceding_window = (
        Window.partitionBy("_file")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_record_expr = "CASE WHEN _carried % 2 = 0 THEN _first WHEN _first_odd < _last THEN _first_odd + 1 END"
    return (
        lines_df.groupBy("_file", "_split", *partition_cols)
        .agg(
            F.expr("sum(_quotes) AS _quotes"),
            F.expr("min(_serial) AS _first"),
            F.expr("max(_serial) AS _last"),
            F.expr("min(_serial) FILTER (WHERE _quotes % 2 = 1) AS _first_odd"),
            F.min_by(F.col("value").endswith("\r"), "_serial").alias("_crlf"),
        )
        .withColumn("_carried", _count_quotes(preceding_window))
        .withColumn(
            "_crlf", F.coalesce(F.first("_crlf").over(preceding_window), "_crlf")
        )
        .withColumn("_cut", F.expr(first_record_expr))
        .withColumn(
            "_piece", F.row_number().over(Window.orderBy("_file", "_split")) - 1
        )
        .withColumn(
            "_earlier_piece",
            F.max(F.expr("if(_cut IS NULL, NULL, _piece)")).over(preceding_window),
        )
        .drop("_quotes")
    )


def _is_strictly_quoted(lines_df: DataFrame) -> bool:
    """Check whether quotes and line feeds alone determine the record boundaries.

    A quote inside an unquoted field does not open a quoted field, so it invalidates the quote count.
    """
    preceding_window = (
        Window.partitionBy("_file", "_split")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    balanced_line = F.expr(
        "repeat('\"', _inside) || value || repeat('\"', (_inside + _quotes) % 2)"
    )
    return (
        lines_df.filter(F.col("value").rlike(r'"|\r(?!\z)'))
        .withColumn(
            "_inside",
            ((F.col("_carried") + _count_quotes(preceding_window)) % 2).cast("int"),
        )
        .filter(~balanced_line.rlike(_RECORD_PATTERN))
        .isEmpty()
    )


def _count_quotes(window: WindowSpec) -> Column:
    return F.coalesce(F.sum("_quotes").over(window), F.lit(0))
