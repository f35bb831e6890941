"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridemill.catalog import named_queries
from ridemill.filesystem import Location
from ridemill.functions.months import MONTHS
from ridemill.plans import (
    backfill,
    compaction,
    csv_deliveries,
    landing,
    processing,
    republication,
    star_schema,
    validation,
    verification,
    warehouse,
    yearly_flow,
)
from ridemill.schema import DELIVERED_SCHEMA, RESENT_SCHEMA, MissingColumnsError
from ridemill.scratch import materialize, release_scratch
from ridemill.session import build_session
from ridemill.sinks.month_folders import MAX_FILES_PER_MONTH
from ridemill.sources.csv_files import CSV_SUFFIX, read_lines
from ridemill.sources.parquet import read_delivered, read_parquet
from ridemill.sources.raw_zone import MissingMonthsError
from ridemill.streaming import dashboard, ingest, turnaround, zone_activity
from ridemill.streaming.runtime import read_file_stream

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Each job takes the input stream, year, output path, checkpoint path and trigger interval.
_STREAMING_JOBS = {
    "clean": lambda df, year, *rest: ingest.append_by_month(
        ingest.clean_trip_stream(df, year), *rest
    ),
    "dedupe": lambda df, _year, *rest: ingest.pass_new_trips(df, *rest),
    "route-late": ingest.route_late_trips,
    "market-share": dashboard.keep_market_share,
    "publications": lambda df, _year, *rest: dashboard.keep_latest_publication(
        df, *rest
    ),
    "demand": lambda df, _year, *rest: zone_activity.keep_demand_windows(df, *rest),
    "spells": lambda df, _year, *rest: zone_activity.keep_pickup_slots(df, *rest),
    "turnarounds": lambda df, _year, *rest: turnaround.keep_turnarounds(df, *rest),
}

_OPTIONS = {
    "--year": {"type": int, "required": True},
    "--deliveries": {"required": True, "help": "folder of monthly Parquet files"},
    "--prefix": {"default": "", "help": "what precedes tripdata_ in the files' names"},
    "--trips": {
        "required": True,
        "help": "a monthly Parquet file, a folder of them, or their rows with source_file",
    },
    "--resent": {
        "required": True,
        "help": "Parquet rows of republished files, with source_file and published_at",
    },
    "--downloads": {"required": True, "help": "Parquet log of download attempts"},
    "--zones": {"required": True, "help": "Parquet zone lookup"},
    "--bases": {"required": True, "help": "Parquet register of dispatch bases"},
    "--load-no": {
        "type": int,
        "required": True,
        "help": "number of this load; repeating one replaces its facts",
    },
    "--processed-root": {"required": True, "help": "holds YEAR/trips_data/MONTH"},
    "--format": {"default": "parquet", "help": "format of the table, such as orc"},
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
        "help": "write option",
    },
    "--dataset": {"required": True, "help": "dataset partitioned by trip_month"},
    "--file-limit": {
        "type": int,
        "default": compaction.MAX_FILES_PER_PARTITION,
        "help": "files per partition",
    },
    "--raw-root": {"required": True, "help": "holds YEAR/raw/MONTH"},
    "--output-root": {
        "required": True,
        "help": "holds trips_data/MONTH; use one root per year",
    },
    "--months": {
        "type": int,
        "nargs": "+",
        "choices": MONTHS,
        "default": MONTHS,
        "metavar": "MONTH",
    },
    "--max-files": {
        "type": int,
        "default": MAX_FILES_PER_MONTH,
        "help": "files per month; 0 lifts the limit",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the months that an earlier run finished",
    },
    "--skip-missing": {
        "action": "store_true",
        "help": "warn of missing months and go on",
    },
    "--table": {"required": True, "help": "name of the warehouse table"},
    "--table-path": {
        "help": "where the table's files go; by default the catalog decides"
    },
    "--source": {"required": True, "help": "folder in which the files arrive"},
    "--output": {"required": True, "help": "dataset to write"},
    "--quarantine": {"required": True, "help": "dataset for what is rejected"},
    "--stream": {
        "choices": _STREAMING_JOBS,
        "default": "clean",
        "help": "which streaming job to run",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--interval": {
        "help": "keep polling this often, such as '1 minute'; by default stop when caught up"
    },
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--save": {
        "help": "write the whole result to this new Parquet folder in place of printing it"
    },
}


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a year's monthly files into the raw zone."""
    landed = landing.land_files(
        spark, args.year, args.deliveries, args.raw_root, args.prefix
    )
    return landing.landing_report(spark, args.year, args.raw_root, landed).orderBy(
        "month_no"
    )


def _process(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean raw trips and write one directory per month."""
    processing.process_year(
        spark,
        args.year,
        args.raw_root,
        args.output_root,
        args.months,
        max_files=args.max_files or None,
        resume=args.resume,
        skip_missing=args.skip_missing,
    )
    return processing.progress_report(spark, args.output_root).orderBy("month_no")


def _partition(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a year of raw trips and write one dataset partitioned by pickup month."""
    trips = processing.build_partitioned_trips(
        spark, args.year, args.raw_root, args.output, skip_missing=args.skip_missing
    )
    return warehouse.control_totals(trips)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the processed months into a warehouse table clustered by month."""
    table = warehouse.load_warehouse(
        spark,
        args.output_root,
        args.table,
        args.table_path,
        table_format=args.format,
        options=dict(args.option),
    )
    return warehouse.control_totals(table)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest, clean and load every monthly file in a directory, across all years."""
    backfill.backfill(
        spark,
        args.deliveries,
        args.prefix,
        args.raw_root,
        args.processed_root,
        args.table,
        args.table_path,
    )
    return backfill.totals_by_year(spark.table(args.table)).orderBy(
        "trip_year", "month_no", "service_name"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the partitions of a dataset that exceed the file limit."""
    return compaction.compact_partitions(spark, args.dataset, args.file_limit)


def _load_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load trips into a fact table with date, zone, base and licence dimensions."""
    zones = read_parquet(spark, args.zones)
    bases = read_parquet(spark, args.bases)
    star_schema.load_star(
        read_delivered(spark, args.trips), zones, bases, args.output, args.load_no
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the processed zone and the table with the raw zone, failing if any month differs."""
    reconciliation = materialize(
        verification.verify_year(
            spark, args.year, args.raw_root, args.output_root, args.table
        )
    )
    verification.require_stages_match(reconciliation)
    return reconciliation.orderBy("month_no")


def _run_year(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest, clean and load the downloaded files, then print the dashboard metrics."""
    trips = read_delivered(spark, args.trips)
    downloads = read_parquet(spark, args.downloads)
    result = yearly_flow.run_year(
        trips,
        downloads,
        args.year,
        args.raw_root,
        args.output_root,
        args.table,
        args.table_path,
    )
    return result.panels.orderBy("panel", "month_no", "service_name")


def _replace_republished(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite processed months with their latest published version."""
    republication.replace_resent_months(
        read_parquet(spark, args.resent), args.year, args.output_root
    )
    return republication.publication_totals(spark, args.output_root).orderBy(
        "month_no", "service_name"
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split raw trips into valid and quarantined records."""
    trips = read_delivered(spark, args.trips)
    zones = read_parquet(spark, args.zones)
    return validation.validate_trips(
        trips, zones, args.output, args.quarantine
    ).orderBy("source_file", "verdict")


def _convert_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert the .csv files in a directory to typed Parquet."""
    files = list(Location(spark, args.source).data_entries())
    lines = read_lines(spark, args.source, CSV_SUFFIX)
    converted_df = csv_deliveries.convert_csv(
        lines, args.output, args.quarantine, files=files
    )
    return converted_df.groupBy("source_file").count().orderBy("source_file")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    stream_df = read_file_stream(
        spark,
        args.source,
        RESENT_SCHEMA if args.stream == "publications" else DELIVERED_SCHEMA,
    )
    _STREAMING_JOBS[args.stream](
        stream_df, args.year, args.output, args.checkpoint, args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a directory of input tables."""
    result = named_queries()[args.name](spark, args.tables)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return None


_COMMANDS: dict[str, tuple[Job, str]] = {
    "land": (_land, "--year --deliveries --raw-root --prefix"),
    "process": (
        _process,
        "--year --raw-root --output-root --months --max-files --resume --skip-missing",
    ),
    "partition": (_partition, "--year --raw-root --output --skip-missing"),
    "load": (_load, "--output-root --table --table-path --format --option"),
    "backfill": (
        _backfill,
        "--deliveries --prefix --raw-root --processed-root --table --table-path",
    ),
    "compact": (_compact, "--dataset --file-limit"),
    "load-star": (_load_star, "--trips --zones --bases --output --load-no"),
    "verify": (_verify, "--year --raw-root --output-root --table"),
    "run-year": (
        _run_year,
        "--year --trips --downloads --raw-root --output-root --table --table-path",
    ),
    "replace-resent": (_replace_republished, "--year --resent --output-root"),
    "validate": (_validate, "--trips --zones --output --quarantine"),
    "convert-csv": (_convert_csv, "--source --output --quarantine"),
    "follow": (
        _run_stream,
        "--stream --year --source --output --checkpoint --interval",
    ),
    "query": (_run_query, "--tables --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridemill", description="Land, clean, store and analyse trip records."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if job is _run_query:
            subparser.add_argument(
                "name",
                choices=named_queries(),
                metavar="NAME",
                help="see the list command",
            )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the input is invalid or the output path is already in use."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ridemill").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = args.job(spark, args)
        if result is not None:
            result.show(args.rows, truncate=False)
    except (
        MissingMonthsError,
        MissingColumnsError,
        FileExistsError,
        verification.StageMismatchError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        release_scratch(spark)
    return 0
