"""Streaming jobs that maintain small reports. State is a few rows per file, regardless of trip volume."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemill.functions.amounts import total_fares, trips_counted
from ridemill.operators.cleaning import add_service_name
from ridemill.operators.deliveries import select_deliveries
from ridemill.operators.shares import share_of_total
from ridemill.sinks.datasets import write_partitioned
from ridemill.streaming.runtime import start_stream

MARKET_SHARE_SCHEMA = (
    "month_no int, service_name string, trips bigint, share_of_month double"
)
PUBLICATION_SCHEMA = "source_file string, service_name string, published_at timestamp_ntz, trips bigint, fares double"


def keep_market_share(
    arrivals: DataFrame,
    year: int,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table at `path` with monthly trip counts and market share per provider."""
    trips_df = add_service_name(select_deliveries(arrivals, year))
    counts_df = trips_df.groupBy("month_no", "service_name").agg(trips_counted())

    def add_market_share(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "share_of_month", share_of_total("trips", "month_no")
        )

    return _start_report_stream(counts_df, add_market_share, path, checkpoint, interval)


def keep_latest_publication(
    resent: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table at `path` with trip and fare totals per provider for each file's latest publication.

    Each publication is aggregated separately, so its rows may arrive out of order and across micro-batches.
    """
    publications = add_service_name(resent).groupBy(
        "source_file", "service_name", "published_at"
    )

    def filter_latest(totals_df: DataFrame) -> DataFrame:
        latest_published_at = F.max("published_at").over(
            Window.partitionBy("source_file")
        )
        return (
            totals_df.withColumn("newest", latest_published_at)
            .filter("published_at = newest")
            .drop("newest")
        )

    return _start_report_stream(
        publications.agg(trips_counted(), total_fares()),
        filter_latest,
        path,
        checkpoint,
        interval,
    )


def _start_report_stream(
    totals_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Rewrite the report from all running totals after each micro-batch, making replays idempotent.

    The report is stored in a single partition, `report=live`, which is replaced only after the new data is written.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_partitioned(
            build_report(batch_df).withColumn("report", F.lit("live")),
            path,
            ["report"],
            max_files=1,
        )

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start_stream(totals_df.sparkSession, writer, path, checkpoint, interval)
