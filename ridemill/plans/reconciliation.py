"""Row-level reconciliation between consecutive publications of a file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.amounts import or_zero
from ridemill.operators.joins import join_null_safe
from ridemill.operators.layout import repeat_rows
from ridemill.plans.republication import as_first_publication
from ridemill.schema import FARE, TRIP_COLUMNS
from ridemill.scratch import materialize
from ridemill.sinks.datasets import write_new_dataset

_VERSION_KEYS = ["source_file", "published_at"]


def reconcile_publications(
    trips: DataFrame, resent: DataFrame, changes_path: str
) -> DataFrame:
    """Compare each republication with the previous version and return one summary row for each.

    Changed rows are written to a new dataset at `changes_path`, with `change` set to `removed` or `added`.
    Duplicates are matched one-to-one, and an updated trip appears as both removed and added. Files that
    were never resent are not shuffled.
    """
    columns = [*_VERSION_KEYS, *TRIP_COLUMNS]
    originals = trips.join(
        materialize(resent.select("source_file").distinct()), "source_file", "left_semi"
    )
    versioned_trips = (
        as_first_publication(originals)
        .selectExpr(*columns)
        .union(resent.selectExpr(*columns))
    )
    publications = materialize(_summarize_publications(versioned_trips))
    changes = write_new_dataset(
        _diff_publications(versioned_trips, publications), changes_path
    )

    change_counts = changes.groupBy(*_VERSION_KEYS).agg(
        F.expr("count_if(change = 'removed') AS removed"),
        F.expr("count_if(change = 'added') AS added"),
    )
    return (
        publications.join(change_counts, _VERSION_KEYS, "left")
        .fillna(0, ["removed", "added"])
        .withColumn("unchanged", F.expr("rows_before - removed"))
        .select(
            *_VERSION_KEYS,
            "rows_before",
            "rows_after",
            "unchanged",
            "removed",
            "added",
            "fares_before",
            "fares_after"
        )
    )


def _summarize_publications(versioned_trips: DataFrame) -> DataFrame:
    """Return each republication's totals along with the previous version's timestamp and totals."""
    version_window = Window.partitionBy("source_file").orderBy(
        F.asc_nulls_first("published_at")
    )
    return (
        versioned_trips.groupBy(*_VERSION_KEYS)
        .agg(
            F.count("*").alias("rows_after"), F.sum(or_zero(FARE)).alias("fares_after")
        )
        .withColumns(
            {
                "previous_at": F.lag("published_at").over(version_window),
                "rows_before": F.lag("rows_after", default=0).over(version_window),
                "fares_before": F.lag("fares_after", default=0.0).over(version_window),
            }
        )
        .filter("published_at IS NOT NULL")
    )


def _diff_publications(
    versioned_trips: DataFrame, publications: DataFrame
) -> DataFrame:
    """Diff all pairs of consecutive versions in a single aggregation.

    Each row counts +1 in its own publication and -1 in the next, so a nonzero net count marks a change.
    """
    version_signs = publications.selectExpr(
        "source_file",
        "published_at AS _compared_at",
        "stack(2, published_at, 1, previous_at, -1) AS (published_at, _sign)",
    )
    net_changes = (
        join_null_safe(versioned_trips, version_signs, _VERSION_KEYS)
        .groupBy(
            "source_file", F.col("_compared_at").alias("published_at"), *TRIP_COLUMNS
        )
        .agg(F.sum("_sign").alias("_surplus"))
        .withColumns(
            {
                "change": F.expr("if(_surplus > 0, 'added', 'removed')"),
                "_surplus": F.abs("_surplus"),
            }
        )
    )
    return repeat_rows(net_changes, "_surplus")
