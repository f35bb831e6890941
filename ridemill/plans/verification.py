"""Checksum verification of the processed zone and the warehouse against the raw zone.

Row counts would miss a stale month or a missing row offset by a duplicate, and a row-by-row comparison
would shuffle the whole year. A sum of row hashes detects both problems with one scan per stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.months import month_number
from ridemill.functions.storage import row_hash
from ridemill.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from ridemill.operators.drift import union_with_schema_drift
from ridemill.sources.month_folders import read_month_folders
from ridemill.sources.raw_zone import read_raw_months


class StageMismatchError(ValueError):
    """Raised when a stage's stored data does not match its upstream stage."""


def verify_year(
    spark: SparkSession,
    year: int,
    raw_root: str,
    output_root: str,
    table: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """For each month with rows in any stage, return each stage's trip count and whether it matches upstream."""
    raw_trips = read_raw_months(spark, year, raw_root, skip_missing=True)
    stages = {
        "raw": clean_trips(raw_trips, F.col("month_no"), rules).drop(
            "month_no", "month_slug"
        ),
        "processed": read_month_folders(spark, output_root),
        "loaded": spark.table(table),
    }
    combined = union_with_schema_drift(
        [trips.withColumn("_stage", F.lit(stage)) for stage, trips in stages.items()]
    )
    # Sum the hashes as decimals so the checksum does not overflow or depend on row order.
    hashed = combined.withColumn(
        "_hash", row_hash(combined.drop("_stage").columns).cast("decimal(28)")
    )
    totals = hashed.groupBy("trip_month").agg(
        *(F.expr(f"count_if(_stage = '{stage}') AS {stage}_trips") for stage in stages),
        *(
            F.expr(f"sum(_hash) FILTER (WHERE _stage = '{stage}') AS {stage}_sum")
            for stage in stages
        ),
    )
    return totals.withColumn(
        "month_no", month_number("trip_month", rules.month_labels)
    ).selectExpr(
        "month_no",
        "trip_month",
        *(f"{stage}_trips" for stage in stages),
        "processed_sum <=> raw_sum AS processed_matches",
        "loaded_sum <=> processed_sum AS loaded_matches",
    )


def require_stages_match(report: DataFrame) -> None:
    """Raise `StageMismatchError` if a `verify_year` report has mismatches, listing each stage and month."""
    mismatches = [
        f"{stage} {row.trip_month}"
        for row in report.orderBy("month_no").collect()
        for stage in ("processed", "loaded")
        if not row[f"{stage}_matches"]
    ]
    if mismatches:
        raise StageMismatchError(
            f"these differ from the stage before them: {', '.join(mismatches)}"
        )
