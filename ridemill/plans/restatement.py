"""Version history of the market share report, which keeps previously published figures reproducible."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.providers import SERVICE_NAMES
from ridemill.operators.cleaning import add_service_name
from ridemill.operators.deliveries import select_deliveries
from ridemill.operators.shares import share_of_total
from ridemill.plans.republication import as_first_publication
from ridemill.scratch import materialize
from ridemill.sinks.warehouse import write_table


class HistoryConflictError(ValueError):
    """Raised when the input no longer reproduces a version stored in the history table."""


def market_share_versions(trips: DataFrame, resent: DataFrame, year: int) -> DataFrame:
    """Compute market share for the original deliveries (version 0) and as of each republication timestamp.

    Trips are counted once per publication. Each version is the previous version plus the deltas
    between its republished files and their predecessors, which avoids recounting the year per version.
    """
    deliveries = select_deliveries(
        as_first_publication(trips).unionByName(resent, allowMissingColumns=True), year
    )
    counts = (
        add_service_name(deliveries)
        .groupBy("month_no", F.col("published_at").alias("as_of"))
        .agg(
            *(
                F.count_if(F.col("service_name") == name).alias(name)
                for name in SERVICE_NAMES
            )
        )
    )
    # A zero-count placeholder row ensures version 0 exists even if there were no original deliveries.
    placeholder = trips.sparkSession.sql("SELECT 0 AS month_no")
    counts_by_file = (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .unpivot(["month_no", "as_of"], list(SERVICE_NAMES), "service_name", "trips")
        .fillna(0, ["trips"])
    )

    file_window = Window.partitionBy("service_name", "month_no").orderBy(
        F.asc_nulls_first("as_of")
    )
    version_window = Window.partitionBy("service_name").orderBy(
        F.asc_nulls_first("as_of")
    )
    return (
        counts_by_file.repartition("service_name")
        .withColumn(
            "change", F.col("trips") - F.lag("trips", default=0).over(file_window)
        )
        .groupBy("service_name", "as_of")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "version_no": F.row_number().over(version_window) - 1,
                "trips": F.sum("change").over(version_window),
            }
        )
        .select(
            "version_no",
            "as_of",
            "service_name",
            "trips",
            share_of_total("trips", "version_no").alias("share"),
            F.expr("if(version_no > 0, change, NULL) AS trips_change"),
        )
    )


def record_versions(
    versions: DataFrame, table: str, path: str | None = None
) -> DataFrame:
    """Append new versions to the history table and return the table.

    The table is append-only. If the input conflicts with a stored version, for example because of a
    backdated publication, nothing is written and `HistoryConflictError` is raised.
    """
    spark = versions.sparkSession
    if not spark.catalog.tableExists(table):
        write_table(versions, table, path)
        return spark.table(table)

    versions = materialize(versions)
    stored = spark.table(table)
    first_conflict = stored.exceptAll(versions).agg(F.min("version_no")).first()[0]
    if first_conflict is not None:
        raise HistoryConflictError(
            f"the input would change version {first_conflict} of {table}"
        )
    # Write a single file so that an interrupted job cannot leave a partial version.
    versions.exceptAll(stored).repartition(1).write.insertInto(table)
    return spark.table(table)
