"""Joins and filters on the zone lookup table.

No broadcast hints are used: Spark estimates the table's size from its files and broadcasts it
automatically when it is below `spark.sql.autoBroadcastJoinThreshold`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AIRPORTS = "Airports"
UNKNOWN_BOROUGH = "Unknown"


def add_zone_columns(
    df: DataFrame, zones: DataFrame, zone_id_col: str, **columns: str
) -> DataFrame:
    """Left join zone columns on `zone_id_col`, given as `alias=source_column`; unmatched zones get null."""
    lookup_df = zones.selectExpr(
        "locationid AS _zone",
        *(f"{column} AS {alias}" for alias, column in columns.items()),
    )
    return df.join(lookup_df, F.expr(f"{zone_id_col} = _zone"), "left").drop("_zone")


def filter_by_zones(df: DataFrame, zones: DataFrame, *zone_id_cols: str) -> DataFrame:
    """Keep rows where every column in `zone_id_cols` matches a zone in `zones`."""
    for zone_id_col in zone_id_cols:
        df = df.join(
            zones.selectExpr("locationid AS _zone"),
            F.expr(f"{zone_id_col} = _zone"),
            "left_semi",
        )
    return df


def filter_airport_zones(zones: DataFrame) -> DataFrame:
    return zones.filter(F.col("service_zone") == AIRPORTS)
