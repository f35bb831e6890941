"""Detect near-duplicate trips that were resubmitted with slightly different timestamps.

Two reports match if they share a base and route and both timestamps are within a tolerance. A group
is a connected component of matches. Reports are bucketed by (pickup, drop-off) into square grid cells
as wide as the tolerance, so all reports in a cell match and other matches can only be in adjacent
cells. This avoids a pairwise self-join: the graph's nodes are cells, each with up to eight neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.times import SECOND, from_micros, time_bucket, to_micros
from ridemill.graph.components import connected_components
from ridemill.schema import ROUTE, TRIP_KEY
from ridemill.scratch import materialize

_KEYS = ("dispatching_base_num", *ROUTE)
_CELLS_PER_BLOCK = 256


def near_duplicate_groups(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return one row per group of two or more reports, with its earliest report, last pickup and size."""
    tolerance_micros = tolerance_seconds * SECOND
    reports = (
        trips.dropna(subset=TRIP_KEY)
        .groupBy(
            *_KEYS,
            to_micros("pickup_datetime").alias("began"),
            to_micros("dropoff_datetime").alias("ended"),
        )
        .agg(F.count("*").alias("reports"))
    )
    grid = {
        "x": time_bucket(F.col("began"), tolerance_micros),
        "y": time_bucket(F.col("ended"), tolerance_micros),
    }
    points = materialize(
        _drop_isolated_reports(reports, tolerance_micros).withColumns(grid)
    )
    cells = _merge_node_stats(
        points.withColumns(
            {
                "node": _cell("x", "y"),
                "first": F.struct("began", "ended"),
                "last": F.col("began"),
            }
        )
    )
    labelled = cells.join(
        connected_components(_linked_cells(points, tolerance_micros)), "node", "left"
    )
    groups = _merge_node_stats(
        labelled.withColumn("node", F.coalesce("component", "node"))
    )
    return groups.filter("reports >= 2").select(
        *(F.col(f"node.{key}") for key in _KEYS),
        from_micros(F.col("first.began")).alias("first_pickup"),
        from_micros(F.col("first.ended")).alias("first_dropoff"),
        from_micros(F.col("last")).alias("last_pickup"),
        "reports",
    )


def _cell(x: str, y: str) -> Column:
    return F.struct(*_KEYS, F.expr(x).alias("x"), F.expr(y).alias("y"))


def _merge_node_stats(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("node").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("reports").alias("reports"),
    )


def _drop_isolated_reports(reports: DataFrame, tolerance_micros: int) -> DataFrame:
    """Drop single reports with no other pickup within the tolerance, which removes nearly all rows.

    The window is partitioned by time block, so reports near a block boundary are always kept.
    """
    block_micros = _CELLS_PER_BLOCK * tolerance_micros
    window = Window.partitionBy(
        *_KEYS, time_bucket(F.col("began"), block_micros)
    ).orderBy("began")
    return (
        reports.withColumns(
            {
                "before": F.lag("began").over(window),
                "after": F.lead("began").over(window),
            }
        )
        .filter(
            f"""reports > 1 OR began - before <= {tolerance_micros} OR after - began <= {tolerance_micros}
                OR pmod(began + {tolerance_micros}, {block_micros}) < {2 * tolerance_micros}"""
        )
        .drop("before", "after")
    )


def _linked_cells(points: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return the edges (`a`, `b`) between adjacent cells that have at least one pair of matching reports.

    Let b lie in direction (dx, dy) from a, and take each point's offset from its own cell's corner in
    that direction. A point in b matches a point in a if and only if its offset is no greater on both
    axes. Sorting by one axis and taking a running minimum of the other checks this in a single pass.
    """
    exploded = points.selectExpr(
        "*", "stack(4, 1, 0, 0, 1, 1, 1, 1, -1) AS (dx, dy)"
    ).withColumn("in_b", F.expr("explode(array(0, 1))"))
    point_offsets = exploded.selectExpr(
        *_KEYS,
        "x - dx * in_b AS x",
        "y - dy * in_b AS y",
        "dx",
        "dy",
        "in_b",
        f"dx * pmod(began, {tolerance_micros}) AS along_x",
        f"dy * pmod(ended, {tolerance_micros}) AS along_y",
    )
    pair_keys = [*_KEYS, "x", "y", "dx", "dy"]
    min_b_offset = F.min(F.expr("if(in_b = 1, along_y, NULL)")).over(
        Window.partitionBy(*pair_keys).orderBy("along_x")
    )
    return (
        point_offsets.withColumn("nearest_of_b", min_b_offset)
        .filter("in_b = 0 AND nearest_of_b <= along_y")
        .select(*pair_keys)
        .distinct()
        .select(_cell("x", "y").alias("a"), _cell("x + dx", "y + dy").alias("b"))
    )
