"""Shortest paths from a small set of origins, using Bellman-Ford relaxation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.scratch import materialize

_STEPS_PER_PASS = 4


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `total` cost from each `origin` to every reachable `node`, breaking ties by fewest `legs`.

    `edges` (`source`, `target`, `cost`) are directed, with positive integer costs. An origin reaches
    itself at cost 0.
    """
    # Add zero-cost self-loops so that each relaxation step reads the current paths only once.
    self_loops = (
        edges.select("target")
        .union(origins)
        .distinct()
        .selectExpr("target", "target", "0L", "0")
    )
    all_edges = materialize(
        edges.selectExpr("source", "target", "cost", "1 AS leg").union(self_loops)
    )
    paths = origins.selectExpr("origin", "origin AS node", "0L AS total", "0 AS legs")
    n_steps = 0
    while True:
        for _ in range(_STEPS_PER_PASS):
            paths = (
                paths.join(
                    all_edges,
                    F.expr("node = source AND try_add(total, cost) IS NOT NULL"),
                )
                .groupBy("origin", "target")
                .agg(
                    F.expr(
                        "min(struct(total + cost AS total, legs + leg AS legs)) AS best"
                    )
                )
                .selectExpr("origin", "target AS node", "best.*")
            )
        paths = materialize(paths)
        n_steps += _STEPS_PER_PASS
        # Convergence check: any path improved by the last step has exactly `n_steps` legs.
        if paths.filter(F.col("legs") == n_steps).isEmpty():
            return paths
