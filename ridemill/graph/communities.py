"""Louvain-style community detection by greedy modularity optimization (Blondel et al., 2008)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.scratch import materialize


def find_communities(
    edges: DataFrame, initial_assignments: DataFrame, min_gain: float = 5e-4
) -> DataFrame:
    """Refine `initial_assignments` (`node`, `community`) for the nodes connected by `edges`.

    `edges` (`source`, `target`, `weight`) are undirected and must have no self-loops. Nodes are moved
    and communities merged until no such change would increase modularity by more than `min_gain`.
    Each update increases modularity, so the result is never worse than `initial_assignments`. Returns
    `node`, `degree` and `community`, with each community labelled by its smallest node ID.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    degrees = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
    assignments = _materialize_communities(degrees.join(initial_assignments, "node"))
    total_degree = float(assignments.agg(F.sum("degree")).first()[0] or 1)

    move_key = "node"
    while True:
        candidate_moves = materialize(
            _best_moves(adjacency, assignments, move_key, total_degree).filter(
                F.col("gain") > min_gain
            )
        )
        if not candidate_moves.isEmpty():
            joined_df = assignments.join(
                _select_compatible_moves(candidate_moves, total_degree),
                F.expr(f"{move_key} = mover"),
                "left",
            )
            assignments = _materialize_communities(
                joined_df.selectExpr(
                    "node", "degree", "coalesce(destination, community) AS community"
                )
            )
            move_key = "node"
        elif move_key == "node":
            move_key = "community"
        else:
            return assignments.drop("volume")


def _materialize_communities(assignments: DataFrame) -> DataFrame:
    """Label each community by its smallest node ID, add its `volume` (sum of degrees), and materialize."""
    community_window = Window.partitionBy("community")
    return materialize(
        assignments.withColumns(
            {
                "community": F.min("node").over(community_window),
                "volume": F.sum("degree").over(community_window),
            }
        )
    )


def _best_moves(
    adjacency: DataFrame, assignments: DataFrame, move_key: str, total_degree: float
) -> DataFrame:
    """Find the `destination` with the highest modularity `gain` per `move_key` (node or community).

    Only neighbouring communities are evaluated, because a move to any other is never optimal.
    """
    size_col = "degree" if move_key == "node" else "volume"
    sources = assignments.selectExpr(
        "node",
        f"{move_key} AS mover",
        f"double({size_col}) AS size",
        "community",
        "volume",
    )
    neighbours = assignments.selectExpr(
        "node AS other",
        f"{move_key} AS other_mover",
        "community AS destination",
        "volume AS destination_volume",
    )
    community_weights = (
        adjacency.join(sources, "node")
        .join(neighbours, "other")
        .filter("mover != other_mover")
        .groupBy(
            "mover", "size", "community", "volume", "destination", "destination_volume"
        )
        .agg(F.sum("weight").alias("tie"))
    )
    internal_weight = F.sum(F.expr("if(destination = community, tie, 0)")).over(
        Window.partitionBy("mover")
    )
    gain = F.expr(
        f"2 * (tie - at_home - size * (destination_volume - volume + size) / {total_degree}D) / {total_degree}D"
    )
    return (
        community_weights.withColumn("at_home", internal_weight)
        .filter("destination != community")
        .groupBy("mover", "size", "community")
        .agg(F.max(F.struct(gain.alias("gain"), "destination")).alias("best"))
        .select("mover", "size", "community", "best.*")
    )


def _select_compatible_moves(
    candidate_moves: DataFrame, total_degree: float
) -> DataFrame:
    """Select moves that are guaranteed to increase modularity together, always including the best one.

    To prevent swaps, a community either loses or gains members in an iteration, depending on its best
    move. Moves out of or into the same community reduce each other's gain, so a move is accepted
    only if its gain exceeds the combined penalty from all higher-ranked moves.
    """
    gain_window = Window.partitionBy("place").orderBy(F.desc("gain"), "mover")
    return (
        candidate_moves.selectExpr(
            "*", "stack(2, community, false, destination, true) AS (place, takes)"
        )
        .withColumn("place_takes", F.first("takes").over(gain_window))
        .filter("takes = place_takes")
        .withColumn("crowd", F.sum("size").over(gain_window) - F.col("size"))
        .groupBy("mover", "destination", "size", "gain")
        .agg(F.count("*").alias("consents"), F.sum("crowd").alias("crowd"))
        .filter(
            f"consents = 2 AND gain > 2 * size * crowd / {total_degree}D / {total_degree}D"
        )
        .select("mover", "destination")
    )
