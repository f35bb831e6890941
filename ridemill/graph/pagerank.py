"""Weighted PageRank by power iteration, accelerated by extrapolation (Sidi, 2008)."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.scratch import materialize

_STEPS_PER_PASS = 12

# The final iterates of a pass and their successive differences, used to extrapolate the next pass's initial state.
_ITERATE_COLUMNS = [
    f"mass{step}" for step in range(_STEPS_PER_PASS - 5, _STEPS_PER_PASS + 1)
]
_ITERATE_DELTAS = [f"({curr} - {prev})" for prev, curr in pairwise(_ITERATE_COLUMNS)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `score` of each `node`: its stationary probability under a random walk.

    With probability `damping`, the walk follows one of the node's outgoing `edges` (`source`, `target`),
    chosen in proportion to `weight`. Otherwise, and always at a dangling node, it teleports to a random
    node. The L1 error of the scores is at most `tolerance`.

    Teleports go through a virtual hub node, represented by null. This keeps the transitions as sparse as
    the edges and makes each step a single join and sum. Dropping the hub and renormalizing gives PageRank.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    transitions = materialize(_build_transitions(nodes, edges, damping))
    state = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS mass0"
    )
    while True:
        iterates = materialize(_run_power_iterations(state, transitions))
        mass_expr, residual, non_hub_mass = _extrapolate_iterates(iterates)
        state = iterates.selectExpr("node", f"{mass_expr} AS mass0")
        # Each step scales the residual by at most `damping`, which bounds the remaining error.
        if (
            non_hub_mass is None
            or 2 * residual * damping / (1 - damping) <= tolerance * non_hub_mass
        ):
            return state.filter("node IS NOT NULL").select(
                "node", (F.col("mass0") / non_hub_mass).alias("score")
            )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (`chance`) from `source` to `target`, including to and from the hub.

    Each node also has a self-loop, flagged by `keeps`, that carries its earlier iterates through each step.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", f"{damping}D * weight / leaving AS chance", "false AS keeps"
    )
    teleport_probs = {
        "to_hub": F.expr(f"if(leaving IS NULL, 1, 1 - {damping}D)"),
        "from_hub": F.lit(damping / max(nodes.count(), 1)),
    }
    teleport_transitions = (
        nodes.join(out_weights, F.expr("node = source"), "left")
        .withColumns(teleport_probs)
        .selectExpr(
            "stack(3, node, NULL, to_hub, false, NULL, node, from_hub, false, node, node, 0D, true)"
        )
    )
    return edge_transitions.union(teleport_transitions).union(
        nodes.sparkSession.sql(f"SELECT NULL, NULL, 1 - {damping}D, true")
    )


def _run_power_iterations(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass of power iterations from `mass0` and return the `_ITERATE_COLUMNS` for each node."""
    join_condition = F.expr("node <=> source")
    target_node = F.col("target").alias("node")
    retained_iterates = []
    for step in range(_STEPS_PER_PASS):
        if f"mass{step}" in _ITERATE_COLUMNS:
            retained_iterates.append(
                F.expr(f"sum(mass{step}) FILTER (WHERE keeps) AS mass{step}")
            )
        next_mass = F.expr(f"sum(mass{step} * chance) AS mass{step + 1}")
        state = (
            state.join(transitions, join_condition)
            .groupBy(target_node)
            .agg(*retained_iterates, next_mass)
        )
    return state


def _extrapolate_iterates(iterates: DataFrame) -> tuple[str, float, float | None]:
    """Return the SQL expression, L1 residual and non-hub mass of the estimate with the smallest residual.

    Least squares finds iterate weights that cancel the slowly decaying error terms. The weighted sum is
    compared with the final iterate, so no pass does worse than plain power iteration.
    """
    inner_products = iterates.selectExpr(
        *(f"sum({a} * {b})" for a in _ITERATE_DELTAS for b in _ITERATE_DELTAS)
    ).first()
    gram = np.reshape(inner_products, (len(_ITERATE_DELTAS), -1))
    weights = np.linalg.solve(
        gram + np.diag(1e-13 * gram.diagonal() + 1e-40), np.ones(len(_ITERATE_DELTAS))
    )

    def build_weighted_sum(terms: list[str]) -> str:
        return " + ".join(
            f"{weight}D * {term}"
            for weight, term in zip(weights / weights.sum(), terms)
        )

    candidates = {
        _ITERATE_COLUMNS[-1]: _ITERATE_DELTAS[-1],
        build_weighted_sum(_ITERATE_COLUMNS[1:]): build_weighted_sum(_ITERATE_DELTAS),
    }
    metrics_template = "struct(sum(abs({1})), sum({0}) FILTER (WHERE node IS NOT NULL))"
    candidate_metrics = iterates.selectExpr(
        *(metrics_template.format(*candidate) for candidate in candidates.items())
    ).first()
    return min(
        (
            (mass_expr, *metrics)
            for mass_expr, metrics in zip(candidates, candidate_metrics)
        ),
        key=lambda estimate: estimate[1],
    )
