"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` in undirected `edges` (`a`, `b`) to a representative node of its `component`.

    In each iteration, every node picks the lowest-hash node among itself and its neighbours, and the
    graph is contracted accordingly. The node count shrinks geometrically, even on a path graph, and
    fully contracted components drop out immediately. No task ever holds an entire component.
    """
    contractions = []
    edges = materialize(edges.filter("a != b"))
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, choice)"
        )
        min_hash_node = F.min_by(
            "choice", F.xxhash64(F.lit(len(contractions)), "choice")
        )
        representatives = materialize(
            candidates.groupBy("node").agg(min_hash_node.alias("component"))
        )
        contracted_edges = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        ).filter("a != b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        contractions.append(representatives)

    # Propagate labels in reverse contraction order, so each join fans out over only one iteration's merges.
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    return (
        df.join(labels.toDF("_old", "_new"), F.expr(f"{column} = _old"), "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_old", "_new")
    )
