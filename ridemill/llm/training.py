"""Bounded training samples drawn with Spark, and an Adam optimizer for fitting small models to them."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.llm.frames import column, select_id_and_text
from ridemill.scratch import materialize

Parameters = dict[str, np.ndarray]


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(column(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def draw(*key_cols: str) -> Column:
    """Hash `key_cols` to a deterministic pseudo-random value between 0 and 1."""
    return F.xxhash64(*key_cols) / 2.0**64 + 0.5


def bottom_k_sample(df: DataFrame, total_rows: int, k: int) -> DataFrame:
    """Return the `k` rows with the smallest `draw`. A prefilter limits the final sort to about `2 * k` rows."""
    return df.filter(F.col("draw") * total_rows <= 2 * k + 50).orderBy("draw").limit(k)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a stratified sample of full, deduplicated texts with `text`, `label`, `weight`, and the sort key `draw`.

    Each class (0 and 1) gets up to half of `max_documents`, so the minority class is well represented,
    and `weight` restores the original class proportions. Total text size is capped at `max_bytes`.
    Other labels (including null) and null ids are ignored. A text with conflicting labels gets their mean.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)").withColumn(
        "draw", draw("id")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    max_per_class = max_documents // 2

    def sample_class(label: int) -> DataFrame:
        class_count = class_counts.get(label, 0)
        class_sample_df = bottom_k_sample(
            valid_labels.filter(F.col("label") == label), class_count, max_per_class
        )
        return class_sample_df.select(
            "id", "label", F.lit(max(1.0, class_count / max_per_class)).alias("weight")
        )

    sample_df = materialize(
        select_id_and_text(docs, id_col, text_col)
        .join(F.broadcast(sample_class(0).union(sample_class(1))), "id")
        .filter(F.octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.avg("label").alias("label"), F.max("weight").alias("weight"))
        .withColumns({"draw": draw("text"), "bytes": F.octet_length("text")})
    )
    cumulative_bytes_df = sample_df.select(
        "draw", F.sum("bytes").over(Window.orderBy("draw")).alias("bytes")
    )
    draw_cutoff = (
        cumulative_bytes_df.filter(F.col("bytes") <= max_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sample_df.filter(F.col("draw") <= F.lit(draw_cutoff)).drop("bytes")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
    non_negative: tuple[str, ...] = (),
) -> Parameters:
    """Minimize a loss with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = {name: value.copy() for name, value in initial_params.items()}
    first_moments = dict.fromkeys(params, 0.0)
    second_moments = dict.fromkeys(params, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(params).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            params[name] -= (
                step_size
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-10)
            )
        for name in non_negative:
            np.maximum(params[name], 0, out=params[name])
    return params
