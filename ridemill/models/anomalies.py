"""Rank trips by a multivariate anomaly score over distance, duration, fare, extras and pay.

On a log scale the five measures are close to jointly normal, so a trip's Mahalanobis distance from
the mean catches outliers that single-column thresholds would miss, such as a short ride at a long
ride's fare. Airport trips have their own fees and tariffs and are modelled separately.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.amounts import extras, is_finite, signed_log
from ridemill.operators.numbering import number_rows
from ridemill.operators.zones import add_zone_columns, filter_airport_zones
from ridemill.schema import FARE, LICENCE, ROUTE

MEASURES = ("trip_miles", "trip_time", FARE, "extras", "driver_pay")
_OUTPUT_COLUMNS = ("source_file", LICENCE, "pickup_datetime", *ROUTE, *MEASURES)
_INDEXES = range(len(MEASURES))
_PAIRS = list(combinations_with_replacement(_INDEXES, 2))

# The 99.9th percentile of the score if the measures were exactly normal.
_INLIER_SCORE_THRESHOLD = 2.03

# Added to each variance to keep the matrix invertible and avoid flagging deviations under about 1%.
_MIN_VARIANCE = 1e-4


def score_unusual_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every trip with its `audit_rank` (1 is the most anomalous), `score` and `odd_measure`.

    The score is in standard deviations per available measure, so about 1 is typical. A trip with missing
    measures is scored on the rest. `odd_measure` is the measure with the largest conditional residual.
    The model is fitted twice, with the second fit excluding the outliers found by the first.
    """
    features_df = _with_log_measures(trips, zones)
    complete_df = features_df.dropna(subset=[f"x{i}" for i in _INDEXES])
    valid_df = complete_df.filter(
        F.least("trip_miles", "trip_time", FARE, "driver_pay") > 0
    )
    # Exclude outliers by nulling their group key. A filter would be pushed down and duplicate the score expression.
    inlier_group_key = F.when(
        F.col("score") <= _INLIER_SCORE_THRESHOLD, F.col("at_airport")
    )
    refit_df = _add_anomaly_scores(valid_df, _fit_gaussian_model(valid_df)).withColumn(
        "at_airport", inlier_group_key
    )
    scored_df = _add_anomaly_scores(features_df, _fit_gaussian_model(refit_df)).select(
        "score", "odd_measure", *_OUTPUT_COLUMNS
    )
    return number_rows(
        scored_df,
        [F.desc("score"), *map(F.asc_nulls_last, _OUTPUT_COLUMNS)],
        "audit_rank",
    )


def _with_log_measures(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `at_airport`, the log measures `x0` to `x4` (null if missing), and their non-null bitmask `known`."""
    enriched_df = add_zone_columns(
        trips, filter_airport_zones(zones), "pulocationid", from_airport="true"
    )
    enriched_df = add_zone_columns(
        enriched_df, filter_airport_zones(zones), "dolocationid", to_airport="true"
    )
    return (
        enriched_df.withColumn("extras", extras())
        .withColumns(
            {
                f"x{i}": F.when(is_finite(name), signed_log(F.col(name)))
                for i, name in enumerate(MEASURES)
            }
        )
        .withColumn("at_airport", F.expr("coalesce(from_airport, to_airport, false)"))
        .withColumn(
            "known",
            F.expr(" | ".join(f"if(x{i} IS NULL, 0, {2**i})" for i in _INDEXES)),
        )
    )


def _fit_gaussian_model(df: DataFrame) -> DataFrame:
    """Fit Gaussian parameters for each `at_airport` value and `known` bitmask (2 x 32 rows)."""
    moments_df = df.groupBy("at_airport").agg(
        F.expr(f"array({', '.join(f'avg(x{i})' for i in _INDEXES)}) AS means"),
        F.expr(
            f"array({', '.join(f'avg(x{i} * x{j})' for i, j in _PAIRS)}) AS products"
        ),
    )
    group_stats = {
        row.at_airport: (row.means, _covariance(row.means, row.products))
        for row in moments_df.collect()
    }
    default_stats = ([0.0] * len(MEASURES), np.eye(len(MEASURES)))
    records = []
    for at_airport in (False, True):
        means, covariance = (
            group_stats.get(at_airport)
            or group_stats.get(not at_airport)
            or default_stats
        )
        for mask in range(2 ** len(MEASURES)):
            records.append(
                {
                    "at_airport": at_airport,
                    "known": mask,
                    **_gaussian_parameters(means, covariance, mask),
                }
            )
    table = pa.Table.from_pylist(records)
    # Non-nullable columns need no null checks, keeping the generated code small enough for the JVM to compile.
    non_nullable_schema = pa.schema(
        field.with_nullable(False) for field in table.schema
    )
    return df.sparkSession.createDataFrame(table.cast(non_nullable_schema))


def _covariance(means: list[float], mean_products: list[float]) -> np.ndarray:
    moments = np.zeros((len(MEASURES), len(MEASURES)))
    for (i, j), mean_product in zip(_PAIRS, mean_products):
        moments[i, j] = moments[j, i] = mean_product
    return moments - np.outer(means, means) + _MIN_VARIANCE * np.eye(len(MEASURES))


def _gaussian_parameters(
    means: list[float], covariance: np.ndarray, mask: int
) -> dict[str, float]:
    """Return the means, plus the precision matrix and conditional standard deviations of the measures in `mask`."""
    indexes = [i for i in _INDEXES if mask >> i & 1]
    block = np.ix_(indexes, indexes)
    precision = np.zeros_like(covariance)
    precision[block] = np.linalg.inv(covariance[block])
    return {
        **{f"mean{i}": means[i] for i in _INDEXES},
        **{f"precision{i}{j}": precision[i, j] for i, j in _PAIRS},
        **{
            f"spread{i}": precision[i, i] ** -0.5 if i in indexes else 0.0
            for i in _INDEXES
        },
    }


def _add_anomaly_scores(df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Add `score` and `odd_measure`. `pull{i} * spread{i}` is measure i's standardised conditional residual."""
    weighted_offsets = [
        " + ".join(f"precision{min(i, j)}{max(i, j)} * offset{j}" for j in _INDEXES)
        for i in _INDEXES
    ]
    squared_distance = " + ".join(f"offset{i} * pull{i}" for i in _INDEXES)
    residuals = [f"abs(pull{i} * spread{i})" for i in _INDEXES]
    when_clauses = " ".join(
        f"WHEN {residual} THEN '{name}'" for residual, name in zip(residuals, MEASURES)
    )
    return (
        df.join(F.broadcast(params_df), ["at_airport", "known"])
        .selectExpr(
            "*", *(f"coalesce(x{i} - mean{i}, 0) AS offset{i}" for i in _INDEXES)
        )
        .selectExpr(
            "*", *(f"{expr} AS pull{i}" for i, expr in enumerate(weighted_offsets))
        )
        .selectExpr(
            "*",
            f"sqrt(abs({squared_distance}) / greatest(bit_count(known), 1)) AS score",
            f"CASE greatest({', '.join(residuals)}) WHEN 0 THEN NULL {when_clauses} END AS odd_measure",
        )
    )
