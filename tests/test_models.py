"""Tests that models score every eligible trip for any input and outperform simple baselines on held-out trips."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemill.models import queries
from ridemill.models.anomalies import score_unusual_trips
from ridemill.models.forecast import forecast_daily_demand
from ridemill.models.tariffs import fit_fare_formula
from ridemill.models.trip_models import (
    impute_driver_pay,
    predict_tipping,
    predict_trip_time,
)
from ridemill.models.zone_rhythms import cluster_zones_by_rhythm
from ridemill.operators.cleaning import add_service_name
from ridemill.sources.tables import read_table, read_trips
from tests.builders import at, make_df, make_trip, make_trips_df
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows

PLAUSIBLE_TRIP_FILTER = (
    "trip_miles > 0 AND trip_miles <= 100 AND trip_time BETWEEN 1 AND 14400"
)
VALID_FARE_FILTER = "isfinite(base_passenger_fare) AND base_passenger_fare > 0"
SCORING_PERIOD_FILTER = "year(pickup_datetime) = 2022 AND month(pickup_datetime) >= 11"


def test_fare_formula_matches_least_squares_fit(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""SELECT service_name, quarter(pickup_datetime), list([1, trip_miles, trip_time / 60, base_passenger_fare])
            FROM named WHERE year(pickup_datetime) = 2022 AND {VALID_FARE_FILTER} AND {PLAUSIBLE_TRIP_FILTER} GROUP BY ALL""",
    )
    fits = collect_rows(queries.fit_fare_formula(spark, data_dir))

    for (*group_key, rows), fit in zip(sorted(groups), sorted(fits), strict=True):
        coefficients, (sum_squared_residuals,), *_ = np.linalg.lstsq(
            np.array(rows)[:, :3], np.array(rows)[:, 3]
        )
        assert fit[:3] == (*group_key, len(rows))
        expected = (
            [*coefficients, math.sqrt(sum_squared_residuals / len(rows))]
            if len(rows) >= 10
            else [None] * 4
        )
        assert fit[3:] == pytest.approx(expected)


def test_fare_formula_is_null_for_rank_deficient_or_small_groups(spark):
    collinear_trips = [
        make_trip(trip_miles=0.7 * n, trip_time=130 * n + 20, base_passenger_fare=n * n)
        for n in range(1, 13)
    ]
    constant_distance_trips = [
        make_trip(hvfhs_license_num=None, trip_miles=0.1, trip_time=60 * n)
        for n in range(1, 13)
    ]
    small_group_trips = [
        make_trip(hvfhs_license_num="HV0005", trip_miles=n, trip_time=n * n)
        for n in range(1, 10)
    ]

    fits_df = fit_fare_formula(
        add_service_name(
            make_trips_df(
                spark, *collinear_trips, *constant_distance_trips, *small_group_trips
            )
        ),
        2022,
    )

    assert_same_rows(
        fits_df,
        [
            (name, 1, n, *[None] * 4)
            for name, n in [("Uber", 12), ("Others", 12), ("Lyft", 9)]
        ],
    )


def test_predicts_duration_for_every_eligible_trip_in_scoring_period(spark, data_dir):
    rows = collect_rows(queries.predict_trip_time(spark, data_dir))
    eligible_sql = f"SELECT pickup_datetime, pulocationid, dolocationid, trip_miles, trip_time FROM trips WHERE {SCORING_PERIOD_FILTER}"
    assert_same_rows(
        [row[:-1] for row in rows],
        fetch_sql_rows(data_dir, f"{eligible_sql} AND {PLAUSIBLE_TRIP_FILTER}"),
    )
    assert all(0 < row[-1] < math.inf for row in rows)


def test_duration_model_outperforms_linear_distance_baseline(spark, sample_dir):
    training_sql = f"SELECT trip_miles, trip_time FROM trips WHERE year(pickup_datetime) = 2022 AND NOT ({SCORING_PERIOD_FILTER})"
    baseline_fit = np.polyfit(
        *np.array(
            fetch_sql_rows(sample_dir, f"{training_sql} AND {PLAUSIBLE_TRIP_FILTER}")
        ).T,
        deg=1,
    )
    miles, actual, predicted = np.array(
        [row[3:] for row in collect_rows(queries.predict_trip_time(spark, sample_dir))]
    ).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.85 * np.abs(np.polyval(baseline_fit, miles) - actual).mean()
    )


def test_predicts_tip_probability_for_every_eligible_trip_in_scoring_period(
    spark, data_dir
):
    rows = collect_rows(queries.predict_tipping(spark, data_dir))
    eligible_sql = f"""SELECT pickup_datetime, pulocationid, dolocationid, base_passenger_fare, tips > 0
                 FROM trips WHERE {SCORING_PERIOD_FILTER} AND {VALID_FARE_FILTER} AND isfinite(tips) AND tips >= 0"""
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(data_dir, eligible_sql))
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(spark, sample_dir):
    tipped, probability = np.array(
        [row[4:] for row in collect_rows(queries.predict_tipping(spark, sample_dir))]
    ).T
    auc = (
        np.sign(probability[tipped == 1, None] - probability[tipped == 0]).mean() / 2
        + 0.5
    )
    assert auc >= 0.63
    assert probability.mean() == pytest.approx(tipped.mean(), abs=0.03)


def test_only_missing_pay_is_imputed(spark, data_dir):
    rows = collect_rows(queries.impute_driver_pay(spark, data_dir))
    eligible_sql = f"""SELECT pickup_datetime, trip_miles, trip_time, CASE WHEN isfinite(driver_pay) THEN driver_pay END,
                        day(pickup_datetime) % 5 = 0 FROM trips WHERE pickup_datetime IS NOT NULL AND {PLAUSIBLE_TRIP_FILTER}"""
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(data_dir, eligible_sql))
    for *_, reported, _, estimated, filled in rows:
        assert 0 <= estimated < math.inf
        assert filled == (estimated if reported is None else reported)


def test_pay_imputation_outperforms_mean_baseline_without_leakage(spark, sample_dir):
    trips_df = read_trips(spark, sample_dir)
    perturbed_pay = F.expr(
        "if(day(pickup_datetime) % 5 = 0, driver_pay * 64, driver_pay)"
    )

    imputed_df = impute_driver_pay(
        trips_df.withColumn("driver_pay", perturbed_pay)
    ).filter("held_out AND reported_pay > 0")

    actual, estimated = np.array(
        collect_rows(imputed_df.selectExpr("reported_pay / 64", "estimated_pay"))
    ).T
    assert (
        np.abs(estimated - actual).mean()
        <= 0.25 * np.abs(actual.mean() - actual).mean()
    )


@pytest.mark.parametrize(
    ("predict", "guess"), [(predict_trip_time, 240.0), (predict_tipping, 0.5)]
)
def test_scored_trips_are_excluded_from_training(spark, sample_dir, predict, guess):
    november_df = make_trips_df(
        spark,
        make_trip(
            pickup_datetime=datetime(2022, 11, 1),
            trip_miles=1.0,
            trip_time=999,
            tips=5.0,
        ),
    )
    ((*_, predicted),) = collect_rows(
        predict(
            add_service_name(november_df), read_table(spark, sample_dir, "zones"), 2022
        )
    )
    assert predicted == guess


def test_forecast_covers_every_borough_with_history(spark, data_dir):
    rows = collect_rows(queries.forecast_daily_demand(spark, data_dir))
    actual_demand_sql = """WITH pickups AS (SELECT borough, pickup_datetime::DATE AS day, 1 AS one
                                 FROM trips JOIN zones ON locationid = pulocationid WHERE borough IS NOT NULL)
                SELECT borough, day, count(one)
                FROM (SELECT DISTINCT borough FROM pickups WHERE day BETWEEN '2022-01-01' AND '2022-11-30')
                CROSS JOIN days_of_2022 LEFT JOIN pickups USING (borough, day)
                WHERE day BETWEEN '2022-12-01' AND '2022-12-28' GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(data_dir, actual_demand_sql)
    )
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_is_accurate_without_leaking_december_data(spark, sample_dir):
    rows = collect_rows(queries.forecast_daily_demand(spark, sample_dir))
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert (
        np.abs(forecast - actual).sum()
        <= 0.1 * actual.sum() + np.sqrt(actual + 1).sum()
    )

    history_df = read_table(spark, sample_dir, "trips").filter(
        "month(pickup_datetime) < 12"
    )
    history_only_forecast_df = forecast_daily_demand(
        history_df, read_table(spark, sample_dir, "zones"), date(2022, 12, 1)
    )
    assert_same_rows(
        history_only_forecast_df,
        [(borough, day, 0, value) for borough, day, _, value in rows],
    )


def compute_centroid_distances(rows):
    """Return each zone's squared distances to all centroids and to its assigned centroid."""
    profiles = np.array([row[2] for row in rows])
    labels = np.array([row[3] for row in rows])
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    return distances, distances[np.arange(len(rows)), labels - 1]


def test_every_eligible_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    zone_hours = fetch_sql_rows(
        data_dir,
        """SELECT locationid, list(hour(pickup_datetime)) FROM trips JOIN zones ON locationid = pulocationid
           WHERE pickup_datetime IS NOT NULL GROUP BY ALL HAVING count(*) >= 20""",
    )
    rows = sorted(
        collect_rows(queries.cluster_zones_by_hourly_profile(spark, data_dir))
    )
    assert [row[:3] for row in rows] == [
        (zone, len(hours), [hours.count(hour) / len(hours) for hour in range(24)])
        for zone, hours in sorted(zone_hours)
    ]
    if rows:
        distances, assigned_distances = compute_centroid_distances(rows)
        assert list(dict.fromkeys(row[3] for row in rows)) == [1, 2, 3, 4]
        assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()


def test_zone_clusters_have_lower_inertia_than_single_cluster(spark, sample_dir):
    rows = collect_rows(queries.cluster_zones_by_hourly_profile(spark, sample_dir))
    single_cluster_rows = [(*row[:3], 1) for row in rows]
    assert (
        compute_centroid_distances(rows)[1].sum()
        <= 0.75 * compute_centroid_distances(single_cluster_rows)[1].sum()
    )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    hour_by_zone = {9: 1, 4: 2, 7: 1}
    trips = [
        make_trip(pulocationid=zone, pickup_datetime=at(3600 * hour))
        for zone, hour in hour_by_zone.items()
    ] * 20
    zones_df = make_df(spark, "locationid", [(1,), (4,), (7,), (9,)])

    clustered_df = cluster_zones_by_rhythm(
        make_trips_df(spark, *trips, make_trip(pulocationid=1)), zones_df
    )

    assert_same_rows(
        clustered_df.select("locationid", "cluster_no"), [(4, 1), (7, 2), (9, 2)]
    )


def test_every_trip_is_ranked_by_anomaly_score(spark, data_dir):
    ranked_rows = sorted(
        collect_rows(
            queries.score_unusual_trips(spark, data_dir).select("audit_rank", "score")
        )
    )
    ((trip_count,),) = fetch_sql_rows(data_dir, "SELECT count(*) FROM trips")
    scores = [score for _, score in ranked_rows]
    assert [rank for rank, _ in ranked_rows] == list(range(1, trip_count + 1))
    assert scores == sorted(scores, reverse=True)
    assert all(0 <= score < math.inf for score in scores)


def test_multivariate_outliers_get_high_anomaly_scores(spark, sample_dir):
    typical_values = {
        "trip_miles": 3.0,
        "trip_time": 800,
        "base_passenger_fare": 17.0,
        "sales_tax": 2.0,
        "driver_pay": 11.0,
    }
    # Synthetic trips: two are typical, and each outlier has a value that would be common on a different trip.
    synthetic_trips = [
        make_trip(source_file="usual", **typical_values),
        make_trip(
            source_file="usual",
            **typical_values | {"trip_miles": math.nan, "driver_pay": None},
        ),
        make_trip(source_file="odd", **typical_values | {"driver_pay": 40.0}),
        make_trip(
            source_file="odd",
            **typical_values | {"base_passenger_fare": 80.0, "trip_time": None},
        ),
    ]
    trips_df = read_table(spark, sample_dir, "trips").unionByName(
        make_trips_df(spark, *synthetic_trips)
    )

    scored_df = score_unusual_trips(
        trips_df, read_table(spark, sample_dir, "zones")
    ).filter("source_file IN ('usual', 'odd')")

    rows = scored_df.collect()
    assert sorted(row.odd_measure for row in rows if row.score > 3) == [
        "base_passenger_fare",
        "driver_pay",
    ]
    assert [row.source_file for row in rows if row.score < 1] == ["usual", "usual"]
