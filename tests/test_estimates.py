"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from ridemill.operators.deliveries import select_deliveries
from ridemill.reports import queries
from ridemill.reports.estimates import distinct_estimates, store_month_summaries
from tests.builders import session_settings, make_trip, make_trips_df
from tests.comparison import (
    assert_rows_subset,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT coalesce(month_no, 0), count(*),
                  count(DISTINCT (dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)),
                  count(DISTINCT (pulocationid, dolocationid)) FILTER ((pulocationid = dolocationid) IS NOT NULL)
           FROM trips JOIN deliveries USING (source_file) GROUP BY ROLLUP (month_no)""",
    )
    estimated_rows = collect_rows(
        queries.approx_distinct_trips_and_routes(spark, data_dir)
    )

    for estimate, exact in zip(sorted(estimated_rows), sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_incremental_monthly_summaries_merge_into_yearly_total(spark, tmp_path):
    null_zone_trips = [
        make_trip(2, pulocationid=None, dolocationid=7),
        make_trip(2, pulocationid=7, dolocationid=None),
    ]
    for trips in ([make_trip(1), make_trip(1)], [make_trip(2), *null_zone_trips]):
        store_month_summaries(
            select_deliveries(make_trips_df(spark, *trips), 2022), str(tmp_path)
        )

    assert_same_rows(
        distinct_estimates(spark, str(tmp_path)),
        [(1, 2, 1, 1), (2, 3, 3, 1), (0, 5, 3, 1)],
    )


def test_fare_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        """SELECT month_no, service_name, list(base_passenger_fare ORDER BY base_passenger_fare)
           FROM named JOIN deliveries USING (source_file)
           WHERE isfinite(base_passenger_fare) AND base_passenger_fare > 0 GROUP BY ALL""",
    )
    estimated_rows = collect_rows(queries.approx_fare_quantiles(spark, data_dir))

    for (*group_key, fares), estimate in zip(
        sorted(groups), sorted(estimated_rows), strict=True
    ):
        assert estimate[:3] == (*group_key, len(fares))
        for quantile, value in zip((0.25, 0.5, 0.75, 0.99), estimate[3:], strict=True):
            ranks = [rank for rank, fare in enumerate(fares, 1) if fare == value]
            assert (
                min(abs(rank - quantile * len(fares)) for rank in ranks)
                <= len(fares) / 1000 + 1
            )


def test_sampled_market_share_approximates_exact_share(spark, data_dir):
    exact_counts = Counter(
        name
        for (name,) in fetch_sql_rows(
            data_dir, "SELECT service_name FROM cleaned_by_delivery"
        )
    )
    rows = collect_rows(queries.sampled_market_share(spark, data_dir))
    sample_size = sum(row[1] for row in rows)
    total = exact_counts.total()

    assert sorted(row[0] for row in rows) == ["Lyft", "Others", "Uber"]
    assert abs(sample_size - total / 10) <= 1.5 * math.sqrt(total)
    for name, trip_count, share, margin in rows:
        if sample_size == 0:
            assert (share, margin) == (None, None)
        else:
            assert (
                share
                == trip_count / sample_size
                == pytest.approx(
                    exact_counts[name] / total, abs=2.5 / math.sqrt(sample_size)
                )
            )
            assert margin == pytest.approx(
                1.96 * math.sqrt(share * (1 - share) / sample_size)
            )


def test_stratified_sample_is_subset_with_exact_stratum_sizes(spark, data_dir):
    population = fetch_sql_rows(
        data_dir,
        """SELECT source_file, service_name, count(*) OVER (PARTITION BY source_file, service_name), pickup_datetime,
                  dropoff_datetime, pulocationid, dolocationid, trip_miles, base_passenger_fare FROM named""",
    )
    sample = collect_rows(queries.stratified_trip_sample(spark, data_dir))

    assert Counter(row[:3] for row in sample) == {
        row[:3]: math.ceil(row[2] / 100) for row in population
    }
    assert_rows_subset(sample, population)


def test_stratified_sample_is_unbiased_and_independent_of_partitioning(
    spark, sample_dir
):
    sample = collect_rows(queries.stratified_trip_sample(spark, sample_dir))
    ((expected_share,),) = fetch_sql_rows(
        sample_dir,
        "SELECT count(*) FILTER (day(pickup_datetime) <= 15) / count(*) FROM trips",
    )

    first_half_share = sum(
        row[3] is not None and row[3].day <= 15 for row in sample
    ) / len(sample)
    assert first_half_share == pytest.approx(
        expected_share, abs=2 / math.sqrt(len(sample))
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        assert_same_rows(queries.stratified_trip_sample(spark, sample_dir), sample)
