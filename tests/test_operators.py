"""Test the generic operators against brute-force results on random data with ties, nulls and a skewed key."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridemill.functions.times import DAY, HOUR, SECOND, from_micros
from ridemill.operators import queries
from ridemill.operators.joins import asof_join
from ridemill.operators.layout import rebalance, repeat_rows
from ridemill.operators.numbering import number_rows
from ridemill.operators.quantiles import exact_percentiles
from ridemill.operators.running import running_extremes
from ridemill.operators.sampling import stratified_sample
from ridemill.sinks.datasets import rebuild_dataset, write_partitioned
from tests.builders import at, list_parquet_files, make_df
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_partition_sizes(df):
    return [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]


@pytest.mark.parametrize(
    "sort_limit", [5_000_000, 3], ids=["sorted at once", "narrowed first"]
)
def test_percentiles_are_exact(spark, sort_limit):
    rng = random.Random(1)
    rows = [("narrow", 50 + rng.random() * 1e-9) for _ in range(700)]
    rows += [
        (
            None,
            rng.choice(
                [-1e300, -3.5, -0.0, 0.0, 5e-324, 2.0, math.inf, math.nan, None]
            ),
        )
        for _ in range(200)
    ]
    rows += [("copies", 7.0)] * 300 + [("pair", 2.0), ("pair", 1.0), ("single", 4.0)]
    percentiles = {"least": 0, "p7": 7, "median": 50, "p99": 99, "greatest": 100}

    result = exact_percentiles(
        make_df(spark, "key value", rows),
        ["key"],
        F.col("value"),
        percentiles,
        min_rows=2,
        sort_limit=sort_limit,
    )

    groups = defaultdict(list)
    for key, value in rows:
        if value is not None and not math.isnan(value):
            groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[max(-(-len(values) * p // 100), 1) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
        if len(values) >= 2
    ]
    assert sorted(collect_rows(result), key=str) == sorted(expected, key=str)


def test_running_extremes_accumulate_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), rng.randrange(-60, 60), rng.randrange(3), rng.randrange(3))
        for _ in range(400)
    ]

    result = running_extremes(
        make_df(spark, "key place rise fall", rows),
        ["key"],
        "place",
        F.expr("floor(place / 7)"),
    )

    expected = []
    for key in "ab":
        group = [row for row in rows if row[0] == key]
        positions = sorted({row[1] for row in group})
        totals = list(
            accumulate(
                sum(inc - dec for _, p, inc, dec in group if p == position)
                for position in positions
            )
        )
        increments = sum(row[2] for row in group)
        decrements = sum(row[3] for row in group)
        expected.append(
            (
                key,
                increments,
                decrements,
                max(totals),
                positions[totals.index(max(totals))],
                min(totals),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("block", "lane_rows"), [(HOUR, 1_000), (2 * SECOND, 1_000), (30 * SECOND, 4)]
)
def test_asof_join_matches_latest_row_within_tolerance(spark, block, lane_rows):
    rng = random.Random(3)
    left = [(rng.choice([1, 1, 2, 3, None]), rng.randrange(200)) for _ in range(300)]
    right = {
        (rng.choice([1, 2, None]), rng.randrange(200)): rng.choice(["x", "y", None])
        for _ in range(50)
    }

    result = asof_join(
        make_df(
            spark,
            "key asked",
            [(1, None), *((key, at(second)) for key, second in left)],
        ),
        make_df(
            spark,
            "key offered note",
            [(key, at(second), note) for (key, second), note in right.items()],
        ),
        ["key"],
        "asked",
        "offered",
        tolerance=10 * SECOND,
        block=block,
        lane_rows=lane_rows,
    )

    expected = [(1, None, None, None)]
    for key, second in left:
        matches = [
            s
            for k, s in right
            if key is not None and k == key and 0 <= second - s <= 10
        ]
        expected.append(
            (
                key,
                at(second),
                *(
                    (at(max(matches)), right[key, max(matches)])
                    if matches
                    else (None, None)
                ),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "hot_time", ["id * 20", "500000"], ids=["one busy week", "copies of one row"]
)
def test_asof_join_distributes_skewed_key_across_partitions(spark, hot_time):
    left_ts = from_micros(F.expr(f"if(id % 3 = 0, {hot_time}, id)") * SECOND).alias(
        "asked"
    )
    left = spark.range(30_000, numPartitions=40).select(
        F.expr("if(id % 3 = 0, 0, id) AS key"), left_ts
    )
    right = spark.range(1).select(
        F.col("id").alias("key"), from_micros(F.col("id")).alias("offered")
    )

    result = asof_join(
        left, right, ["key"], "asked", "offered", tolerance=7 * DAY, lane_rows=100
    )

    matched_sizes = get_partition_sizes(result.filter("offered IS NOT NULL"))
    assert sum(matched_sizes) == 10_000 and max(matched_sizes) < 3_000


def test_row_numbers_are_consecutive_across_range_partitions_and_ties(spark):
    skewed_sort_key = F.expr("if(id % 3 = 0, 500, nullif(id * 7 % 1000, 1))")
    df = spark.range(3000, numPartitions=12).withColumn("place", skewed_sort_key)

    result = number_rows(df, [F.asc_nulls_last("place")], "no")

    partition_sizes = [pq.read_metadata(file).num_rows for file in result.inputFiles()]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1000
    numbered_rows = sorted(collect_rows(result))
    assert [row_number for row_number, _, _ in numbered_rows] == list(range(1, 3001))
    assert sorted(row_id for _, row_id, _ in numbered_rows) == list(range(3000))
    sort_keys = [
        math.inf if sort_key is None else sort_key for _, _, sort_key in numbered_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    df = spark.range(20_001).selectExpr(
        "id", "if(id = 0, NULL, id % 3 = 0) AS stratum", "xxhash64(id) AS lot"
    )

    sample = stratified_sample(df, ["stratum"], 100, F.col("lot"))

    strata = defaultdict(list)
    for row in sorted(collect_rows(df), key=lambda row: row[2]):
        strata[row[1]].append(row)
    assert_same_rows(
        sample,
        [
            (*row, len(rows))
            for rows in strata.values()
            for row in rows[: math.ceil(len(rows) / 100)]
        ],
    )


def test_repeat_rows_splits_large_count_across_tasks(spark):
    counts = {"none": 0, "one": 1, "slice": 10_000, "many": 80_001}
    repeated = repeat_rows(make_df(spark, "name copies", counts.items()), "copies")

    assert Counter(name for (name,) in collect_rows(repeated)) == +Counter(counts)
    assert max(get_partition_sizes(repeated)) <= 30_001


def test_rebuild_dataset_shuffles_only_misplaced_rows_and_scans_input_once(
    spark, tmp_path
):
    source_df = spark.range(400, numPartitions=4).withColumn(
        "home", F.spark_partition_id()
    )
    partition_expr = F.expr("if(id % 50 = 0, NULL, home)")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = source_df.filter(
        F.udf(lambda _: rows_read.add(1) or True, "boolean")("id")
    )

    flagged_df = instrumented_df.withColumn("at_home", partition_expr == F.col("home"))
    rebuild_dataset(
        flagged_df, str(tmp_path / "out"), {"part": partition_expr}, "at_home"
    )

    assert rows_read.value == 400
    assert len(list_parquet_files(tmp_path)) == 4 + 1
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        source_df.withColumn("part", partition_expr),
    )


def test_rebalance_splits_single_partition_evenly(spark):
    assert (
        get_partition_sizes(rebalance(spark.range(180, numPartitions=1), 18))
        == [10] * 18
    )
    assert (
        get_partition_sizes(
            rebalance(spark.range(180, numPartitions=1), 18, narrow_to=9)
        )
        == [20] * 9
    )


def test_rebalance_query_returns_eighteen_balanced_partitions(spark, sample_dir):
    sizes = get_partition_sizes(queries.rebalance(spark, sample_dir))
    assert len(sizes) == 18 and max(sizes) - min(sizes) <= 1


def test_write_partitioned_respects_max_files(spark, tmp_path):
    df = spark.range(240, numPartitions=24).selectExpr("id", "id % 2 AS part")
    write_partitioned(df, str(tmp_path), ["part"], max_files=3)
    assert (
        len(list_parquet_files(tmp_path / "part=0"))
        == len(list_parquet_files(tmp_path / "part=1"))
        == 3
    )
