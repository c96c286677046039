"""Tests for point-in-interval joins: brute-force comparison and a key too hot to join pairwise."""

import random

from pyspark.sql import functions as F

from cardlens.operators.intervals import join_periods
from tests.helpers import frame, largest_partition_share, sorted_rows


def test_join_periods_matches_brute_force(spark, as_if_large):
    rng = random.Random(3)
    keys = ["a"] * 6 + ["b", "c", None]
    times = [*range(12), None]
    points = [(rng.choice(keys), rng.choice(times), n % 100) for n in range(150)] * 2
    periods = [
        (rng.choice(keys), rng.choice(times), rng.choice(times), n) for n in range(40)
    ]
    periods += [("a", None, None, 40)] * 3
    expected = [
        (point_id, period_id)
        for point_key, ts, point_id in points
        for period_key, start, end, period_id in periods
        if point_key == period_key and point_key is not None and ts is not None
        if (start is None or start <= ts) and (end is None or ts < end)
    ]
    joined_df = join_periods(
        frame(spark, "key string, at int, point int", points),
        frame(spark, "key string, start int, end int, period int", periods),
        *(["key"], "at", "start", "end"),
    )
    assert sorted_rows(joined_df.select("point", "period")) == sorted(expected)


def test_hot_key_on_both_sides_is_spread_across_partitions(spark):
    points_df = spark.range(300_000).withColumn("key", F.lit(1))
    periods_df = points_df.select(
        "key", F.col("id").alias("start"), (F.col("id") + 1).alias("end")
    )
    joined_df = join_periods(points_df, periods_df, ["key"], "id", "start", "end")
    correct_match_count = F.count_if(F.col("id") == F.col("start"))
    assert joined_df.agg(F.count("*"), correct_match_count).first() == (
        300_000,
        300_000,
    )
    assert largest_partition_share(joined_df) < 0.5
