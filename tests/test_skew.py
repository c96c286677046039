"""Test that skew-aware joins, windows and top-N match native Spark and distribute hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.operators import ordered
from cardlens.operators.sizing import HOT_KEY_ROWS_SETTING, fits_broadcast, measure
from cardlens.operators.skew import balanced_join, fan_out, find_hot_keys, semi_join
from cardlens.operators.top import top_n_per_group
from tests.helpers import (
    SIXTEEN_TASKS_WITHOUT_BROADCASTS,
    assert_tables_equal,
    frame,
    largest_partition_share,
    settings,
)


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third have key 0, null is also a hot key, and ``at`` has many ties."""
    rng = random.Random(2)
    keys = [0] * 30 + [None] * 10 + list(range(1, 51))
    rows = [
        (
            rng.choice(keys),
            rng.choice([1, 2, 2, 2, 3, None]),
            n,
            rng.choice([None, None, None, n]),
        )
        for n in range(400)
    ]
    return frame(spark, "key int, at int, id int, value int", rows).repartition(5, "id")


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert hot_keys.table.count() == 1
    assert hot_keys.other_rows(df).where("key IS NULL").isEmpty()
    assert 200_000 <= hot_keys.hot_rows(df).count() < 200_010
    assert find_hot_keys(df.dropna(), ["key"]) is None


def test_all_hot_keys_are_split_at_high_cardinality(spark, as_if_large):
    df = spark.range(50_000).select((F.col("id") % 5000).alias("key"))
    split_df = find_hot_keys(df, ["key"]).with_parts(df, "parts").where("parts > 1")
    assert split_df.select("key").distinct().count() == 5000


def test_semi_join_filters_rows_with_and_without_broadcast(spark):
    facts = spark.range(10)
    filter_keys = spark.range(3).union(spark.range(2))
    assert semi_join(facts, filter_keys).count() == 3
    with settings(spark, SIXTEEN_TASKS_WITHOUT_BROADCASTS):
        assert semi_join(facts, filter_keys).count() == 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, events, as_if_large, how):
    keys = [0, 0, None, 1, 2, 3, *[7] * 20, 99]
    lookup = frame(
        spark, "key int, tag int", [(key, tag) for tag, key in enumerate(keys)]
    )
    assert_tables_equal(
        balanced_join(events, lookup, ["key"], how), events.join(lookup, "key", how)
    )


def test_join_distributes_duplicate_rows_across_tasks(spark, as_if_large):
    duplicates = spark.range(0, 6400, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    single_row = spark.range(1).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            largest_partition_share(balanced_join(duplicates, single_row, ["key"]))
            < 0.2
        )
        assert (
            largest_partition_share(balanced_join(single_row, duplicates, ["key"]))
            < 0.2
        )


def test_join_distributes_single_partition_hot_key_across_tasks(spark):
    facts = spark.range(0, 1_600_000, numPartitions=1).selectExpr("id * 0 AS key", "id")
    with settings(spark, SIXTEEN_TASKS_WITHOUT_BROADCASTS):
        assert (
            largest_partition_share(
                balanced_join(facts, spark.range(1).toDF("key"), ["key"])
            )
            < 0.2
        )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_fan_out_distributes_hot_key_output_across_tasks(spark, broadcast_bytes):
    response = spark.range(0, 200, numPartitions=1).selectExpr(
        "id * 0 AS key", "id AS line"
    )
    requests = spark.range(0, 9000, numPartitions=1).selectExpr(
        "id * 0 AS key", "id AS asker"
    )
    broadcast_settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    with settings(spark, SIXTEEN_TASKS_WITHOUT_BROADCASTS | broadcast_settings):
        joined_df = fan_out(response, requests, ["key"], probe=False)
        assert joined_df.distinct().count() == joined_df.count() == 200 * 9000
        assert largest_partition_share(joined_df) < 0.2


def test_salted_join_rejects_full_join_and_mismatched_key_types(
    spark, events, as_if_large
):
    with pytest.raises(ValueError):
        balanced_join(events, events, ["key"], "full")
    with pytest.raises(TypeError):
        balanced_join(events, spark.range(3).toDF("key"), ["key"])


def test_broadcast_eligibility_uses_byte_size_not_row_count(spark):
    def measure_strings(length):
        return measure(
            spark.range(10).select(F.repeat(F.lit("x"), length).alias("text"))
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(measure_strings(1))
        assert not fits_broadcast(measure_strings(1000))


@pytest.mark.parametrize("hot_rows", ["6", "100000"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_match_window_functions(
    spark, events, as_if_large, keys, hot_rows
):
    order_by = [F.desc("at"), F.col("id")]
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = (
        events.withColumn("total", F.sum(F.coalesce(value, F.lit(0))).over(window))
        .withColumn("earlier", F.last(value, ignorenulls=True).over(preceding_window))
        .where(F.col("id") % 7 == 0)
        .withColumn("number", F.row_number().over(window).cast("bigint"))
        .withColumn("next_id", F.lead("id").over(window))
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_rows}):
        if keys:
            groups = ordered.ordered_groups(events, keys, order_by)
        else:
            groups = ordered.ordered_table(events, order_by)
    assert (groups.sliced is not None) == (hot_rows == "6")
    groups = groups.add(
        total=ordered.running_sum(value), earlier=ordered.previous(value)
    )
    groups = groups.where(F.col("id") % 7 == 0)
    groups = groups.add(
        number=ordered.row_number(), next_id=ordered.following(F.col("id"))
    )
    assert_tables_equal(groups.rows(), expected)


def test_dense_rank_handles_ties_across_slices(events, as_if_large):
    groups = ordered.ordered_groups(events, ["key"], ["at"]).add(
        rank=ordered.dense_rank("at")
    )
    rank = F.dense_rank().over(Window.partitionBy("key").orderBy("at")).cast("bigint")
    assert_tables_equal(groups.rows(), events.withColumn("rank", rank))


def test_row_number_distributes_duplicate_rows_across_tasks(spark, as_if_large):
    duplicates = spark.range(0, 6400, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = (
            ordered.ordered_groups(duplicates, ["key"], ["key"])
            .add(n=ordered.row_number())
            .rows()
        )
        assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 6401))
        assert largest_partition_share(numbered_df.where("n > 0")) < 0.2


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_with_and_without_window_group_limit(spark, events, threshold):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_df = top_n_per_group(events, ["key"], [F.desc("id")], 3)
        assert_tables_equal(
            top_df, events.withColumn("place", row_number).where("place <= 3")
        )
