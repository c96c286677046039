"""Test that task and broadcast sizes stay bounded as tables grow."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cardlens import sqlspec
from cardlens.catalog import QUERIES
from cardlens.operators.ordered import ordered_groups, row_number
from cardlens.operators.skew import balanced_join, fan_out
from cardlens.plans.edits.history import build_audit_trail
from cardlens.plans.edits.rules import EDITABLE_FIELDS
from cardlens.plans.loading.loads import profile_table
from cardlens.plans.spending.customers import build_customer_profiles
from cardlens.plans.spending.places import compute_rollup_totals
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    collect_rows,
    largest_partition_share,
    get_physical_plan,
    run_sql,
    settings,
)

TASK_ROWS_SETTING = "spark.cardlens.taskRows"
SMALL_TASK_SETTINGS = {
    TASK_ROWS_SETTING: "1000",
    "spark.cardlens.hotKeyRows": "400",
    "spark.sql.shuffle.partitions": "2",
}


def test_audit_trail_does_not_broadcast_highly_compressed_customer_table(
    spark, tmp_path
):
    fields = [F.lit("x" * 100).alias(name) for name in EDITABLE_FIELDS]
    path = str(tmp_path / "customers")
    spark.range(2000, numPartitions=1).select(
        F.col("id").alias("ssn"), *fields
    ).write.parquet(path)
    edits = spark.range(2000).selectExpr(
        "id AS edit_id",
        "id AS ssn",
        "'cust_city' AS field_name",
        "timestamp_seconds(id) AS edited_at",
        "'y' AS stored_value",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        audit_trail = build_audit_trail(spark.read.parquet(path), edits)
        assert "BroadcastExchange" not in get_physical_plan(audit_trail)
        assert collect_rows(audit_trail.select("old_value")) == [("x" * 100,)] * 2000


@pytest.mark.parametrize("groups", [1, 2000])
def test_row_number_scales_task_count_for_repetitive_data(spark, groups):
    df = spark.range(20_000).selectExpr(f"id % {groups} AS key", "id % 101 AS at")
    with settings(spark, SMALL_TASK_SETTINGS):
        numbered_df = ordered_groups(df, ["key"], ["at"]).add(n=row_number()).rows()
        assert largest_partition_share(numbered_df.where("n > 0")) < 0.1
        expected = [
            (key, n + 1) for key in range(groups) for n in range(20_000 // groups)
        ]
        assert sorted(collect_rows(numbered_df.select("key", "n"))) == expected


@pytest.mark.parametrize("join", [balanced_join, fan_out])
def test_large_join_uses_requested_task_count(spark, join):
    keys_df = spark.range(2000).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join(keys_df, keys_df, ["key"], probe=False, tasks=20)
        assert largest_partition_share(joined_df) < 0.1
        assert_tables_equal(joined_df, keys_df)


@pytest.mark.parametrize(
    "name",
    ["request_answer_pages", "customer_spend_profile", "state_type_month_subtotals"],
)
def test_small_task_size_does_not_change_results(spark, awkward_data, name):
    expected = run_sql(sqlspec.get_statement(name), awkward_data)
    with settings(spark, LARGE_DATA_SETTINGS | {TASK_ROWS_SETTING: "100"}):
        assert_tables_equal(QUERIES[name](spark, awkward_data), expected)


def make_purchases(spark, num_rows):
    """Create a single-partition DataFrame with four purchases per customer."""
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id DIV 4 AS cust_ssn",
        "string(id) AS cust_cc_no",
        "string(20240101 + id % 12 * 100) AS timed",
        "string(202401 + id % 12) AS month_key",
        "id % 7 AS branch_code",
        "string(id % 5) AS transaction_type",
        "1.5D AS transaction_value",
    )


def max_groups_per_task(df):
    """Execute the DataFrame and return the highest mean output rows per task of any aggregate."""

    def visit(node):
        name = node.nodeName()
        if name.endswith("QueryStage"):
            return visit(node.plan())
        children = node.children()
        child_max = max(
            (visit(children.apply(n)) for n in range(children.size())), default=0
        )
        if not name.endswith("Aggregate"):
            return child_max
        num_tasks = max(node.outputPartitioning().numPartitions(), 1)
        return max(child_max, node.metrics().apply("numOutputRows").value() / num_tasks)

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan().executedPlan())


def test_customer_profiles_limit_groups_per_task(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        result = build_customer_profiles(
            spark.range(100).toDF("ssn"), make_purchases(spark, 20_000)
        )
        assert 0 < max_groups_per_task(result) <= 4 * 1000


def test_rollup_totals_limit_groups_per_task(spark):
    branches = spark.range(7).selectExpr(
        "id AS branch_code", "string(id) AS branch_state"
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        assert (
            0
            < max_groups_per_task(
                compute_rollup_totals(make_purchases(spark, 20_000), branches)
            )
            <= 4 * 1000
        )


def test_profile_table_shuffles_only_key_columns(spark):
    df = (
        make_purchases(spark, 100)
        .withColumn("transaction_id", F.col("cust_ssn"))
        .repartition(2)
    )
    with patch.object(
        type(df), "first", autospec=True, side_effect=type(df).first
    ) as first_spy:
        assert profile_table("transactions", df).counts == (100, 25, 0)
    plans = "".join(
        get_physical_plan(call.args[0]) for call in first_spy.call_args_list
    )
    shuffled_columns = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plans
    )
    assert set(shuffled_columns) == {"transaction_id"}
