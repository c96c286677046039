"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from cardlens.catalog import QUERIES
from cardlens.plans.dataset import Dataset
from tests.helpers import get_physical_plan


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("table", ["branches", "transactions", "loans"])
def test_cleaning_uses_only_narrow_transformations(spark, small_data, table):
    plan = get_physical_plan(getattr(Dataset(spark, small_data), table))
    assert set(get_plan_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


def test_customer_cleaning_prunes_unused_columns(spark, small_data):
    customers = Dataset(spark, small_data).customers
    assert "BroadcastHashJoin" in get_plan_operators(get_physical_plan(customers))
    assert get_scanned_columns(
        get_physical_plan(customers.select("ssn", "cust_zip"))
    ) == {"ssn", "cust_zip"}


@pytest.mark.parametrize(
    "name",
    [
        "self_employed_outcomes",
        "married_outcomes",
        "loan_outcomes_by_group",
        "top_months",
    ],
)
def test_report_uses_one_scan_and_one_shuffle_of_partial_aggregates(
    spark, small_data, name
):
    operators = get_plan_operators(get_physical_plan(QUERIES[name](spark, small_data)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_filters_and_projections_are_pushed_down(spark, small_data):
    plan = get_physical_plan(QUERIES["self_employed_outcomes"](spark, small_data))
    assert "EqualTo(self_employed,Yes)" in plan
    assert get_scanned_columns(plan) == {"self_employed", "application_status"}
    sql_plan = get_physical_plan(QUERIES["sql_over_views"](spark, small_data))
    assert "EqualTo(transaction_type,Healthcare)" in sql_plan


@pytest.mark.parametrize(
    "name",
    ["latest_transactions_page", "top_customers_per_state", "top_branches_per_type"],
)
def test_top_n_applies_group_limit_before_shuffle(spark, small_data, name):
    operators = get_plan_operators(get_physical_plan(QUERIES[name](spark, small_data)))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize("name", ["read_customer_lines", "infer_extract_schema"])
def test_json_is_parsed_once(spark, small_data, name):
    assert get_physical_plan(QUERIES[name](spark, small_data)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "totals_for_type",
        "type_count_bins",
        "customers_per_state",
        "branch_spend_trend",
        "spend_by_state_at_purchase",
        "account_by_name",
        "orphan_transactions",
    ],
)
def test_large_data_plans_avoid_cartesian_joins_and_unbounded_broadcasts(
    spark, small_data, as_if_large, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    # Only bounded broadcasts remain: carry-over values between slices and hot-key buckets.
    bounded_broadcasts = plan.count("Left keys [1]: [_part]") + plan.count(
        "Right keys [1]: [_bucket]"
    )
    assert get_plan_operators(plan).count("BroadcastHashJoin") == bounded_broadcasts
