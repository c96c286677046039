"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from cardlens import sqlspec
from cardlens.plans.spending import distributions, queries
from tests.helpers import collect_rows, run_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(query_name, data_dir):
    return collect_rows(run_sql(sqlspec.get_statement(query_name), data_dir))


def test_active_customers(spark, data_dir):
    exact_rows = get_exact_rows("exact_active_customers", data_dir)
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_active_customers(spark, data_dir))
    }
    assert estimates.keys() == {row[:3] for row in exact_rows}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(0.05 * row[3], 2) for row in exact_rows
    )


def test_value_quantiles(spark, data_dir):
    values = dict(get_exact_rows("sorted_values_per_type", data_dir))
    approx_rows = collect_rows(queries.approx_value_quantiles(spark, data_dir))
    assert {row[:2] for row in approx_rows} == {
        (t, p) for t in values for p in (25, 50, 75, 90, 99)
    }
    for txn_type, percentile, count, estimate in approx_rows:
        assert count == len(values[txn_type])
        min_rank = bisect_left(values[txn_type], estimate) + 1
        max_rank = bisect_right(values[txn_type], estimate)
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def check_frequent_cards(approx_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {card: estimate for card, estimate, _ in approx_rows}
    assert {reported_total for *_, reported_total in approx_rows} == {total}
    assert {
        card for card, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    assert all(exact_counts[card] >= 0.0005 * total for card in estimates)
    assert all(
        abs(exact_counts[card] - estimates[card]) <= 0.0005 * total
        for card in estimates
    )


def test_frequent_cards(spark, data_dir, as_if_large):
    approx_rows = collect_rows(queries.approx_frequent_cards(spark, data_dir))
    check_frequent_cards(
        approx_rows, dict(get_exact_rows("transactions_per_card", data_dir))
    )


def test_frequent_cards_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    # Assign every tenth row to one of 150 cards, with frequencies rising linearly from 0 to 0.13%.
    hot_card = -F.floor(F.sqrt(F.pmod(F.xxhash64(row_id), F.lit(150**2))))
    card = (
        F.when(row_id % 10 == 0, hot_card)
        .otherwise(row_id)
        .cast("string")
        .alias("cust_cc_no")
    )
    transactions_df = spark.range(0, 600_000, numPartitions=3).select(card)
    exact_counts = dict(collect_rows(transactions_df.groupBy("cust_cc_no").count()))
    check_frequent_cards(
        collect_rows(distributions.find_frequent_cards(transactions_df)), exact_counts
    )
