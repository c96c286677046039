"""Refresh the report tables that back the seven charts."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.profile import union_all
from cardlens.plans.reports import cards, loans
from cardlens.session import run_concurrently
from cardlens.sources.warehouse import Warehouse


class _ChartSpec(NamedTuple):
    table: str
    label: str
    amount: str
    compute: Callable[[], DataFrame]


def refresh_reports(warehouse: Warehouse, state_names: DataFrame) -> DataFrame:
    """Recompute and write the seven reports, and return the union of their labels and amounts.

    The curated tables are opened once, so all reports use the same snapshot even if a load
    commits during the refresh.
    """
    transactions, customers, applications = (
        warehouse[name].read_with_keys()
        for name in ("transactions", "customers", "loans")
    )
    charts = [
        _ChartSpec(
            "transactions_per_type",
            "transaction_type",
            "txn_count",
            partial(cards.transactions_per_type, transactions),
        ),
        _ChartSpec(
            "customers_per_state",
            "state_label",
            "customer_count",
            partial(cards.customers_per_state, customers, state_names),
        ),
        _ChartSpec(
            "top_customers",
            "display_name",
            "total_value",
            partial(cards.top_customers, transactions, customers),
        ),
        _ChartSpec(
            "self_employed_outcomes",
            "category",
            "share_pct",
            partial(loans.self_employed_outcomes, applications),
        ),
        _ChartSpec(
            "married_outcomes",
            "category",
            "share_pct",
            partial(loans.married_outcomes, applications),
        ),
        _ChartSpec(
            "top_months",
            "month_name",
            "total_value",
            partial(cards.top_months, transactions),
        ),
        _ChartSpec(
            "healthcare_by_branch",
            "branch_code",
            "total_value",
            partial(cards.branch_totals, transactions),
        ),
    ]
    refresh_actions = [partial(_refresh_report, warehouse, chart) for chart in charts]
    return union_all(run_concurrently(warehouse.spark, *refresh_actions))


def _refresh_report(warehouse: Warehouse, chart: _ChartSpec) -> DataFrame:
    report = warehouse[chart.table].replace(chart.compute()).read()
    return report.select(
        F.lit(chart.table).alias("report_name"),
        "place",
        F.col(chart.label).cast("string").alias("label_text"),
        F.col(chart.amount).cast("double").alias("amount"),
    )
