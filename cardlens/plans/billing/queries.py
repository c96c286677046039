"""Billing queries over a folder of raw tables. Jobs that write take the warehouse as ``target``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.billing import bills
from cardlens.plans.dataset import Dataset
from cardlens.sources.warehouse import Warehouse


def bill_all_cards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Write every card's bills by month, overwriting only ``months`` if given."""
    transactions = bills.filter_by_months(Dataset(spark, data_dir).transactions, months)
    table = Warehouse(spark, target)["bills"]
    return bills.write_billing_run(table, bills.monthly_bills(transactions), months)


def card_statements(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Write every card's statement lines by month, overwriting only ``months`` if given."""
    data = Dataset(spark, data_dir)
    lines = bills.statement_lines(
        bills.filter_by_months(data.transactions, months), data.branches
    )
    return bills.write_billing_run(
        Warehouse(spark, target)["statement_lines"], lines, months
    )


def restated_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills that need restating because transactions arrived after they were issued."""
    return bills.restated_bills(Dataset(spark, data_dir).deliveries)


def rolling_card_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's rolling 30-day spend, as of every day it was used."""
    return bills.rolling_spend(Dataset(spark, data_dir).transactions)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that appear to have been billed more than once."""
    return bills.double_charges(Dataset(spark, data_dir).transactions)
