"""Service desk queries over a directory of raw tables."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.desk import lookups, pages, replay, requests, views
from cardlens.plans.desk.single import Desk
from cardlens.sources.lookup_keys import NAME_KEYS

WINTER_HEALTHCARE = {
    "type": "Healthcare",
    "start": date(2023, 11, 15),
    "end": date(2024, 3, 15),
}


def _load_inputs(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[DataFrame, ...]:
    data = Dataset(spark, data_dir)
    valid_requests = requests.get_valid_requests(data.raw("desk_requests"), kind)
    transactions = (
        data.transactions if kind.startswith("account") else data.transactions_by_day
    )
    return valid_requests, transactions, data.cardholders


def transactions_by_zip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for each requested customer ZIP code and month, newest first."""
    return lookups.zip_months(*_load_inputs(spark, data_dir, "zip_month"))


def account_by_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's names, branches and cards for each requested SSN."""
    return lookups.lookup_accounts(
        *_load_inputs(spark, data_dir, "account_ssn"), by=["ssn"]
    )


def account_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, branches and cards of all customers matching each requested full name."""
    return lookups.lookup_accounts(
        *_load_inputs(spark, data_dir, "account_name"), by=NAME_KEYS
    )


def history_by_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for each requested SSN and date range, newest first."""
    return lookups.lookup_histories(
        *_load_inputs(spark, data_dir, "history_ssn"), by=["ssn"]
    )


def history_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching customers' transactions for each requested full name and date range."""
    return lookups.lookup_histories(
        *_load_inputs(spark, data_dir, "history_name"), by=NAME_KEYS
    )


def monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill total for each requested card and month."""
    data = Dataset(spark, data_dir)
    return lookups.bills(
        requests.get_valid_requests(data.raw("desk_requests"), "bill"),
        data.transactions,
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its rejection reason, if any."""
    data = Dataset(spark, data_dir)
    return requests.validate(
        data.raw("desk_requests"), data.transactions, data.cardholders
    )


def parse_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the start and end dates of each history request."""
    return requests.parse_history_periods(Dataset(spark, data_dir).raw("desk_requests"))


def answer_request_batch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load customers and transactions into ``target``, then process and record every request."""
    data = Dataset(spark, data_dir)
    warehouse = data.publish("customers", "transactions", target=target)
    return pages.process_request_batch(warehouse, data.raw("desk_requests"))


def request_answer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full results for requests of every kind, in pages of 1,000 rows."""
    data = Dataset(spark, data_dir)
    tables = data.transactions_by_day, data.cardholders
    return pages.get_paginated_results(data.raw("desk_requests"), *tables)


def replay_desk_session(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load customers and transactions, then replay the edits and requests in event-time order."""
    data = Dataset(spark, data_dir)
    warehouse = data.publish("customers", "transactions", target=target)
    replay.replay_session(
        warehouse, data.raw("desk_requests"), data.raw("customer_edits")
    )
    return warehouse["session_answers"].read()


def desk_menu_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction types and branch states available for totals queries."""
    data = Dataset(spark, data_dir)
    return Desk(data.transactions, data.cardholders, data.branches).choices()


def latest_transactions_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest page of transactions, the service desk's initial view."""
    return pages.get_latest_pages(Dataset(spark, data_dir).transactions)


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = views.DAILY_SPEND_BY_STATE_SQL,
    parameters: Mapping[str, Any] = WINTER_HEALTHCARE,
) -> DataFrame:
    """Run SQL against the views. Defaults to daily healthcare spending for winter 2023-24."""
    data = Dataset(spark, data_dir)
    return views.run_statement(data.transactions, data.customers, statement, parameters)
