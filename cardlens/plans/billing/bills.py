"""Bills and itemised statements per card and month."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.dates import parse_day_key
from cardlens.functions.money import CENT_PARTS, cents_from_parts, sum_cents, to_dollars
from cardlens.operators.ordered import ordered_groups, row_number
from cardlens.plans.measures import (
    cents,
    filter_valid_dates,
    zero_if_null,
    running_cents,
    running_total,
    txn_count,
    with_branch_column,
)
from cardlens.sources.warehouse import Table, in_months

BILL_KEYS = ("cust_cc_no", "month_key")

# A month's bills are issued on this day of the next month.
ISSUE_DAY = 3


def filter_billable(transactions: DataFrame) -> DataFrame:
    """Return the transactions that have a card number and a valid date."""
    return filter_valid_dates(transactions).where(F.isnotnull("cust_cc_no"))


def _total_where(condition: Column) -> Column:
    return zero_if_null(to_dollars(sum_cents(F.when(condition, F.col("cents")))))


def monthly_bills(transactions: DataFrame) -> DataFrame:
    """Return each card's charges, refunds and total for every month in which it was used."""
    return (
        filter_billable(transactions)
        .withColumn("cents", cents())
        .groupBy(*BILL_KEYS)
        .agg(
            txn_count(),
            _total_where(F.col("transaction_value") > 0).alias("charges"),
            _total_where(F.col("transaction_value") < 0).alias("refunds"),
            to_dollars(sum_cents("cents")).alias("bill_total"),
        )
    )


def statement_lines(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each bill's line items, numbered by date, with the branch city and a running total."""
    detail_cols = [
        "timed",
        "transaction_id",
        "transaction_value",
        "transaction_type",
        "branch_code",
    ]
    billable = filter_billable(transactions).select(*BILL_KEYS, *detail_cols)
    lines = (
        ordered_groups(
            billable, BILL_KEYS, [F.asc_nulls_last(name) for name in detail_cols]
        )
        .add(line_no=row_number(), **running_cents(cents()))
        .rows()
    )
    return with_branch_column(lines, branches, "branch_city").select(
        *BILL_KEYS,
        "line_no",
        parse_day_key(F.col("timed")).alias("txn_date"),
        "transaction_id",
        "transaction_type",
        "branch_code",
        "branch_city",
        "transaction_value",
        running_total(),
    )


def filter_by_months(
    transactions: DataFrame, months: Collection[str] | None
) -> DataFrame:
    """Return the transactions in ``months``, or all transactions if it is ``None``."""
    return transactions if months is None else transactions.where(in_months(months))


def write_billing_run(
    table: Table, df: DataFrame, months: Collection[str] | None
) -> DataFrame:
    """Overwrite ``months`` (all if ``None``) with a billing run, and return the whole table."""
    return (
        table.replace(df) if months is None else table.replace_months(df, months)
    ).read()


def restated_bills(deliveries: DataFrame, issue_day: int = ISSUE_DAY) -> DataFrame:
    """Return issued, late and final totals for bills with transactions that arrived after issue."""
    month_end = F.last_day(parse_day_key(F.col("timed")))
    is_late = F.col("is_late")
    return (
        filter_billable(deliveries)
        .withColumn("is_late", F.datediff("delivered_on", month_end) > issue_day)
        .withColumn("cents", cents())
        .groupBy(*BILL_KEYS)
        .agg(
            F.count_if(~is_late).alias("issued_count"),
            _total_where(~is_late).alias("issued_total"),
            F.count_if(is_late).alias("late_count"),
            _total_where(is_late).alias("late_total"),
            zero_if_null(to_dollars(sum_cents("cents"))).alias("final_total"),
            F.max("delivered_on").alias("last_delivery"),
        )
        .where(F.col("late_count") > 0)
    )


def rolling_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Return daily spend and spend over the trailing ``days`` days, for each day a card was used.

    The window runs over daily totals, so it holds at most one row per day regardless of volume.
    """
    daily_totals = (
        filter_billable(transactions)
        .groupBy("cust_cc_no", "timed")
        .agg(F.count("*").alias("day_count"), sum_cents(cents()).alias("cents"))
        .withColumn("txn_date", parse_day_key(F.col("timed")))
        .withColumn("day_no", F.unix_date("txn_date"))
    )
    window = (
        Window.partitionBy("cust_cc_no").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        "cust_cc_no",
        "txn_date",
        "day_count",
        zero_if_null(to_dollars(F.col("cents"))).alias("day_total"),
        F.sum("day_count").over(window).alias("period_count"),
        zero_if_null(to_dollars(sum_cents("cents", window))).alias("period_total"),
    )


def double_charges(transactions: DataFrame) -> DataFrame:
    """Find purchases billed under several IDs with the same card, day, branch, type and amount.

    ``excess_value`` is the total of all but one of the charges. A redelivered row keeps its ID, so
    it does not count as a duplicate charge.
    """
    purchase_cols = ["branch_code", "transaction_type", "transaction_value"]
    charges = (
        filter_billable(transactions)
        .where(F.col("transaction_value") > 0)
        .dropna(subset=purchase_cols)
    )
    duplicates = (
        charges.groupBy("cust_cc_no", "timed", *purchase_cols)
        .agg(
            F.count_distinct("transaction_id").alias("charge_count"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
        )
        .where(F.col("charge_count") > 1)
    )
    excess_parts = [cents()[part] * (F.col("charge_count") - 1) for part in CENT_PARTS]
    return duplicates.select(
        "cust_cc_no",
        parse_day_key(F.col("timed")).alias("txn_date"),
        *purchase_cols,
        "charge_count",
        "first_id",
        "last_id",
        to_dollars(cents_from_parts(*excess_parts)).alias("excess_value"),
    )
