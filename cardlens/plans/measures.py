"""Shared measures and lookups for jobs that read curated transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import (
    CENT_PARTS,
    cents_from_parts,
    to_cents,
    to_dollars,
    sum_dollars,
)
from cardlens.operators.ordered import SlicedWindowFunction, running_sum
from cardlens.operators.skew import balanced_join


def cents() -> Column:
    """Return the transaction value in cents."""
    return to_cents(F.col("transaction_value"))


def running_cents(amount: Column) -> dict[str, SlicedWindowFunction]:
    """Build the window functions for the running sums of cents used by :func:`running_total`."""
    return {f"{part}_so_far": running_sum(amount[part]) for part in CENT_PARTS}


def running_total() -> Column:
    """Convert the :func:`running_cents` columns to a running total in dollars."""
    cumulative_cents = cents_from_parts(
        *[F.col(f"{part}_so_far") for part in CENT_PARTS]
    )
    return to_dollars(cumulative_cents).alias("running_total")


def txn_count() -> Column:
    """Count transactions, including those with a null value."""
    return F.count("*").alias("txn_count")


def total_value() -> Column:
    """Sum transaction values, rounded to cents. The result is null if all values are null."""
    return sum_dollars(F.col("transaction_value")).alias("total_value")


def zero_if_null(amount: Column) -> Column:
    """Replace a null amount, such as an empty sum, with zero."""
    return F.coalesce(amount, F.lit(0.0))


def filter_valid_dates(transactions: DataFrame) -> DataFrame:
    """Return the transactions that have a valid date."""
    return transactions.where(F.isnotnull("timed"))


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Compute ``txn_count`` and ``total_value`` per ``ssn``, including unknown customers."""
    return transactions.groupBy(F.col("cust_ssn").alias("ssn")).agg(
        txn_count(), total_value()
    )


def build_unique_lookup(df: DataFrame, key: str, column: str) -> DataFrame:
    """Deduplicate to the minimum non-null ``column`` value per key to prevent join fan-out."""
    return df.groupBy(key).agg(F.min(column).alias(column))


def with_branch_column(
    transactions: DataFrame, branches: DataFrame, column: str
) -> DataFrame:
    """Left join a branch column onto transactions. It is null for unknown branches."""
    lookup = build_unique_lookup(branches, "branch_code", column)
    return balanced_join(transactions, lookup, ["branch_code"], "left")


def with_state_name(
    df: DataFrame, state_names: DataFrame, state_column: str
) -> DataFrame:
    """Add the ``state_name`` for the code in ``state_column``, or null if there is no match."""
    lookup = state_names.select(F.col("state_code").alias(state_column), "state_name")
    return balanced_join(df, lookup, [state_column], "left")
