"""Counts and totals per transaction type and per branch state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import format_money, sum_cents, to_dollars
from cardlens.operators.text_matching import with_contained_values
from cardlens.plans.measures import cents, total_value, txn_count

MEASURES = ("txn_count", "total_value", "total_text")


def _with_total_text(totals: DataFrame) -> DataFrame:
    return totals.withColumn("total_text", format_money(F.col("total_value")))


def compute_totals_by_type(transactions: DataFrame) -> DataFrame:
    """Compute the count, total and formatted total per transaction type."""
    valid_txns = transactions.where(F.isnotnull("transaction_type"))
    return _with_total_text(
        valid_txns.groupBy("transaction_type").agg(txn_count(), total_value())
    )


def compute_totals_by_type_match(transactions: DataFrame) -> DataFrame:
    """For each selectable type, return the totals of every type containing it as a substring.

    For example, ``Travel`` also matches ``Travel Insurance``; ``is_exact`` flags exact matches.
    """
    matches = with_contained_values(
        compute_totals_by_type(transactions), "transaction_type", "chosen_type"
    )
    is_exact = F.col("chosen_type") == F.col("transaction_type")
    return matches.select(
        "chosen_type", "transaction_type", is_exact.alias("is_exact"), *MEASURES
    )


def compute_totals_by_branch_state(
    transactions: DataFrame, branches: DataFrame
) -> DataFrame:
    """Compute the count, total and formatted total per branch state.

    A branch listed twice is counted twice. Transactions are aggregated before the join.
    """
    branch_totals = transactions.groupBy("branch_code").agg(
        txn_count(), sum_cents(cents()).alias("cents")
    )
    branch_states = branches.where(F.isnotnull("branch_state")).select(
        "branch_code", "branch_state"
    )
    return _with_total_text(
        branch_totals.join(branch_states, "branch_code")
        .groupBy("branch_state")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            to_dollars(sum_cents("cents")).alias("total_value"),
        )
    )
