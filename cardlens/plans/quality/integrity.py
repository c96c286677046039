"""Referential integrity checks for missing or duplicate customer, branch and card matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.sizing import measure
from cardlens.operators.skew import balanced_join, flag_matches
from cardlens.plans.measures import total_value, txn_count


def find_orphan_transactions(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Find transactions with an unknown customer or branch, which inner joins would drop."""
    columns = ["transaction_id", "cust_ssn", "branch_code", "transaction_value"]
    ssns = customers.select(F.col("ssn").alias("cust_ssn"))
    flagged = flag_matches(transactions.select(columns), ssns, "customer_known")
    flagged = flag_matches(flagged, branches.select("branch_code"), "branch_known")
    orphans = flagged.where(~(F.col("customer_known") & F.col("branch_known")))
    return orphans.select(*columns, "customer_known", "branch_known")


def reconcile(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Aggregate transactions by customer and branch match cardinality and by date validity.

    Reports that join drop the ``none`` rows and duplicate the ``many`` rows, and monthly reports
    drop undated rows. ``customer_pairs`` and ``branch_pairs`` are the row counts of those joins.
    """
    per_ssn = customers.groupBy(F.col("ssn").alias("cust_ssn")).agg(
        F.count("*").alias("customers")
    )
    per_branch = branches.groupBy("branch_code").agg(F.count("*").alias("branches"))
    projected = transactions.select(
        "cust_ssn",
        "branch_code",
        "transaction_value",
        F.isnotnull("timed").alias("is_dated"),
    )
    joined = balanced_join(projected, per_ssn, ["cust_ssn"], "left")
    joined = balanced_join(joined, per_branch, ["branch_code"], "left")
    return (
        joined.fillna(0, ["customers", "branches"])
        .groupBy(
            _match_cardinality("customers").alias("customer_match"),
            _match_cardinality("branches").alias("branch_match"),
            "is_dated",
        )
        .agg(
            txn_count(),
            total_value(),
            F.sum("customers").alias("customer_pairs"),
            F.sum("branches").alias("branch_pairs"),
        )
    )


def _match_cardinality(column: str) -> Column:
    return (
        F.when(F.col(column) == 0, "none")
        .when(F.col(column) == 1, "one")
        .otherwise("many")
    )


def find_cards_not_on_file(
    transactions: DataFrame, customers: DataFrame, edits: DataFrame
) -> DataFrame:
    """Find cards in a known customer's transactions that do not match their card on file.

    ``explanation`` is ``replacement`` if the customer ever requested that card in an edit,
    otherwise ``other_customer`` if it is on file for someone else, otherwise ``unknown``.
    """
    join_keys = ["cust_ssn", "cust_cc_no"]
    on_file = customers.select("ssn", "credit_card_no").toDF(*join_keys)
    card_edits = edits.where(F.col("field_name") == "credit_card_no")
    requested_cards = card_edits.select("ssn", "new_value").toDF(*join_keys).distinct()
    unmatched = measure(
        transactions.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(txn_count(), total_value())
        .join(on_file.distinct(), join_keys, "left_anti")
        .join(
            requested_cards.withColumn("was_asked_for", F.lit(True)), join_keys, "left"
        )
    )
    known_customer_cards = balanced_join(
        unmatched, on_file.select("cust_ssn").distinct(), ["cust_ssn"], "left_semi"
    )
    explanation = (
        F.when(F.col("was_asked_for"), "replacement")
        .when(F.col("is_on_file"), "other_customer")
        .otherwise("unknown")
    )
    return flag_matches(
        known_customer_cards,
        on_file.select("cust_cc_no"),
        "is_on_file",
        probe=unmatched,
    ).select(*join_keys, explanation.alias("explanation"), "txn_count", "total_value")
