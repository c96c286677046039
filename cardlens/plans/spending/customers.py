"""Spending per customer. Repeated customer rows never multiply a transaction here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.dates import parse_day_key
from cardlens.functions.money import sum_cents, to_cents, to_dollars
from cardlens.operators.ordered import ordered_table, row_number
from cardlens.operators.sizing import measure
from cardlens.operators.skew import aggregate_by_keys
from cardlens.operators.top import top_n_per_group
from cardlens.plans.measures import (
    cents,
    customer_totals,
    build_unique_lookup,
    zero_if_null,
    running_cents,
    running_total,
    with_state_name,
)

_PROFILE_DIMENSIONS = ("month_key", "branch_code", "cust_cc_no", "transaction_type")


def build_customer_profiles(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per customer on how much, when, where and on what the card is used.

    One pass counts each customer's transactions by month, by branch, by card and by type. The
    different values are then rows to count, so no customer's values are gathered in memory.
    """
    purchases = transactions.where(F.isnotnull("cust_ssn")).select(
        F.col("cust_ssn").alias("ssn"),
        F.col("timed").cast("int").alias("day"),
        "transaction_value",
        *_PROFILE_DIMENSIONS,
    )
    per_customer = aggregate_by_keys(purchases, ["ssn"], _aggregate_card_usage)
    everyone = customers.select("ssn").distinct().join(per_customer, "ssn", "left")
    return everyone.fillna(
        0, ["txn_count", "active_months", "branch_count", "card_count"]
    )


def _aggregate_card_usage(purchases: DataFrame) -> DataFrame:
    """The profile of every ``ssn`` that has purchases."""
    facet = F.col("facet")
    values = [
        F.when(facet == n, F.col(name)).alias(name)
        for n, name in enumerate(_PROFILE_DIMENSIONS)
    ]
    per_value = (
        purchases.withColumn("cents", cents())
        .withColumn("facet", F.explode(F.lit(list(range(len(_PROFILE_DIMENSIONS))))))
        .groupBy("ssn", facet, *values)
        .agg(
            F.count("*").alias("rows"),
            sum_cents("cents").alias("cents"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    is_type = facet == _PROFILE_DIMENSIONS.index("transaction_type")
    popularity = F.struct(-F.col("rows"), "transaction_type")
    return per_value.groupBy("ssn").agg(
        F.sum(F.when(is_type, F.col("rows"))).alias("txn_count"),
        to_dollars(sum_cents(F.when(is_type, F.col("cents")))).alias("total_value"),
        parse_day_key(F.min("first_day").cast("string")).alias("first_date"),
        parse_day_key(F.max("last_day").cast("string")).alias("last_date"),
        F.count("month_key").alias("active_months"),
        F.count("branch_code").alias("branch_count"),
        F.count("cust_cc_no").alias("card_count"),
        F.min(F.when(F.isnotnull("transaction_type"), popularity))[
            "transaction_type"
        ].alias("top_type"),
    )


def rank_customers_by_spend(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """All buying customers by total spending, with a running total and their third of the list."""
    totals = measure(
        customer_totals(transactions)
        .join(customers.select("ssn").distinct(), "ssn", "left_semi")
        .select("ssn", zero_if_null(F.col("total_value")).alias("total_value"))
    )
    ranked = ordered_table(totals, [F.desc("total_value"), "ssn"]).add(
        place=row_number(), **running_cents(to_cents(F.col("total_value")))
    )
    ahead = (F.col("place") - 1) * 3
    third = F.when(ahead < totals.rows, "HIGH").when(ahead < 2 * totals.rows, "MIDDLE")
    return ranked.rows().select(
        "ssn",
        "total_value",
        "place",
        running_total(),
        third.otherwise("LOW").alias("spend_class"),
    )


def get_top_customers_per_state(
    customers: DataFrame,
    transactions: DataFrame,
    state_names: DataFrame,
    count: int = 10,
) -> DataFrame:
    """The highest-spending customers of each state."""
    homes = build_unique_lookup(customers, "ssn", "cust_state").where(
        F.isnotnull("cust_state")
    )
    candidates = customer_totals(transactions).join(homes, "ssn")
    order = [F.desc_nulls_last("total_value"), "ssn"]
    best = top_n_per_group(candidates, ["cust_state"], order, count)
    label = F.coalesce("state_name", "cust_state").alias("state_label")
    return with_state_name(best, state_names, "cust_state").select(
        "cust_state", "place", label, "ssn", "txn_count", "total_value"
    )
