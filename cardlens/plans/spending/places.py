"""Spending by branch, ZIP code and state. Duplicate customers or branches never inflate totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import dates
from cardlens.functions.money import percent, sum_cents, to_dollars
from cardlens.operators.skew import balanced_join, aggregate_by_keys
from cardlens.operators.top import top_n_per_group
from cardlens.plans.measures import (
    cents,
    filter_valid_dates,
    build_unique_lookup,
    total_value,
    txn_count,
    with_branch_column,
)


def get_top_branches(transactions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` branches by total value for each transaction type and month."""
    group_cols = ["transaction_type", "month_key"]
    totals = (
        transactions.dropna(subset=[*group_cols, "branch_code"])
        .groupBy(*group_cols, "branch_code")
        .agg(txn_count(), total_value())
    )
    top_branches = top_n_per_group(
        totals, group_cols, [F.desc_nulls_last("total_value"), "branch_code"], top_n
    )
    return top_branches.select(
        *group_cols, "place", "branch_code", "txn_count", "total_value"
    )


def compute_zip_month_totals(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute transaction count, active customers and spend per customer ZIP code and month."""
    customer_zips = build_unique_lookup(customers, "ssn", "cust_zip").where(
        F.isnotnull("cust_zip")
    )
    return (
        filter_valid_dates(transactions)
        .groupBy(F.col("cust_ssn").alias("ssn"), "month_key")
        .agg(txn_count(), sum_cents(cents()).alias("cents"))
        .join(customer_zips, "ssn")
        .groupBy("cust_zip", "month_key")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count("*").alias("customer_count"),
            to_dollars(sum_cents("cents")).alias("total_value"),
        )
    )


def compute_rollup_totals(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute totals by branch state, type and month, rolled up to a grand total.

    ``detail_level`` is the number of columns a row is grouped by, which distinguishes a subtotal
    from a group with a null key.
    """
    dimensions = ["branch_state", "transaction_type", "month_key"]
    detail_level = F.col("detail_level")
    rollup_cols = [
        F.when(detail_level > i, F.col(name)).alias(name)
        for i, name in enumerate(dimensions)
    ]

    def aggregate_per_customer(purchases: DataFrame) -> DataFrame:
        return (
            purchases.withColumn("cents", cents())
            .withColumn(
                "detail_level", F.explode(F.lit(list(range(len(dimensions) + 1))))
            )
            .groupBy("cust_ssn", detail_level, *rollup_cols)
            .agg(txn_count(), sum_cents("cents").alias("cents"))
        )

    enriched = with_branch_column(transactions, branches, "branch_state")
    purchases = enriched.select("cust_ssn", *dimensions, "transaction_value")
    return (
        aggregate_by_keys(purchases, ["cust_ssn"], aggregate_per_customer)
        .groupBy(detail_level, *dimensions)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count("cust_ssn").alias("customer_count"),
            to_dollars(sum_cents("cents")).alias("total_value"),
        )
    )


def compute_cross_state_spend(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Aggregate by home and branch state, with each pair's share of the home state's count."""
    customer_states = build_unique_lookup(
        customers, "ssn", "cust_state"
    ).withColumnRenamed("ssn", "cust_ssn")
    purchases = transactions.select("cust_ssn", "branch_code", "transaction_value")
    enriched = balanced_join(purchases, customer_states, ["cust_ssn"])
    state_pair_totals = (
        with_branch_column(enriched, branches, "branch_state")
        .dropna(subset=["cust_state", "branch_state"])
        .groupBy("cust_state", "branch_state")
        .agg(txn_count(), total_value())
    )
    home_state_txn_count = F.sum("txn_count").over(Window.partitionBy("cust_state"))
    return state_pair_totals.select(
        "cust_state",
        "branch_state",
        (F.col("cust_state") == F.col("branch_state")).alias("is_home"),
        "txn_count",
        "total_value",
        percent(F.col("txn_count"), home_state_txn_count).alias("share_pct"),
    )


def compute_spend_by_state_at_purchase(
    transactions: DataFrame, customers: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute monthly spend by the customer's home state as of each purchase date.

    A state change takes effect the day after its edit. Daily totals and state changes are unioned
    and forward-filled rather than joined, so each customer's window has at most two rows per day
    regardless of transaction volume.
    """
    daily_totals = (
        filter_valid_dates(transactions)
        .groupBy(F.col("cust_ssn").alias("ssn"), "timed")
        .agg(txn_count(), sum_cents(cents()).alias("cents"))
        .withColumn("day", dates.parse_day_key(F.col("timed")))
    )
    # Purchases sort before a same-day state change because their moved_to is null.
    customer_window = Window.partitionBy("ssn").orderBy(
        "day", F.asc_nulls_first("moved_to")
    )
    initial_states = build_unique_lookup(
        customers, "ssn", "cust_state"
    ).withColumnRenamed("cust_state", "filed")
    totals_with_state = (
        daily_totals.unionByName(
            _get_daily_state_changes(customers, edits), allowMissingColumns=True
        )
        .withColumn(
            "moved_to", F.last("moved_to", ignorenulls=True).over(customer_window)
        )
        .where(F.isnotnull("timed"))
        .join(initial_states, "ssn")
        .withColumn("cust_state", F.coalesce("moved_to", "filed"))
    )
    has_moved = ~F.col("cust_state").eqNullSafe(F.col("filed"))
    return totals_with_state.groupBy(
        "cust_state", dates.day_key_to_month_key(F.col("timed")).alias("month_key")
    ).agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum(F.when(has_moved, F.col("txn_count")).otherwise(0)).alias("moved_count"),
        to_dollars(sum_cents("cents")).alias("total_value"),
    )


def _get_daily_state_changes(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the latest state edit that fits the column width, per customer and UTC day."""
    max_length = customers.agg(
        F.greatest(F.max(F.length("cust_state")), F.lit(1))
    ).scalar()
    return (
        edits.where(
            (F.col("field_name") == "cust_state")
            & (F.length("new_value") <= max_length)
        )
        .groupBy("ssn", dates.utc_date(F.col("edited_at")).alias("day"))
        .agg(F.max_by("new_value", F.struct("edited_at", "edit_id")).alias("moved_to"))
    )
