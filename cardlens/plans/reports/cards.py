"""Card usage reports. Ties are broken by key so that results are deterministic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import dates, text
from cardlens.operators.bins import histogram, equal_width_bucket
from cardlens.operators.ordered import with_place
from cardlens.operators.sizing import checkpoint, measure
from cardlens.operators.top import top_n_per_group, top_n
from cardlens.plans.measures import (
    customer_totals,
    filter_valid_dates,
    total_value,
    txn_count,
    with_state_name,
)


def _with_top_flag(report: DataFrame) -> DataFrame:
    return report.withColumn("is_top", F.col("place") == 1)


def _count_by_type(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("transaction_type").agg(txn_count())


def transactions_per_type(transactions: DataFrame) -> DataFrame:
    """Count transactions by type, ranked by descending count."""
    order_by = [F.desc("txn_count"), F.asc_nulls_last("transaction_type")]
    return _with_top_flag(with_place(_count_by_type(transactions), order_by))


def type_count_bins(transactions: DataFrame) -> DataFrame:
    """Count transaction types in three frequency bins, with labels such as ``Low (12-340)``."""
    bin_names = ["Low", "Middle", "High"]
    bins = histogram(
        checkpoint(_count_by_type(transactions)), F.col("txn_count"), len(bin_names)
    )
    edges = [F.rint(edge).cast("bigint") for edge in ("low_edge", "high_edge")]
    label = F.format_string(
        "%s (%d-%d)", F.element_at(F.lit(bin_names), F.col("bin_no")), *edges
    )
    return bins.select(
        "bin_no",
        label.alias("bin_label"),
        "low_edge",
        "high_edge",
        F.col("row_count").alias("type_count"),
    )


def customers_per_state(customers: DataFrame, state_names: DataFrame) -> DataFrame:
    """Count customer rows per state, adding the state name and a bucket for colouring the map."""
    counts = measure(
        customers.groupBy("cust_state").agg(F.count("*").alias("customer_count"))
    )
    ranked = with_place(
        counts, [F.desc("customer_count"), F.asc_nulls_last("cust_state")]
    )
    count_class = equal_width_bucket(
        counts.frame, "customer_count", ["LOW", "MIDDLE", "HIGH"]
    )
    return with_state_name(ranked, state_names, "cust_state").select(
        "cust_state",
        F.coalesce("state_name", "cust_state").alias("state_label"),
        "customer_count",
        "place",
        count_class.alias("count_class"),
    )


def top_customers(
    transactions: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top customers by spend with display names; ``chart_position`` reverses the rank.

    Unknown customers are excluded, and duplicate customer records are ranked separately.
    """
    name = text.display_name(
        F.col("first_name"), F.col("middle_name"), F.col("last_name")
    )
    customer_names = customers.select("ssn", name.alias("display_name"))
    name_order = F.asc_nulls_last("display_name")
    # Limit join fan-out from duplicates: at most `count` rows per customer can reach the result.
    capped_names = top_n_per_group(customer_names, ["ssn"], [name_order], count).drop(
        "place"
    )
    candidates = customer_totals(transactions).join(capped_names, "ssn")
    ranked = top_n(
        candidates, [F.desc_nulls_last("total_value"), "ssn", name_order], count
    )
    chart_position = (
        F.row_number().over(Window.orderBy(F.desc("place"))).alias("chart_position")
    )
    return _with_top_flag(
        ranked.select("place", chart_position, "ssn", "display_name", "total_value")
    )


def top_months(transactions: DataFrame, count: int = 3) -> DataFrame:
    """Return the calendar months with the highest total value, aggregated across all years."""
    month_no = dates.month_of_year(F.col("month_key")).alias("month_no")
    totals = filter_valid_dates(transactions).groupBy(month_no).agg(total_value())
    ranked = top_n(totals, [F.desc_nulls_last("total_value"), "month_no"], count)
    month_name = dates.month_name(F.col("month_no")).alias("month_name")
    return ranked.select("month_no", month_name, "total_value", "place")


def branch_totals(
    transactions: DataFrame, transaction_type: str = "Healthcare"
) -> DataFrame:
    """Rank branches by descending total value for one transaction type (exact match)."""
    filtered = transactions.where(F.col("transaction_type") == transaction_type)
    order_by = [F.desc_nulls_last("total_value"), F.asc_nulls_last("branch_code")]
    return _with_top_flag(
        with_place(filtered.groupBy("branch_code").agg(total_value()), order_by)
    )
