"""Value, customer and card distributions: an exact histogram and three sketch-based estimates.

Sketches are fixed-size and mergeable across tasks, so these jobs shuffle no transaction rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import to_whole_cents
from cardlens.operators.bins import histogram
from cardlens.operators.sizing import checkpoint
from cardlens.plans.measures import txn_count

# 2**13 registers give a standard error of about 1.1%.
_HLL_REGISTER_BITS = 13
# Limits the quantile rank error to 1/5000 of the row count.
_QUANTILE_ACCURACY = 5000
_QUANTILE_TASKS = 16_384
# Merge card sketches in this many groups so that no single task has to merge them all.
_SKETCH_PARTITIONS = 1024


def compute_value_histogram(transactions: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram per type. Binning in whole cents keeps the edges exact."""
    value_cents = to_whole_cents(F.col("transaction_value"))
    return histogram(
        transactions, value_cents, num_bins, by=["transaction_type"], padding=50
    ).select(
        "transaction_type",
        "bin_no",
        (F.col("low_edge") / 100).alias("low_edge"),
        (F.col("high_edge") / 100).alias("high_edge"),
        F.col("row_count").alias("txn_count"),
    )


def estimate_value_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate transaction value percentiles per type. Every estimate is an observed value."""
    probabilities = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx(
        "transaction_value", probabilities, _QUANTILE_ACCURACY
    )
    # One task merges all sketches for a type, so cap their number regardless of table size.
    return (
        transactions.where(F.isnotnull("transaction_value"))
        .coalesce(_QUANTILE_TASKS)
        .groupBy("transaction_type")
        .agg(F.count("*").alias("value_count"), estimates.alias("approx_value"))
        .withColumn("level_pct", F.lit(list(percentiles)))
        .withColumn("level", F.explode(F.arrays_zip("level_pct", "approx_value")))
        .select(
            "transaction_type", "level.level_pct", "value_count", "level.approx_value"
        )
    )


def estimate_active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of branch and month; a null key means all values.

    Subtotals union the finest-grained HLL sketches, so a customer counts once in each row.
    """
    group_cols = ["branch_code", "month_key"]
    approx_customers = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "approx_customers"
    )
    return (
        transactions.dropna(subset=[*group_cols, "cust_ssn"])
        .groupBy(group_cols)
        .agg(
            txn_count(),
            F.hll_sketch_agg("cust_ssn", _HLL_REGISTER_BITS).alias("sketch"),
        )
        .cube(*group_cols)
        .agg(F.sum("txn_count").alias("txn_count"), approx_customers)
    )


def find_frequent_cards(transactions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every card with at least ``min_share`` of all transactions, and none below half that.

    Each group of partitions builds a frequent-items sketch with ``20 / min_share`` counters.
    Relative to ``min_share``, the summed error is within [-0.25, +0.14], so the cutoff is 0.7.
    """
    num_counters = round(20 / min_share)
    sketches = checkpoint(
        transactions.where(F.isnotnull("cust_cc_no"))
        .groupBy(F.spark_partition_id() % _SKETCH_PARTITIONS)
        .agg(
            F.expr(f"approx_top_k(cust_cc_no, {num_counters}, {num_counters})").alias(
                "top"
            ),
            txn_count(),
        )
    )
    return (
        sketches.select(F.inline("top"))
        .groupBy(F.col("item").alias("cust_cc_no"))
        .agg(F.sum("count").alias("approx_count"))
        .withColumn("all_count", sketches.agg(F.sum("txn_count")).scalar())
        .where(F.col("approx_count") >= F.col("all_count") * min_share * 0.7)
    )
