"""Spending query entry points that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.spending import customers, distributions, places


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize card usage in one row per customer, including customers with no purchases."""
    dataset = Dataset(spark, data_dir)
    return customers.build_customer_profiles(dataset.cardholders, dataset.transactions)


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and split them into terciles to show spend concentration."""
    dataset = Dataset(spark, data_dir)
    return customers.rank_customers_by_spend(dataset.cardholders, dataset.transactions)


def top_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend in each state."""
    dataset = Dataset(spark, data_dir)
    return customers.get_top_customers_per_state(
        dataset.cardholders, dataset.transactions, dataset.raw("state_names")
    )


def top_branches_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three branches by total value for each transaction type and month."""
    return places.get_top_branches(Dataset(spark, data_dir).transactions)


def zip_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend by customer ZIP code."""
    dataset = Dataset(spark, data_dir)
    return places.compute_zip_month_totals(dataset.transactions, dataset.cardholders)


def state_type_month_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by branch state, type and month, with subtotals for drill-down."""
    dataset = Dataset(spark, data_dir)
    return places.compute_rollup_totals(dataset.transactions, dataset.branches)


def cross_state_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by customer home state and branch state."""
    dataset = Dataset(spark, data_dir)
    return places.compute_cross_state_spend(
        dataset.transactions, dataset.cardholders, dataset.branches
    )


def spend_by_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend by home state at purchase time, so moves do not restate history."""
    dataset = Dataset(spark, data_dir)
    edits = dataset.raw("customer_edits")
    return places.compute_spend_by_state_at_purchase(
        dataset.transactions, dataset.cardholders, edits
    )


def value_histogram_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of transaction values per type."""
    return distributions.compute_value_histogram(Dataset(spark, data_dir).transactions)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of transaction values per type."""
    return distributions.estimate_value_quantiles(Dataset(spark, data_dir).transactions)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts by branch, by month, by both and overall."""
    return distributions.estimate_active_customers(
        Dataset(spark, data_dir).transactions
    )


def approx_frequent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that account for at least 0.1% of all transactions, with estimated counts."""
    return distributions.find_frequent_cards(Dataset(spark, data_dir).transactions)
