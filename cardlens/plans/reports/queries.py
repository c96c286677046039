"""Report query entry points that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.measures import with_state_name
from cardlens.plans.reports import cards, loans, refresh, totals


def totals_for_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and totals for each selectable type, including substring matches."""
    return totals.compute_totals_by_type_match(Dataset(spark, data_dir).transactions)


def totals_for_branch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total value per branch state."""
    dataset = Dataset(spark, data_dir)
    state_totals = totals.compute_totals_by_branch_state(
        dataset.transactions, dataset.branches
    )
    enriched = with_state_name(state_totals, dataset.raw("state_names"), "branch_state")
    return enriched.select("branch_state", "state_name", *totals.MEASURES)


def transactions_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transaction types by transaction count."""
    return cards.transactions_per_type(Dataset(spark, data_dir).transactions)


def type_count_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transaction types in the low, middle and high frequency bins."""
    return cards.type_count_bins(Dataset(spark, data_dir).transactions)


def customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify states by customer count."""
    dataset = Dataset(spark, data_dir)
    return cards.customers_per_state(dataset.cardholders, dataset.raw("state_names"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    dataset = Dataset(spark, data_dir)
    return cards.top_customers(dataset.transactions, dataset.cardholders)


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three months of the year by total spend."""
    return cards.top_months(Dataset(spark, data_dir).transactions)


def healthcare_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by total healthcare transaction value."""
    return cards.branch_totals(Dataset(spark, data_dir).transactions, "Healthcare")


def self_employed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of self-employed applicants who were and were not approved."""
    return loans.self_employed_outcomes(Dataset(spark, data_dir).loans)


def married_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected and approved married men and women as percentages of all applications."""
    return loans.married_outcomes(Dataset(spark, data_dir).loans)


def loan_outcomes_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval and rejection rates for each value of each applicant attribute."""
    return loans.compute_outcomes_by_attribute(Dataset(spark, data_dir).loans)


def refresh_all_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the curated tables to ``target``, then write the seven chart reports there."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.publish("transactions", "customers", "loans", target=target)
    return refresh.refresh_reports(warehouse, dataset.raw("state_names"))
