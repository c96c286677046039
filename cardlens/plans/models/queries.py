"""Model jobs over a directory of raw tables. Jobs that write take a warehouse path, ``target``."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.models import approval, segments, spending_patterns
from cardlens.sources.warehouse import Warehouse


def loan_approval_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a loan approval model, and score every application with it."""
    return approval.train_and_score(
        Warehouse(spark, target), Dataset(spark, data_dir).loans
    )


def loan_approval_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval odds ratio for each of five features, controlling for the others."""
    return approval.compute_approval_odds_ratios(Dataset(spark, data_dir).loans)


def customer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by their mix of transaction types."""
    transactions = Dataset(spark, data_dir).transactions
    return segments.segment_customers(Warehouse(spark, target), transactions)


def branch_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each branch's monthly totals and forecast the next month."""
    return spending_patterns.fit_branch_trends(Dataset(spark, data_dir).transactions)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that are high-value outliers for their transaction type."""
    return spending_patterns.find_outlier_purchases(
        Dataset(spark, data_dir).transactions
    )
