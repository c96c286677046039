"""Streaming queries over a directory of raw tables.

Each query processes all available files, stops, and returns its stored output. Called again with
the same ``target``, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.loading.cleaning import TRANSACTION_COLUMNS
from cardlens.sources.warehouse import Warehouse
from cardlens.streaming import figures, ingest


def stream_load_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and load transaction JSON Lines into the curated table, quarantining invalid lines."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    ingest.load_transaction_lines(
        data.stream("extract_lines"), warehouse
    ).awaitTermination()
    return warehouse["transactions"].read().select("line_id", *TRANSACTION_COLUMNS)


def stream_drop_resent(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate incoming transactions, regardless of how often or how late they are resent."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    ingest.deduplicate_transaction_stream(
        data.stream("card_transactions"), warehouse
    ).awaitTermination()
    return warehouse["transactions"].read().select(*TRANSACTION_COLUMNS)


def stream_customer_edits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply incoming edits to the customers table, loading it first if it does not exist."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    if not warehouse["customers"].exists():
        warehouse["customers"].replace(data.keyed_customers)
    ingest.apply_edits(data.stream("customer_edits"), warehouse).awaitTermination()
    return warehouse["customers"].read()


def stream_monthly_bills(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each card's monthly bill from incoming transactions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    figures.track_bills(data.stream("card_transactions"), warehouse).awaitTermination()
    return figures.read_current_bills(warehouse)


def stream_state_daily_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update daily totals per branch state, storing rows over a week late separately."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    stream_df = data.stream("card_transactions")
    figures.track_state_totals(stream_df, data.branches, warehouse).awaitTermination()
    return figures.read_current_state_totals(warehouse)


def stream_top_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the top ten customers by total spend."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    stream_df = data.stream("card_transactions")
    figures.track_top_customers(
        stream_df, data.cardholders, warehouse
    ).awaitTermination()
    return warehouse["leading_customers"].read()


def stream_loan_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update approval metrics per applicant group from incoming loan documents."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    figures.track_loan_outcomes(
        data.stream("loan_responses"), warehouse
    ).awaitTermination()
    return figures.read_current_loan_outcomes(warehouse)
