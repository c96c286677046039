"""Identity resolution over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.identity import linking


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who share cards or email addresses and compute each group's total spend."""
    data = Dataset(spark, data_dir)
    return linking.find_linked_accounts(data.cardholders, data.transactions)


def resolve_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one ID per person, even if they enrolled again under a misspelled name."""
    return linking.resolve_people(Dataset(spark, data_dir).raw("card_customers"))
