"""Data quality checks over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import profile
from cardlens.plans.dataset import Dataset
from cardlens.plans.loading.cleaning import TABLE_KEYS
from cardlens.plans.quality import integrity, values


def _get_raw_tables(data: Dataset) -> dict[str, DataFrame]:
    """Map each curated table name to its raw source DataFrame."""
    return {
        "customers": data.raw("card_customers"),
        "branches": data.raw("bank_branches"),
        "transactions": data.raw("card_transactions").drop("delivered_on"),
        "loans": data.raw("loan_applications"),
    }


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the four source tables, identifying exact duplicates."""
    sources = _get_raw_tables(Dataset(spark, data_dir))
    violations = {
        name: profile.find_key_violations(sources[name], key)
        for name, key in TABLE_KEYS.items()
    }
    return profile.union_with_labels(violations, "table_name")


def validate_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each customer's card number, ZIP, phone and email against the edit rules."""
    data = Dataset(spark, data_dir)
    return values.check_customer_fields(
        data.raw("card_customers"), data.raw("phone_area_codes")
    )


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state codes in use that are missing from the area code or state name lookup."""
    data = Dataset(spark, data_dir)
    area_codes = data.raw("phone_area_codes")
    state_names = data.raw("state_names")
    return values.find_lookup_misses(
        data.cardholders, data.branches, area_codes, state_names
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each converted column that become null during cleaning."""
    data = Dataset(spark, data_dir)
    return values.compute_cleaning_losses(
        **_get_raw_tables(data), area_codes=data.raw("phone_area_codes")
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that reference an unknown customer or branch."""
    data = Dataset(spark, data_dir)
    return integrity.find_orphan_transactions(
        data.transactions, data.cardholders, data.branches
    )


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer, branch and monthly totals with the overall transaction total."""
    data = Dataset(spark, data_dir)
    return integrity.reconcile(data.transactions, data.cardholders, data.branches)


def cards_not_on_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used that differ from the customer's card on file, with a reason for each."""
    data = Dataset(spark, data_dir)
    edits = data.raw("customer_edits")
    return integrity.find_cards_not_on_file(data.transactions, data.cardholders, edits)
