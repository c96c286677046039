"""Cleaning rules that transform raw rows into the four curated tables.

Rows with a null key are dropped (except loans); every other row yields exactly one output row.
Values that cannot be converted become null instead of failing the load. ``keep`` lists extra
columns to pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import dates, text
from cardlens.operators.skew import balanced_join
from cardlens.plans.measures import with_state_name
from cardlens.sources.lookup_keys import LOOKUP_KEYS, name_keys

TABLE_KEYS = {
    "customers": "ssn",
    "branches": "branch_code",
    "transactions": "transaction_id",
    "loans": "application_id",
}
CUSTOMER_COLUMNS = (
    "ssn",
    "first_name",
    "middle_name",
    "last_name",
    "credit_card_no",
    "full_street_address",
    "cust_city",
    "cust_state",
    "cust_country",
    "cust_zip",
    "cust_phone",
    "cust_email",
    "last_updated",
)
TRANSACTION_COLUMNS = (
    "cust_cc_no",
    "timed",
    "cust_ssn",
    "branch_code",
    "transaction_type",
    "transaction_value",
    "transaction_id",
)

# Placeholder for branches with a null ZIP code.
DEFAULT_BRANCH_ZIP = "99999"


def get_region_area_codes(area_codes: DataFrame) -> DataFrame:
    """Return each region's highest ``area_code`` (used for customer phones) and its code count."""
    return area_codes.groupBy("area_region").agg(
        F.max("area_code").alias("area_code"), F.count("*").alias("code_count")
    )


def describe_regions(area_codes: DataFrame, state_names: DataFrame) -> DataFrame:
    """Return :func:`get_region_area_codes` with the full name of each region that is a state."""
    return with_state_name(
        get_region_area_codes(area_codes), state_names, "area_region"
    )


def normalize_name_case() -> dict[str, Column]:
    """Return expressions that title-case first and last names and lowercase the middle name."""
    return {
        "first_name": text.title_name(F.col("first_name")),
        "middle_name": F.lower("middle_name"),
        "last_name": text.title_name(F.col("last_name")),
    }


def clean_cardholders(raw: DataFrame) -> DataFrame:
    """Apply only the key, name and ZIP rules of :func:`clean_customers` for lookups and reports."""
    zip_code = {"cust_zip": text.spelled_integer(F.col("cust_zip"))}
    return raw.where(F.isnotnull("ssn")).withColumns(
        normalize_name_case() | name_keys() | zip_code
    )


def clean_customers(
    raw: DataFrame, area_codes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize names, build addresses, add area codes by state, and parse ZIPs and timestamps."""
    state_area_codes = get_region_area_codes(area_codes).select(
        F.col("area_region").alias("cust_state"), "area_code"
    )
    cleaned_columns = {
        "full_street_address": text.street_address(
            F.col("apt_no"), F.col("street_name")
        ),
        "cust_phone": text.format_phone(F.col("cust_phone"), F.col("area_code")),
        "last_updated": dates.parse_instant(F.col("last_updated")),
    }
    with_codes = balanced_join(
        clean_cardholders(raw), state_area_codes, ["cust_state"], "left"
    )
    return with_codes.withColumns(cleaned_columns).select(*CUSTOMER_COLUMNS, *keep)


def keyed_customers(
    raw: DataFrame, area_codes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`clean_customers`, retaining the name lookup keys stored with the table."""
    return clean_customers(raw, area_codes, keep=[*LOOKUP_KEYS["customers"], *keep])


def clean_branches(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill null ZIPs with the default, format phone numbers, and parse ZIPs and timestamps."""
    zip_text = F.coalesce("branch_zip", F.lit(DEFAULT_BRANCH_ZIP))
    return raw.where(F.isnotnull("branch_code")).select(
        "branch_code",
        "branch_name",
        "branch_street",
        "branch_city",
        "branch_state",
        text.spelled_integer(zip_text).alias("branch_zip"),
        text.format_phone(F.col("branch_phone")).alias("branch_phone"),
        dates.parse_instant(F.col("last_updated")).alias("last_updated"),
        *keep,
    )


def clean_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Combine the year, month and day columns into the day key ``timed``.

    Also adds ``month_key``, the partition column of the stored table.
    """
    day_key = dates.day_key_from_parts(
        F.col("txn_year"), F.col("txn_month"), F.col("txn_day")
    )
    cleaned = raw.where(F.isnotnull("transaction_id")).select(
        F.col("credit_card_no").alias("cust_cc_no"),
        day_key.alias("timed"),
        "cust_ssn",
        "branch_code",
        "transaction_type",
        "transaction_value",
        "transaction_id",
        *keep,
    )
    return cleaned.withColumn("month_key", dates.day_key_to_month_key(F.col("timed")))


def clean_loans(raw: DataFrame) -> DataFrame:
    """Parse dependents and credit history as integers, preserving all rows and other columns."""
    return raw.withColumns(
        {
            "dependents": text.open_ended_count(F.col("dependents")),
            "credit_history": text.spelled_integer(F.col("credit_history")),
        }
    )
