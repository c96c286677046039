"""Internal columns stored alongside the curated ones to make lookups exact and efficient.

Transactions store their month as the partition column, and their day as a date so that date range
filters are pushed down to the scan. Customers store their first and last names lowercased from the
source, since title casing conflates letters such as the dotless i (U+0131) and ``i``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.dates import day_key_to_month_key, parse_day_key

MONTH = "month_key"
PURCHASE_DATE = "purchase_date"
KEY_BY_NAME_COLUMN = {"first_name": "first_name_key", "last_name": "last_name_key"}
# Keys for matching a full name. The middle name is already stored in lowercase.
NAME_KEYS = ("first_name_key", "middle_name", "last_name_key")

LOOKUP_KEYS = {
    "transactions": (MONTH, PURCHASE_DATE),
    "customers": tuple(KEY_BY_NAME_COLUMN.values()),
}


def name_keys() -> dict[str, Column]:
    """Return the lookup key expressions for the first and last name."""
    return {key: F.lower(name) for name, key in KEY_BY_NAME_COLUMN.items()}


def with_lookup_keys(table: str, df: DataFrame) -> DataFrame:
    """Add any missing lookup keys that can be derived from a curated table's columns."""
    key_exprs = {}
    if table == "transactions" and "timed" in df.columns:
        key_exprs = {
            MONTH: day_key_to_month_key(F.col("timed")),
            PURCHASE_DATE: parse_day_key(F.col("timed")),
        }
    elif table == "customers" and KEY_BY_NAME_COLUMN.keys() <= {*df.columns}:
        key_exprs = name_keys()
    return df.withColumns(
        {key: key_exprs[key] for key in key_exprs if key not in df.columns}
    )


def without_lookup_keys(table: str, df: DataFrame) -> DataFrame:
    """Drop a table's lookup keys, leaving its published columns."""
    return df.drop(*LOOKUP_KEYS.get(table, ()))
