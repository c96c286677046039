"""Field-level checks for malformed values, unknown states and values nulled during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.profile import union_with_labels
from cardlens.operators.skew import balanced_join
from cardlens.plans.edits.rules import FIELD_VALIDATORS
from cardlens.plans.loading import cleaning

_CHECKED_FIELDS = {
    "card": "credit_card_no",
    "zip": "cust_zip",
    "phone": "cust_phone",
    "email": "cust_email",
}


def check_customer_fields(raw_customers: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Validate each customer's card, raw ZIP, formatted phone and email against the edit rules.

    Adds a boolean column per check and a ``reason`` column naming the first failed check.
    """
    customers = cleaning.clean_customers(
        raw_customers.withColumn("zip_text", F.col("cust_zip")),
        area_codes,
        keep=["zip_text"],
    ).withColumn("cust_zip", F.col("zip_text"))
    flags = {
        f"{check}_ok": FIELD_VALIDATORS[name](F.col(name))
        for check, name in _CHECKED_FIELDS.items()
    }
    reason = F.coalesce(
        *[F.when(~F.col(f"{check}_ok"), check) for check in _CHECKED_FIELDS]
    )
    validated = customers.select("ssn", *_CHECKED_FIELDS.values()).withColumns(flags)
    return validated.withColumn("reason", reason)


def find_lookup_misses(
    customers: DataFrame,
    branches: DataFrame,
    area_codes: DataFrame,
    state_names: DataFrame,
) -> DataFrame:
    """Count rows and keys per customer or branch state with no matching area code or name."""
    customer_states = customers.select("cust_state", "ssn")
    branch_states = branches.select("branch_state", "branch_code")
    checks = {
        "customer_area_code": _find_unmatched_states(
            customer_states, area_codes.select("area_region")
        ),
        "customer_state_name": _find_unmatched_states(
            customer_states, state_names.select("state_code")
        ),
        "branch_state_name": _find_unmatched_states(
            branch_states, state_names.select("state_code")
        ),
    }
    return (
        union_with_labels(checks, "check_name")
        .groupBy("check_name", "state_text")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("key").alias("key_count")
        )
    )


def _find_unmatched_states(states_and_keys: DataFrame, lookup: DataFrame) -> DataFrame:
    source = states_and_keys.toDF("state_text", "key")
    return balanced_join(source, lookup.toDF("state_text"), ["state_text"], "left_anti")


def compute_cleaning_losses(
    customers: DataFrame,
    branches: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    area_codes: DataFrame,
) -> DataFrame:
    """Count missing, nulled and defaulted values for each converted column of the raw tables."""
    is_date_missing = F.isnull("txn_year") | F.isnull("txn_month") | F.isnull("txn_day")
    customers = _with_missing_flags(customers, "cust_zip", "cust_phone", "last_updated")
    branches = _with_missing_flags(
        branches, "branch_zip", "branch_phone", "last_updated"
    )
    transactions = _with_missing_flags(transactions, timed=is_date_missing)
    cleaned = {
        "customers": cleaning.clean_customers(customers, area_codes, keep=["missing"]),
        "branches": cleaning.clean_branches(branches, keep=["missing"]),
        "transactions": cleaning.clean_transactions(transactions, keep=["missing"]),
        "loans": cleaning.clean_loans(
            _with_missing_flags(loans, "dependents", "credit_history")
        ),
    }
    return union_with_labels(
        {name: _count_losses(df) for name, df in cleaned.items()}, "table_name"
    )


def _with_missing_flags(
    df: DataFrame, *columns: str, **conditions: Column
) -> DataFrame:
    """Add a ``missing`` struct that flags whether each column's raw value is missing."""
    flags = {name: F.isnull(name) for name in columns} | conditions
    return df.withColumn(
        "missing", F.struct(*[flag.alias(name) for name, flag in flags.items()])
    )


def _count_losses(cleaned: DataFrame) -> DataFrame:
    counts = []
    for name in cleaned.schema["missing"].dataType.names:
        was_missing = F.col("missing")[name]
        counts.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(was_missing).alias("missing_count"),
                F.count_if(~was_missing & F.isnull(name)).alias("lost_count"),
                F.count_if(was_missing & F.isnotnull(name)).alias("defaulted_count"),
            )
        )
    return cleaned.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
