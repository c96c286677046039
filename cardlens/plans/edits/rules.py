"""Validation and normalization rules for customer edits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import text, validators
from cardlens.operators.profile import string_widths
from cardlens.operators.skew import flag_matches
from cardlens.plans.loading.cleaning import CUSTOMER_COLUMNS

EDITABLE_FIELDS = tuple(
    name for name in CUSTOMER_COLUMNS if name not in ("ssn", "last_updated")
)

# Format validators for new values. Fields not listed here accept any string.
FIELD_VALIDATORS = {
    "credit_card_no": validators.is_card_number,
    "cust_zip": validators.is_zip_code,
    "cust_phone": validators.is_phone,
    "cust_email": validators.is_email,
}


def get_field_widths(customers: DataFrame) -> dict[str, int]:
    """Return the width of each customer string column, used as the length limit for edits."""
    return {
        row.column_name: row.fitted_width for row in string_widths(customers).collect()
    }


def validate_edits(
    edits: DataFrame, customers: DataFrame, widths: Mapping[str, int]
) -> DataFrame:
    """Deduplicate and validate edits, giving each a ``stored_value`` or a rejection ``reason``.

    Reasons in order of precedence: ``unknown_ssn``, ``not_editable``, ``bad_value``, ``too_long``.
    """
    field = F.col("field_name")
    value = F.col("new_value")
    reason = (
        F.when(~F.col("is_customer"), "unknown_ssn")
        .when(field.isNull() | ~field.isin(*EDITABLE_FIELDS), "not_editable")
        .when(value.isNull(), "bad_value")
    )
    for name, is_valid in FIELD_VALIDATORS.items():
        reason = reason.when((field == name) & ~is_valid(value), "bad_value")
    max_length = F.map_from_arrays(F.lit(list(widths)), F.lit(list(widths.values())))[
        field
    ]
    reason = reason.when(F.length("normalized") > max_length, "too_long")

    raw_edits = edits.select("edit_id", "ssn", "field_name", "edited_at", "new_value")
    # Resent edits are exact duplicate rows, so distinct() is enough to deduplicate them.
    return (
        flag_matches(raw_edits, customers.select("ssn"), "is_customer")
        .distinct()
        .withColumn("normalized", _normalize_value(field, value))
        .withColumn("reason", reason)
        .withColumn("stored_value", F.when(F.isnull("reason"), F.col("normalized")))
        .select(
            "edit_id",
            "ssn",
            "field_name",
            "edited_at",
            "new_value",
            "stored_value",
            "reason",
        )
    )


def _normalize_value(field: Column, value: Column) -> Column:
    return (
        F.when(
            field.isin("first_name", "last_name"), text.capitalized(text.strip(value))
        )
        .when(field == "middle_name", F.lower(text.strip(value)))
        .when(field == "cust_zip", text.spelled_integer(value).cast("string"))
        .otherwise(value)
    )


def accepted(judged: DataFrame) -> DataFrame:
    """Return the accepted edits with their normalized values."""
    return judged.where(F.isnull("reason")).drop("new_value", "reason")


def refused(judged: DataFrame) -> DataFrame:
    """Return the rejected edits with their raw values and rejection reasons."""
    return judged.where(F.isnotnull("reason")).drop("stored_value")


def cast_to_field_type(field: str, stored_value: Column) -> Column:
    """Cast an accepted value to the data type of its target column."""
    return stored_value.try_cast("int") if field == "cust_zip" else stored_value
