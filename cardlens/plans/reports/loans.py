"""Loan application outcome reports. Each report scans the table once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import format_percent, percent

APPLICANT_ATTRIBUTES = (
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    "credit_history",
    "property_area",
    "income_band",
)
OUTCOME_COUNT_COLUMNS = ("application_count", "approved_count", "rejected_count")


def is_approved() -> Column:
    """Return whether the application status is exactly ``Y``."""
    return F.col("application_status") == "Y"


def is_rejected() -> Column:
    """Return whether the application status is exactly ``N``."""
    return F.col("application_status") == "N"


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for the total, approved and rejected application counts."""
    counts = [F.count("*"), F.count_if(is_approved()), F.count_if(is_rejected())]
    return [count.alias(name) for count, name in zip(counts, OUTCOME_COUNT_COLUMNS)]


def outcome_percent(outcome: str) -> Column:
    """Convert the ``approved`` or ``rejected`` count of :func:`outcome_counts` to a percentage."""
    return percent(F.col(f"{outcome}_count"), F.col("application_count")).alias(
        f"{outcome}_pct"
    )


def _compute_category_percentages(
    df: DataFrame, categories: Mapping[str, Column]
) -> DataFrame:
    """Return one row per category, in order, with the percentage of rows matching its condition."""
    category_counts = [
        F.struct(
            F.lit(category).alias("category"),
            F.lit(position).alias("place"),
            F.count_if(condition).alias("application_count"),
        )
        for position, (category, condition) in enumerate(categories.items(), start=1)
    ]
    share_pct = percent(F.col("application_count"), F.col("base_count"))
    return (
        df.agg(
            F.array(*category_counts).alias("counted"), F.count("*").alias("base_count")
        )
        .select(F.inline("counted"), "base_count")
        .withColumns({"share_pct": share_pct, "share_text": format_percent(share_pct)})
    )


def self_employed_outcomes(loans: DataFrame) -> DataFrame:
    """Compute approval and rejection rates for self-employed applicants.

    Undecided applications count only towards the denominator.
    """
    self_employed = loans.where(F.col("self_employed") == "Yes")
    return _compute_category_percentages(
        self_employed, {"Approved": is_approved(), "Not approved": is_rejected()}
    )


def married_outcomes(loans: DataFrame) -> DataFrame:
    """Compute outcome percentages for married men and women.

    The denominator is all applications, not the size of each group.
    """
    is_married_male = (F.col("married") == "Yes") & (F.col("gender") == "Male")
    is_married_female = (F.col("married") == "Yes") & (F.col("gender") == "Female")
    # Chart category labels, in display order.
    categories = {
        "Male married applicants rejection rate": is_married_male & is_rejected(),
        "Male married applicants approving rate": is_married_male & is_approved(),
        "Female married applicants rejection rate": is_married_female & is_rejected(),
        "Female married applicants approving rate": is_married_female & is_approved(),
    }
    return _compute_category_percentages(loans, categories)


def compute_outcomes_by_attribute(
    loans: DataFrame, attributes: Sequence[str] = APPLICANT_ATTRIBUTES
) -> DataFrame:
    """Compute approval and rejection rates for each value of each applicant attribute."""
    value_columns = [
        F.col(attribute).cast("string").alias(attribute) for attribute in attributes
    ]
    return (
        loans.unpivot("application_status", value_columns, "trait_name", "trait_value")
        .groupBy("trait_name", "trait_value")
        .agg(*outcome_counts())
        .select("*", outcome_percent("approved"), outcome_percent("rejected"))
    )
