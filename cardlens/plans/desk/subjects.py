"""Normalize non-bill requests to a lookup key (``subject``) and an inclusive range of day keys.

The lookup key is an SSN, full name or ZIP code, encoded so that the three types cannot collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.plans.desk.lookups import NAME_COLUMNS
from cardlens.plans.desk.requests import (
    HISTORY_KINDS,
    NAME_KINDS,
    SSN_KINDS,
    parse_requests,
    is_kind,
)
from cardlens.sources.lookup_keys import NAME_KEYS

# Customer columns used for lookups and included in results.
CUSTOMER_IDENTITY_COLUMNS = (*NAME_COLUMNS, "cust_zip")
PERIOD_COLUMNS = ("first_day", "last_day")

# Sentinel values that sort before and after every real day key.
_UNDATED, _END_OF_TIME = "", "99999999"


def _lookup_keys_by_kind() -> dict[tuple[str, ...], Column]:
    """Map each group of request kinds to its lookup key expression for requests and customers."""
    full_name = F.when(F.concat(*NAME_KEYS).isNotNull(), F.to_json(F.array(*NAME_KEYS)))
    return {
        SSN_KINDS: F.concat(F.lit("ssn "), F.col("ssn").cast("string")),
        NAME_KINDS: full_name,
        ("zip_month",): F.concat(F.lit("zip "), F.col("cust_zip").cast("string")),
    }


def explode_lookup_keys() -> Column:
    """Explode a customer row into its three lookup keys, some of which may be null."""
    return F.explode(F.array(*_lookup_keys_by_kind().values())).alias("subject")


def as_questions(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize raw requests to a lookup key, date range, bill fields and rejection ``reason``."""

    def get_period_bound(column: str, day_of_month: str, sentinel: str) -> Column:
        return (
            F.when(is_kind(*HISTORY_KINDS), F.col(column))
            .when(is_kind("zip_month"), F.concat("month_key", F.lit(day_of_month)))
            .otherwise(sentinel)
        )

    lookup_keys = [
        F.when(is_kind(*kinds), key) for kinds, key in _lookup_keys_by_kind().items()
    ]
    return parse_requests(requests).select(
        *(
            "request_id",
            "request_kind",
            "reason",
            "cust_cc_no",
            "month_key",
            *extra_columns,
        ),
        F.coalesce(*lookup_keys).alias("subject"),
        get_period_bound("first_day", "01", _UNDATED).alias("first_day"),
        get_period_bound("last_day", "31", _END_OF_TIME).alias("last_day"),
    )


def transaction_day_key() -> Column:
    """Return a transaction's day key or, if null, a sentinel matching only unbounded periods."""
    return F.coalesce("timed", F.lit(_UNDATED))


def is_in_period(day_key: Column) -> Column:
    """Check whether a day key falls within the row's period, inclusive."""
    return day_key.between(*map(F.col, PERIOD_COLUMNS))


def request_outcome(row_count: Column) -> Column:
    """Classify a request as ``refused``, ``no_match`` or ``answered``."""
    outcome = F.when(F.isnotnull("reason"), "refused")
    return (
        outcome.when(row_count == 0, "no_match").otherwise("answered").alias("outcome")
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the rejected requests with their reasons."""
    return requests.where(F.isnotnull("reason")).select(
        "request_id", "request_kind", "reason"
    )
