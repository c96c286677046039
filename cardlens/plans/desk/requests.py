"""Parse and validate raw service desk requests."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import dates, text
from cardlens.functions.validators import is_digits
from cardlens.operators.sizing import checkpoint
from cardlens.operators.skew import flag_matches
from cardlens.sources.lookup_keys import name_keys
from cardlens.sources.schemas import RAW_TABLE_SCHEMAS

ACCOUNT_KINDS = ("account_ssn", "account_name")
HISTORY_KINDS = ("history_ssn", "history_name")
SSN_KINDS = ("account_ssn", "history_ssn")
NAME_KINDS = ("account_name", "history_name")
KINDS = ("zip_month", "bill", *SSN_KINDS, *NAME_KINDS)


class Refusal(ValueError):
    """Raised for a malformed request. The message is the reason code used in batch processing."""


class _DigitFieldSpec(NamedTuple):
    """The request kinds that require a digits-only field, and its minimum and maximum length."""

    kinds: tuple[str, ...]
    lengths: tuple[int, int] | None = None


_DIGIT_FIELDS = {
    "zip_text": _DigitFieldSpec(("zip_month",), (1, 5)),
    "card_text": _DigitFieldSpec(("bill",), (1, 16)),
    "year_text": _DigitFieldSpec(("zip_month", "bill"), (4, 4)),
    "month_text": _DigitFieldSpec(("zip_month", "bill"), (1, 2)),
    "start_text": _DigitFieldSpec(HISTORY_KINDS),
    "end_text": _DigitFieldSpec(HISTORY_KINDS),
}


def is_kind(*kinds: str) -> Column:
    """Check whether ``request_kind`` is one of ``kinds``."""
    return F.col("request_kind").isin(*kinds)


def parse_requests(requests: DataFrame, kinds: Collection[str] = KINDS) -> DataFrame:
    """Parse requests to match the curated schema, setting ``reason`` on malformed ones.

    Adds lowercase name keys, an integer ``cust_zip``, a ``month_key`` from the year and month, and
    the day keys ``first_day`` and ``last_day``. User input is always treated as data, never as SQL.
    If all requests are of known ``kinds``, pass them to parse only the fields they need.
    """
    required = {
        name: spec for name, spec in _DIGIT_FIELDS.items() if {*spec.kinds} & {*kinds}
    }
    columns = {}
    if {*NAME_KINDS} & {*kinds}:
        columns |= name_keys() | {"middle_name": F.lower("middle_name")}
    if "zip_text" in required:
        columns["cust_zip"] = text.spelled_integer(F.col("zip_text"))
    if "card_text" in required:
        columns["cust_cc_no"] = F.col("card_text")
    if "month_text" in required:
        columns["month_key"] = dates.month_key(F.col("year_text"), F.col("month_text"))
    if "start_text" in required:
        columns["first_day"] = dates.typed_day_key(F.col("start_text"))
        columns["last_day"] = dates.typed_day_key(F.col("end_text"))
    return requests.withColumns(columns).withColumn(
        "reason", _format_error_reason(required)
    )


def _format_error_reason(fields: Mapping[str, _DigitFieldSpec]) -> Column:
    reason = F.when(F.isnull("request_kind") | ~is_kind(*KINDS), "unknown_kind")
    for name, spec in fields.items():
        reason = reason.when(
            is_kind(*spec.kinds) & ~is_digits(F.col(name)), "not_digits"
        )
    for name, spec in fields.items():
        if spec.lengths is not None:
            has_valid_length = F.length(name).between(*spec.lengths)
            reason = reason.when(is_kind(*spec.kinds) & ~has_valid_length, "bad_length")
    if "start_text" in fields:
        reason = reason.when(is_kind(*HISTORY_KINDS) & _has_missing_date(), "bad_date")
    return reason


def _has_missing_date() -> Column:
    return F.isnull("first_day") | F.isnull("last_day")


def get_valid_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Return the parsed, well-formed requests of the given kind."""
    return parse_requests(requests.where(is_kind(kind)), [kind]).where(
        F.isnull("reason")
    )


def parse_single_request(
    spark: SparkSession, kind: str, **raw_fields: str | int
) -> Row:
    """Parse one request using the batch rules; raise :class:`Refusal` if malformed."""
    record = {"request_kind": kind, **raw_fields}
    schema = RAW_TABLE_SCHEMAS["desk_requests"]
    if unknown := record.keys() - {*schema.names}:
        raise TypeError(f"a request has no field {min(unknown)}")
    values = [
        F.lit(record.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    request = parse_requests(spark.range(1, numPartitions=1).select(*values)).first()
    if request.reason is not None:
        raise Refusal(request.reason)
    return request


def parse_history_periods(requests: DataFrame) -> DataFrame:
    """Parse each history request's start and end dates, flagging ``bad_date`` if either fails."""
    return parse_requests(
        requests.where(is_kind(*HISTORY_KINDS)), HISTORY_KINDS
    ).select(
        "request_id",
        dates.parse_day_key(F.col("first_day")).alias("start_date"),
        dates.parse_day_key(F.col("last_day")).alias("end_date"),
        F.when(_has_missing_date(), "bad_date").alias("reason"),
    )


def validate(
    requests: DataFrame, transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each request's rejection ``reason``, or null if it is valid.

    In addition to the format checks, a ZIP request is ``not_on_record`` if no customer in that ZIP
    has any transactions, or if no known customer has a transaction in that month.
    """
    active_months = transactions.select(
        F.col("cust_ssn").alias("ssn"), "month_key"
    ).distinct()
    customer_zips = customers.select("ssn", "cust_zip").distinct()
    zip_months = checkpoint(
        active_months.join(customer_zips, "ssn")
        .select("cust_zip", "month_key")
        .distinct()
    )
    flagged = flag_matches(
        parse_requests(requests), zip_months.select("month_key"), "month_known"
    )
    flagged = flag_matches(flagged, zip_months.select("cust_zip"), "zip_known")
    is_unmatched = is_kind("zip_month") & ~(F.col("zip_known") & F.col("month_known"))
    reason = F.coalesce("reason", F.when(is_unmatched, "not_on_record"))
    return flagged.select("request_id", "request_kind", reason.alias("reason"))
