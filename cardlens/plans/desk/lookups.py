"""Batch lookups that return full results for all requests of one type, without a scan per request.

``questions`` are requests validated by :func:`cardlens.plans.desk.requests.get_valid_requests`.
They are resolved against the smaller customers table first, and only then joined to transactions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import dates
from cardlens.operators.ordered import dense_rank, ordered_groups
from cardlens.operators.sizing import Measured, measure
from cardlens.operators.skew import balanced_join, fan_out
from cardlens.plans.measures import total_value
from cardlens.sources.lookup_keys import with_lookup_keys

NAME_COLUMNS = ("first_name", "middle_name", "last_name")

_DISPLAY_COLUMNS = ("transaction_type", "transaction_value", "transaction_id")
# Histories are range-joined in blocks of this many ranks, so a request joins few out-of-range rows.
_RANKS_PER_BLOCK = 256


def _with_recency_rank(matches: Measured, answer: Sequence[str]) -> DataFrame:
    """Rank transactions per ``answer`` key, newest first. Duplicates share the same ``place``."""
    groups = ordered_groups(matches, answer, [F.desc("timed"), "transaction_id"])
    return groups.add(place=dense_rank("timed", "transaction_id")).rows()


def _filter_requested_months(
    transactions: DataFrame, requests: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Filter transactions to the months covered by any request, in a way that allows file pruning.

    Only the longest period starting in each month is collected, which bounds driver memory use.
    """
    start_month, end_month = (
        dates.month_index(F.col(name)) for name in (start_col, end_col)
    )
    months: list[int] = []
    for start, stop in sorted(
        requests.groupBy(start_month).agg(F.max(end_month) + 1).collect()
    ):
        months += range(max(start, months[-1] + 1) if months else start, stop)
    keyed = with_lookup_keys("transactions", transactions)
    if not months:
        return keyed.limit(0)
    gaps = sorted({*range(months[0], months[-1])} - {*months})
    in_range = keyed.where(
        f"month_key BETWEEN {_format_month_list(months[:1])} AND {_format_month_list(months[-1:])}"
    )
    if len(gaps) > len(months):
        return in_range.where(f"month_key IN ({_format_month_list(months)})")
    return (
        in_range.where(f"month_key NOT IN ({_format_month_list(gaps)})")
        if gaps
        else in_range
    )


def _format_month_list(months: Sequence[int]) -> str:
    return ", ".join(f"'{month // 12:04d}{month % 12 + 1:02d}'" for month in months)


def zip_months(
    questions: DataFrame, transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """For each request, return that month's transactions by customers in the requested ZIP code.

    Each ZIP code and month is fetched and ranked once, however many requests refer to it.
    """
    keys = ["cust_zip", "month_key"]
    valid_requests = questions.where(
        dates.month_of_year(F.col("month_key")).between(1, 12)
    )
    requests = measure(valid_requests.select("request_id", *keys))
    customer_zips = customers.select(F.col("ssn").alias("cust_ssn"), "cust_zip")
    matched_customers = balanced_join(
        customer_zips, requests.select(*keys).distinct(), ["cust_zip"]
    )
    month_txns = _filter_requested_months(
        transactions, requests.frame, "month_key", "month_key"
    )
    join_keys = ["cust_ssn", "month_key"]
    matches = measure(
        balanced_join(
            month_txns.select(*join_keys, "timed", *_DISPLAY_COLUMNS),
            matched_customers,
            join_keys,
        )
    )
    return fan_out(
        _with_recency_rank(matches, keys), requests, keys, probe=matches
    ).select(
        *("request_id", "place", "timed", "cust_zip"),
        *("transaction_type", "transaction_id", "transaction_value"),
    )


def lookup_accounts(
    questions: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Match each request to customers on ``by``, and return their branch and card per transaction."""
    matched_customers = balanced_join(
        _select_customer_keys(customers, by), questions.select("request_id", *by), by
    )
    card_usage = transactions.select("cust_ssn", "branch_code", "cust_cc_no")
    requests = matched_customers.select("request_id", "cust_ssn", *NAME_COLUMNS)
    return fan_out(card_usage, requests, ["cust_ssn"], probe=True).select(
        "request_id",
        F.col("cust_ssn").alias("ssn"),
        *NAME_COLUMNS,
        "branch_code",
        "cust_cc_no",
    )


def lookup_histories(
    questions: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """For each request, return the matching customers' transactions in its date range, inclusive.

    Transactions are ranked once per customer number or name, however many requests refer to it.
    Each result is a contiguous range of those ranks, renumbered from 1.
    """
    period_cols = ["first_day", "last_day"]
    in_period = F.col("timed").between(*map(F.col, period_cols))
    valid_requests = questions.where(F.col("first_day") <= F.col("last_day"))
    requests = measure(valid_requests.select("request_id", *by, *period_cols))
    date_ranges = requests.reduced(
        by, first_day=F.min("first_day"), last_day=F.max("last_day")
    )
    matched_customers = balanced_join(
        _select_customer_keys(customers, by), date_ranges, by
    )
    month_txns = _filter_requested_months(transactions, requests.frame, *period_cols)
    matches = balanced_join(
        month_txns.select("cust_ssn", "timed", *_DISPLAY_COLUMNS),
        matched_customers,
        ["cust_ssn"],
    )
    ranked = _with_recency_rank(
        measure(matches.where(in_period).drop(*period_cols)), by
    )

    daily_ranks = ranked.groupBy(*by, "timed").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    rank_ranges = (
        balanced_join(daily_ranks, requests, by, probe=False)
        .where(in_period)
        .groupBy("request_id", *by)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("block", F.explode(F.sequence(_block("low"), _block("high"))))
    )
    place = F.col("place")
    return (
        fan_out(
            ranked.withColumn("block", _block("place")),
            rank_ranges,
            [*by, "block"],
            probe=False,
        )
        .where(place.between(F.col("low"), F.col("high")))
        .withColumn("place", place - F.col("low") + 1)
        .select(
            "request_id", "place", "timed", "cust_ssn", *NAME_COLUMNS, *_DISPLAY_COLUMNS
        )
    )


def _select_customer_keys(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    keyed = with_lookup_keys("customers", customers)
    return keyed.select(
        F.col("ssn").alias("cust_ssn"), *dict.fromkeys([*by, *NAME_COLUMNS])
    )


def _block(place: str) -> Column:
    return F.floor(F.col(place) / _RANKS_PER_BLOCK)


def bills(questions: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each request, return the card's total for the month, or no row if it was not used.

    Each bill is aggregated once, however many requests refer to it.
    """
    keys = ["cust_cc_no", "month_key"]
    requests = questions.select("request_id", *keys)
    totals = (
        with_lookup_keys("transactions", transactions).groupBy(keys).agg(total_value())
    )
    # Spark pushes a broadcast semi join below the aggregate, and otherwise shuffles only totals.
    totals = totals.join(requests.select(*keys).distinct(), keys, "left_semi")
    return balanced_join(totals, requests, keys, probe=False).select(
        "request_id", *keys, F.col("total_value").alias("bill_total")
    )
