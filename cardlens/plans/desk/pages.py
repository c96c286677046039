"""Paginated results for service desk requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.ordered import ordered_groups, row_number
from cardlens.operators.sizing import (
    Measured,
    checkpoint,
    measure,
    estimate_num_partitions,
)
from cardlens.operators.skew import balanced_join, fan_out
from cardlens.operators.top import top_n_per_group
from cardlens.plans.desk import subjects
from cardlens.plans.desk.lookups import NAME_COLUMNS, bills
from cardlens.plans.desk.requests import ACCOUNT_KINDS, HISTORY_KINDS, is_kind
from cardlens.plans.desk.subjects import PERIOD_COLUMNS, CUSTOMER_IDENTITY_COLUMNS
from cardlens.plans.loading.cleaning import TRANSACTION_COLUMNS
from cardlens.session import run_concurrently
from cardlens.sources.warehouse import Warehouse

PAGE_ROWS = 1000

# Maps each result column to the request kinds that populate it.
_KINDS_BY_COLUMN = {
    **dict.fromkeys(
        ("timed", "transaction_id", "transaction_value", "transaction_type"),
        ("zip_month", *HISTORY_KINDS),
    ),
    **dict.fromkeys(("cust_ssn", *NAME_COLUMNS), (*ACCOUNT_KINDS, *HISTORY_KINDS)),
    **dict.fromkeys(("branch_code", "cust_cc_no"), ACCOUNT_KINDS),
    "cust_zip": ("zip_month",),
}


def _newest_first(*tie_breakers: str) -> list[Column]:
    columns = ["transaction_id", "transaction_value", "transaction_type", *tie_breakers]
    return [F.desc_nulls_last("timed"), *map(F.asc_nulls_last, columns)]


def get_latest_pages(transactions: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Return each customer's latest page of transactions, with line numbers and a total count."""
    columns = ["timed", "transaction_id", "transaction_type", "transaction_value"]
    customer_txns = transactions.where(F.isnotnull("cust_ssn")).select(
        "cust_ssn", *columns
    )
    counts = customer_txns.groupBy("cust_ssn").agg(F.count("*").alias("found_rows"))
    latest = top_n_per_group(
        customer_txns, ["cust_ssn"], _newest_first(), page_rows, "line_no"
    )
    is_truncated = (F.col("found_rows") > page_rows).alias("is_cut")
    return latest.join(counts, "cust_ssn").select(
        "cust_ssn", "line_no", *columns, "found_rows", is_truncated
    )


def process_request_batch(
    warehouse: Warehouse, requests: DataFrame, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Process a batch of requests of any kind against the stored customers and transactions.

    Writes ``refused_requests``, ``bill_answers`` and ``transaction_answers`` (one page per
    request), then writes and returns ``request_outcomes``: each request's outcome (``refused``,
    ``no_match`` or ``answered``) with the number of rows found and shown.

    Full results are never materialized, since one account can hold much of the table. Transactions
    are numbered once per lookup key (``subject``: an SSN, full name or ZIP code), newest first.
    Each result is then a contiguous range of row numbers, computed from daily counts.
    """
    transactions = warehouse["transactions"].read_with_keys()
    customers = warehouse["customers"].read_with_keys()
    normalized = measure(subjects.as_questions(requests))
    valid_requests = normalized.where(F.isnull("reason"))

    def write_pages() -> DataFrame:
        keyed_requests = valid_requests.where(F.isnotnull("subject"))
        keys = ["subject"]
        rows = measure(
            _get_subject_transactions(
                keyed_requests.frame, keys, transactions, customers
            )
        )
        ranges = _compute_result_ranges(keyed_requests, rows, keys)
        first_pages = ranges.withColumn(
            "found_rows", F.least("found_rows", F.lit(page_rows))
        )
        order = _newest_first(
            "branch_code", "cust_cc_no", "cust_ssn", *CUSTOMER_IDENTITY_COLUMNS
        )
        results = _fetch_result_rows(first_pages, rows, keys, order, page_rows)
        output = results.select(
            "request_id", "line_no", *TRANSACTION_COLUMNS, *CUSTOMER_IDENTITY_COLUMNS
        )
        warehouse["transaction_answers"].replace(output)
        return ranges.select("request_id", "found_rows")

    def write_rejections_and_bills() -> DataFrame:
        warehouse.replace_all(
            refused_requests=subjects.get_rejected_requests(normalized.frame),
            bill_answers=bills(
                valid_requests.frame.where(is_kind("bill")), transactions
            ),
        )
        return (
            warehouse["bill_answers"]
            .read()
            .select("request_id", F.lit(1).alias("found_rows"))
        )

    txn_counts, bill_counts = run_concurrently(
        warehouse.spark, write_pages, write_rejections_and_bills
    )
    outcomes = _build_outcomes(
        normalized.frame, txn_counts.unionByName(bill_counts), page_rows
    )
    return warehouse["request_outcomes"].replace(outcomes).read()


def get_paginated_results(
    requests: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return all results per request, numbered newest first by ``page_no`` and ``line_no``.

    Rejected and unmatched requests produce no rows. Columns that do not apply to a request's kind
    are null. Rows are sorted once per lookup key and request kind, however many requests share them.
    """
    valid_requests = measure(subjects.as_questions(requests).where(F.isnull("reason")))
    keyed_requests = valid_requests.where(F.isnotnull("subject"))
    keys = ["subject", "request_kind"]
    columns = [
        F.when(is_kind(*kinds), F.col(name)).alias(name)
        for name, kinds in _KINDS_BY_COLUMN.items()
    ]
    matched = _get_subject_transactions(
        keyed_requests.frame, keys, transactions, customers
    )
    rows = measure(matched.select(*keys, *columns))
    order = _newest_first("cust_ssn", *NAME_COLUMNS, "branch_code", "cust_cc_no")
    txn_results = _fetch_result_rows(
        _compute_result_ranges(keyed_requests, rows, keys), rows, keys, order, page_rows
    )
    bill_results = bills(
        valid_requests.frame.where(is_kind("bill")), transactions
    ).withColumns({"request_kind": F.lit("bill"), "line_no": F.lit(1)})
    row_index = F.col("line_no") - 1
    paginated = txn_results.unionByName(bill_results, allowMissingColumns=True).select(
        *("request_id", "request_kind"),
        (F.floor(row_index / page_rows) + 1).alias("page_no"),
        (row_index % page_rows + 1).cast("int").alias("line_no"),
        *(*_KINDS_BY_COLUMN, "month_key", "bill_total"),
    )
    return paginated.withColumnRenamed("cust_ssn", "ssn")


def _get_subject_transactions(
    requests: DataFrame,
    keys: Sequence[str],
    transactions: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Group requests by ``keys`` and return matching transactions in each group's date range."""
    date_ranges = requests.groupBy(*keys).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    keyed_customers = customers.select(
        F.col("ssn").alias("cust_ssn"),
        *CUSTOMER_IDENTITY_COLUMNS,
        subjects.explode_lookup_keys(),
    )
    matched_customers = balanced_join(keyed_customers, date_ranges, ["subject"])
    txns = transactions.select(*TRANSACTION_COLUMNS)
    joined = balanced_join(
        txns, matched_customers, ["cust_ssn"], tasks=estimate_num_partitions(txns)
    )
    return joined.where(subjects.is_in_period(subjects.transaction_day_key())).drop(
        *PERIOD_COLUMNS
    )


def _compute_result_ranges(
    requests: Measured, rows: Measured, keys: Sequence[str]
) -> DataFrame:
    """Compute each matched request's row count (``found_rows``) and row offset (``skipped``)."""
    daily_counts = rows.frame.groupBy(
        *keys, subjects.transaction_day_key().alias("day")
    ).count()
    is_after_period = F.col("day") > F.col("last_day")
    return checkpoint(
        balanced_join(
            daily_counts,
            requests.select("request_id", *keys, *PERIOD_COLUMNS),
            keys,
            probe=False,
        )
        .where(F.col("day") >= F.col("first_day"))
        .groupBy("request_id", *keys)
        .agg(
            F.sum(F.when(is_after_period, F.col("count")).otherwise(0)).alias(
                "skipped"
            ),
            F.sum(F.when(~is_after_period, F.col("count"))).alias("found_rows"),
        )
        .where(F.col("found_rows") > 0)
    )


def _fetch_result_rows(
    ranges: DataFrame,
    rows: Measured,
    keys: Sequence[str],
    order: Sequence[Column],
    block_rows: int,
) -> DataFrame:
    """Return the rows in each range with their ``line_no``, joining on ``keys`` and row block."""
    numbered = ordered_groups(rows, keys, order).add(number=row_number()).rows()

    def get_block_index(row_num: Column) -> Column:
        return F.floor((row_num - 1) / block_rows)

    offset = F.col("skipped")
    row_count = F.col("found_rows")
    blocks = F.sequence(
        get_block_index(offset + 1), get_block_index(offset + row_count)
    )
    rows_by_block = numbered.withColumn("block", get_block_index(F.col("number")))
    ranges_by_block = ranges.withColumn("block", F.explode(blocks))
    return (
        fan_out(
            rows_by_block,
            ranges_by_block,
            [*keys, "block"],
            probe=False,
            tasks=estimate_num_partitions(rows),
        )
        .withColumn("line_no", F.col("number") - offset)
        .where(F.col("line_no").between(1, row_count))
    )


def _build_outcomes(
    requests: DataFrame, counts: DataFrame, page_rows: int
) -> DataFrame:
    row_count = F.coalesce("found_rows", F.lit(0))
    return requests.join(counts, "request_id", "left").select(
        "request_id",
        "request_kind",
        subjects.request_outcome(row_count),
        row_count.alias("found_rows"),
        F.least(row_count, F.lit(page_rows)).alias("shown_rows"),
    )
