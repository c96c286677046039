"""Replay a service desk session's edits and lookups in event-time order.

Events are processed as a batch. Accepted edits produce customer versions with validity intervals
(SCD Type 2), and a point-in-time join matches each request to the versions valid at its timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import sum_cents, to_dollars
from cardlens.operators.intervals import join_periods
from cardlens.operators.sizing import Measured, measure, write_out
from cardlens.operators.skew import balanced_join, semi_join
from cardlens.plans.desk import subjects
from cardlens.plans.desk.lookups import bills
from cardlens.plans.desk.requests import is_kind
from cardlens.plans.desk.subjects import PERIOD_COLUMNS, CUSTOMER_IDENTITY_COLUMNS
from cardlens.plans.edits import applying, history, rules
from cardlens.plans.measures import cents, txn_count
from cardlens.session import run_concurrently
from cardlens.sources.warehouse import Warehouse

_SESSION = "desk_session"


def replay_session(
    warehouse: Warehouse, requests: DataFrame, edits: DataFrame
) -> Measured:
    """Process requests as of their timestamps, store the edits, and return the accepted edits.

    Starts from the stored customers. Writes ``session_answers`` and ``refused_requests`` before
    updating ``customers`` and the edit logs, so an interrupted run is safe to retry: if
    ``customers`` already includes this session's edits, its stored results are left unchanged.
    """
    customers = warehouse["customers"]
    results_table = warehouse["session_answers"]
    batch, normalized, fingerprint = run_concurrently(
        warehouse.spark,
        lambda: applying.validate_batch(customers, edits),
        lambda: measure(subjects.as_questions(requests, "requested_at")),
        lambda: _fingerprint(requests, edits),
    )
    metadata = {_SESSION: fingerprint}
    if any(
        table.notes().get(_SESSION) != fingerprint
        for table in (customers, results_table)
    ):
        inputs = warehouse["transactions"].read_with_keys(), customers.read_with_keys()
        accepted_edits = rules.accepted(batch.judged.frame)
        run_concurrently(
            warehouse.spark,
            lambda: results_table.replace(
                answers_as_of(normalized, *inputs, accepted_edits), metadata
            ),
            lambda: warehouse["refused_requests"].replace(
                subjects.get_rejected_requests(normalized.frame)
            ),
        )
    return applying.store_batch(warehouse, batch, metadata)


def answers_as_of(
    requests: Measured,
    transactions: DataFrame,
    customers: DataFrame,
    accepted_edits: DataFrame,
) -> DataFrame:
    """Return each request's results, reflecting the edits made at or before its ``requested_at``.

    Each matched customer row with transactions in the period produces one row: its names and ZIP
    at request time, ``found_rows`` and ``total_value``. Bills, rejected requests and unmatched
    requests each produce one row with null customer columns.
    """
    valid_requests = requests.where(F.isnull("reason"))
    keyed_requests = valid_requests.where(F.isnotnull("subject"))
    versions = history.build_customer_versions(
        customers, accepted_edits, CUSTOMER_IDENTITY_COLUMNS
    ).select(
        "ssn",
        *CUSTOMER_IDENTITY_COLUMNS,
        "valid_from",
        "valid_to",
        subjects.explode_lookup_keys(),
    )
    matched = join_periods(
        keyed_requests.frame.select(
            "subject", "requested_at", "request_id", "request_kind", *PERIOD_COLUMNS
        ),
        semi_join(versions, keyed_requests.select("subject")),
        ["subject"],
        at="requested_at",
        start="valid_from",
        end="valid_to",
    )
    columns = (
        "request_id",
        "request_kind",
        "ssn",
        *CUSTOMER_IDENTITY_COLUMNS,
        *PERIOD_COLUMNS,
    )
    matched_customers = measure(matched.select(*columns), write_out)
    txn_results = balanced_join(
        matched_customers,
        _compute_period_totals(matched_customers, transactions),
        ["ssn", *PERIOD_COLUMNS],
    )
    bill_results = bills(
        valid_requests.frame.where(is_kind("bill")), transactions
    ).select(
        "request_id",
        F.lit("bill").alias("request_kind"),
        F.lit(1).alias("found_rows"),
        F.col("bill_total").alias("total_value"),
    )
    results = write_out(
        txn_results.drop(*PERIOD_COLUMNS).unionByName(
            bill_results, allowMissingColumns=True
        )
    )
    # Anti join to avoid skew: an outer join would send all rows of a large result to one task.
    unmatched = requests.frame.join(
        results.select("request_id").distinct(), "request_id", "anti"
    )
    empty_results = unmatched.select(
        "request_id", "request_kind", "reason", F.lit(0).alias("found_rows")
    )
    return results.unionByName(empty_results, allowMissingColumns=True).select(
        *("request_id", "request_kind", subjects.request_outcome(F.col("found_rows"))),
        *("ssn", *CUSTOMER_IDENTITY_COLUMNS, "found_rows", "total_value"),
    )


def _compute_period_totals(
    customer_periods: Measured, transactions: DataFrame
) -> DataFrame:
    """Roll up daily transaction counts and totals for each requested customer and period."""
    grouped = transactions.groupBy(
        F.col("cust_ssn").alias("ssn"), subjects.transaction_day_key().alias("day")
    )
    daily_totals = grouped.agg(txn_count(), sum_cents(cents()).alias("cents"))
    return (
        balanced_join(
            daily_totals,
            customer_periods.select("ssn", *PERIOD_COLUMNS).distinct(),
            ["ssn"],
            probe=False,
        )
        .where(subjects.is_in_period(F.col("day")))
        .groupBy("ssn", *PERIOD_COLUMNS)
        .agg(
            F.sum("txn_count").alias("found_rows"),
            to_dollars(sum_cents("cents")).alias("total_value"),
        )
    )


def _fingerprint(*tables: DataFrame) -> list[int | None]:
    """Compute a checksum for each table, ignoring row order and duplicate rows."""
    hashes = [
        table.select(F.xxhash64(*table.columns).alias("row")).distinct()
        for table in tables
    ]
    return [row_hashes.agg(F.bit_xor("row")).first()[0] for row_hashes in hashes]
