"""Streaming aggregations for bills, totals and rankings, and readers for their output tables.

Running totals are stored in cents and only converted to rounded dollars on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.dates import parse_day_key
from cardlens.functions.money import sum_cents, to_dollars
from cardlens.operators.sizing import checkpoint
from cardlens.operators.skew import semi_join
from cardlens.operators.top import top_n
from cardlens.plans.billing.bills import BILL_KEYS, filter_billable
from cardlens.plans.loading.cleaning import clean_transactions
from cardlens.plans.loading.loan_feed import applications_in
from cardlens.plans.measures import (
    cents,
    filter_valid_dates,
    txn_count,
    with_branch_column,
)
from cardlens.plans.reports.loans import (
    OUTCOME_COUNT_COLUMNS,
    outcome_counts,
    outcome_percent,
)
from cardlens.session import run_concurrently
from cardlens.sources.warehouse import MONTH, Warehouse
from cardlens.streaming.batches import MicroBatch, IncrementalAggregate, start_stream

# A row is late if it is delivered more than this many days after its purchase date.
GRACE_DAYS = 7

_SPEND_AGGREGATIONS = {"txn_count": F.sum, "cents": sum_cents}
_BILLS = IncrementalAggregate(
    "running_bills", BILL_KEYS, {**_SPEND_AGGREGATIONS, "last_delivery": F.max}
)
_STATE_TOTALS = IncrementalAggregate(
    "state_daily_totals",
    ["branch_state", MONTH, "txn_date"],
    {**_SPEND_AGGREGATIONS, "late_count": F.sum},
)
_CUSTOMER_TOTALS = IncrementalAggregate("customer_totals", ["ssn"], _SPEND_AGGREGATIONS)
_LOAN_OUTCOMES = IncrementalAggregate(
    "loan_outcomes",
    ["gender", "married", "self_employed"],
    dict.fromkeys(OUTCOME_COUNT_COLUMNS, F.sum),
)


def track_bills(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``running_bills``. A late row updates its purchase month's bill, however old."""

    def write_batch(batch: MicroBatch) -> None:
        partials_df = batch.rows.groupBy(*BILL_KEYS).agg(
            txn_count(),
            sum_cents("cents").alias("cents"),
            F.max("delivered_on").alias("last_delivery"),
        )
        _BILLS.add(warehouse, batch, partials_df)

    purchases = filter_billable(clean_transactions(raw_df, keep=["delivered_on"]))
    stream_df = purchases.select(*BILL_KEYS, cents().alias("cents"), "delivered_on")
    return start_stream("track_bills", stream_df, warehouse, write_batch, interval)


def read_current_bills(warehouse: Warehouse) -> DataFrame:
    """Read the current bills maintained by :func:`track_bills`."""
    bill_total = to_dollars(F.col("cents")).alias("bill_total")
    return _BILLS.read(warehouse).select(
        *BILL_KEYS, "txn_count", bill_total, "last_delivery"
    )


def track_state_totals(
    raw_df: DataFrame,
    branches: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``state_daily_totals``.

    Late rows are counted separately and written to ``late_transactions``. Lateness is based on each
    row's delivery date rather than a watermark, so a replay produces the same totals.
    """
    is_late = F.datediff("delivered_on", "txn_date") > GRACE_DAYS

    def write_batch(batch: MicroBatch) -> None:
        enriched_df = with_branch_column(batch.rows, branches, "branch_state")
        enriched_df = enriched_df.where(F.isnotnull("branch_state"))
        partials_df = enriched_df.groupBy(*_STATE_TOTALS.keys).agg(
            F.count_if(~is_late).alias("txn_count"),
            sum_cents(F.when(~is_late, cents())).alias("cents"),
            F.count_if(is_late).alias("late_count"),
        )
        run_concurrently(
            enriched_df.sparkSession,
            lambda: _STATE_TOTALS.add(warehouse, batch, partials_df),
            lambda: batch.append(
                warehouse["late_transactions"], enriched_df.where(is_late)
            ),
        )

    purchases = filter_valid_dates(clean_transactions(raw_df, keep=["delivered_on"]))
    stream_df = purchases.withColumn("txn_date", parse_day_key(F.col("timed")))
    return start_stream(
        "track_state_totals", stream_df, warehouse, write_batch, interval
    )


def read_current_state_totals(warehouse: Warehouse) -> DataFrame:
    """Read the current totals maintained by :func:`track_state_totals`."""
    total_value = to_dollars(F.col("cents")).alias("total_value")
    totals_df = _STATE_TOTALS.read(warehouse)
    return totals_df.select(
        "branch_state", "txn_date", "txn_count", total_value, "late_count"
    )


def track_top_customers(
    raw_df: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    n: int = 10,
) -> StreamingQuery:
    """Maintain the top ``n`` customers by spend in ``leading_customers``.

    Refunds can move any customer back into the top N, so ``customer_totals`` stores every total.
    Usually only the current top N and the batch's customers are ranked. If the cutoff drops, all
    customers are reranked.
    """
    top_table = warehouse["leading_customers"]

    def rank_customers(partials_df: DataFrame) -> DataFrame:
        totals_df = _CUSTOMER_TOTALS.combined(partials_df)
        matched_df = totals_df.join(
            customers.select("ssn").distinct(), "ssn", "left_semi"
        )
        matched_df = matched_df.withColumn("total_value", to_dollars(F.col("cents")))
        top_df = top_n(matched_df, [F.desc_nulls_last("total_value"), "ssn"], n)
        return checkpoint(top_df.select("place", "ssn", "txn_count", "total_value"))

    def get_cutoff(top_df: DataFrame) -> tuple:
        """Return the Nth row's sort key (greater ranks higher), or ``()`` if there is no Nth row."""
        last = top_df.where(F.col("place") == n).first()
        return (
            (last.total_value is not None, last.total_value, -last.ssn) if last else ()
        )

    def write_batch(batch: MicroBatch) -> None:
        batch_totals_df = batch.rows.groupBy("ssn").agg(
            txn_count(), sum_cents("cents").alias("cents")
        )
        _CUSTOMER_TOTALS.add(warehouse, batch, batch_totals_df)
        partials_df = warehouse[_CUSTOMER_TOTALS.table].read()
        if top_table.notes().get("count") == n:
            previous_df = top_table.read()
            top_df = rank_customers(
                semi_join(
                    partials_df,
                    batch.rows.select("ssn").union(previous_df.select("ssn")),
                )
            )
            if get_cutoff(top_df) >= get_cutoff(previous_df):
                top_table.rewrite(top_df)
                return
        top_table.replace(rank_customers(partials_df), {"count": n})

    stream_df = clean_transactions(raw_df).select(
        F.col("cust_ssn").alias("ssn"), cents().alias("cents")
    )
    return start_stream(
        "track_top_customers", stream_df, warehouse, write_batch, interval
    )


def track_loan_outcomes(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``loan_outcomes``, grouped by gender, marital status and self-employment."""

    def write_batch(batch: MicroBatch) -> None:
        partials_df = batch.rows.groupBy(*_LOAN_OUTCOMES.keys).agg(*outcome_counts())
        _LOAN_OUTCOMES.add(warehouse, batch, partials_df)

    stream_df = applications_in(responses).select(
        *_LOAN_OUTCOMES.keys, "application_status"
    )
    return start_stream(
        "track_loan_outcomes", stream_df, warehouse, write_batch, interval
    )


def read_current_loan_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read the counts maintained by :func:`track_loan_outcomes` and add the approval rate."""
    return _LOAN_OUTCOMES.read(warehouse).select("*", outcome_percent("approved"))
