"""Incrementally update the published tables from a follow-up extract containing all feeds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.money import sum_cents, to_dollars
from cardlens.operators.profile import literal_rows
from cardlens.operators.skew import flag_matches
from cardlens.plans.loading import extracts, loads, merging
from cardlens.plans.measures import cents, txn_count
from cardlens.session import run_concurrently
from cardlens.sources.schemas import BRANCH_FEED, CUSTOMER_FEED, TRANSACTION_FEED
from cardlens.sources.warehouse import Warehouse

FEED_BY_TABLE = {
    "customers": CUSTOMER_FEED.name,
    "branches": BRANCH_FEED.name,
    "transactions": TRANSACTION_FEED.name,
}

_REPORT_SCHEMA = """table_name string, rows_before bigint, lines_read bigint,
    lines_quarantined bigint, lines_inserted bigint, lines_updated bigint, lines_ignored bigint,
    rows_published bigint, distinct_keys bigint, null_cells bigint,
    orphan_rows bigint, total_value double"""


def update_warehouse(
    warehouse: Warehouse, lines: DataFrame, area_codes: DataFrame
) -> DataFrame:
    """Upsert an extract into customers, branches and transactions, and return an audit report.

    Each line is quarantined, inserted, updated, or ignored because an existing row or another line
    takes precedence. The report has one row per table and is written to ``update_report``, along
    with ``quarantined_lines``, ``repeated_ssns`` and ``column_widths``. Loans are not modified.

    Each table's merge is atomic and idempotent, so an interrupted run can safely be retried. The
    report then reflects only the retry.
    """
    spark = warehouse.spark
    merge_functions = {
        "customers": partial(merging.store_customers, area_codes=area_codes),
        "branches": merging.store_branches,
        "transactions": merging.store_transactions,
    }

    def merge_table(name: str) -> tuple[int, dict[str, int], loads.TableProfile]:
        rows_before = warehouse[name].read().count()
        actions = _count_by(
            merge_functions[name](warehouse, lines).frame, "merge_action"
        )
        return rows_before, actions, loads.profile_table(name, warehouse[name].read())

    def quarantine_invalid_lines() -> DataFrame:
        return (
            warehouse["quarantined_lines"]
            .replace(extracts.get_invalid_lines(lines))
            .read()
        )

    read_counts, quarantined, *merge_results = run_concurrently(
        spark,
        lambda: _count_lines_per_feed(lines),
        lambda: _count_lines_per_feed(quarantine_invalid_lines()),
        *[partial(merge_table, name) for name in FEED_BY_TABLE],
    )
    txn_metrics, _ = run_concurrently(
        spark,
        lambda: _get_orphan_count_and_total(
            *[warehouse[name].read() for name in FEED_BY_TABLE]
        ),
        lambda: loads.report_repeats(warehouse, warehouse["customers"].read()),
    )
    report_rows, widths = [], []
    for (name, feed), (rows_before, actions, profile) in zip(
        FEED_BY_TABLE.items(), merge_results
    ):
        lines_read = read_counts.get(feed, 0)
        outcomes = (
            quarantined.get(feed, 0),
            actions.get("inserted", 0),
            actions.get("updated", 0),
        )
        line_counts = lines_read, *outcomes, lines_read - sum(outcomes)
        table_metrics = txn_metrics if name == "transactions" else (None, None)
        report_rows.append(
            (name, rows_before, *line_counts, *profile.counts, *table_metrics)
        )
        widths += profile.widths
    warehouse.replace_all(
        update_report=literal_rows(spark, _REPORT_SCHEMA, report_rows),
        column_widths=_with_unchanged_table_widths(warehouse, widths),
    )
    return warehouse["update_report"].read()


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(df.groupBy(column).count().collect())


def _count_lines_per_feed(lines: DataFrame) -> dict[str, int]:
    return _count_by(lines.where(F.col("feed").isin(*FEED_BY_TABLE.values())), "feed")


def _get_orphan_count_and_total(
    customers: DataFrame, branches: DataFrame, transactions: DataFrame
) -> tuple[int, float | None]:
    """Count transactions with an unknown customer or branch, and sum all transaction values."""
    subtotals = (
        flag_matches(transactions, branches.select("branch_code"), "has_branch")
        .groupBy(F.col("cust_ssn").alias("ssn"), "has_branch")
        .agg(txn_count(), sum_cents(cents()).alias("cents"))
    )
    flagged = flag_matches(
        subtotals, customers.select("ssn"), "has_customer", probe=False
    )
    orphans = F.when(~(F.col("has_branch") & F.col("has_customer")), F.col("txn_count"))
    return tuple(
        flagged.agg(
            F.zeroifnull(F.sum(orphans)), to_dollars(sum_cents("cents"))
        ).first()
    )


def _with_unchanged_table_widths(
    warehouse: Warehouse, width_rows: list[tuple]
) -> DataFrame:
    """Union the new column widths with the stored widths of tables that no feed updates."""
    widths = literal_rows(warehouse.spark, loads.COLUMN_WIDTHS_SCHEMA, width_rows)
    widths_table = warehouse["column_widths"]
    if not widths_table.exists():
        return widths
    return widths.unionByName(
        widths_table.read().where(~F.col("table_name").isin(*FEED_BY_TABLE))
    )
