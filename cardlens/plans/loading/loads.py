"""Full loads from source files, and incremental loads of daily deliveries."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardlens.operators.profile import (
    find_key_violations,
    literal_rows,
    union_with_labels,
    string_widths,
    text_columns,
)
from cardlens.plans.loading import cleaning
from cardlens.plans.measures import total_value, txn_count
from cardlens.session import run_concurrently
from cardlens.sources import files
from cardlens.sources.lookup_keys import with_lookup_keys
from cardlens.sources.schemas import (
    BRANCH_FEED,
    CUSTOMER_FEED,
    LOAN_FEED,
    TRANSACTION_FEED,
)
from cardlens.sources.warehouse import MONTH, Table, Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """table_name string, rows_read bigint, rows_dropped bigint,
    rows_published bigint, distinct_keys bigint, null_cells bigint"""
COLUMN_WIDTHS_SCHEMA = (
    "table_name string, column_name string, longest int, fitted_width int"
)


class TableProfile(NamedTuple):
    """A curated table's row, distinct key and null counts, and its ``column_widths`` rows."""

    counts: tuple[int, int, int]
    widths: list[tuple]


class _TableLoadReport(NamedTuple):
    """The ``load_report`` row and ``column_widths`` rows for one table."""

    report: tuple
    widths: list[tuple]


@dataclass(frozen=True)
class SourceFiles:
    """Source paths: three JSON Lines datasets, JSON arrays (loans) and a CSV file (area codes)."""

    customers: str
    branches: str
    transactions: str
    loans: str
    area_codes: str


def load_customers(warehouse: Warehouse, path: str, area_codes_path: str) -> DataFrame:
    """Clean the JSON Lines at ``path`` and overwrite the ``customers`` table."""
    raw = files.read_json_lines(warehouse.spark, path, CUSTOMER_FEED)
    area_codes = files.read_area_codes(warehouse.spark, area_codes_path)
    return (
        warehouse["customers"].replace(cleaning.keyed_customers(raw, area_codes)).read()
    )


def load_branches(warehouse: Warehouse, path: str) -> DataFrame:
    """Clean the JSON Lines at ``path`` and overwrite the ``branches`` table."""
    raw = files.read_json_lines(warehouse.spark, path, BRANCH_FEED)
    return warehouse["branches"].replace(cleaning.clean_branches(raw)).read()


def load_transactions(warehouse: Warehouse, path: str) -> DataFrame:
    """Clean the JSON Lines at ``path`` and overwrite the ``transactions`` table."""
    raw = files.read_json_lines(warehouse.spark, path, TRANSACTION_FEED)
    return warehouse["transactions"].replace(cleaning.clean_transactions(raw)).read()


def load_loans(warehouse: Warehouse, path: str) -> DataFrame:
    """Clean the JSON documents at ``path`` and overwrite the ``loans`` table."""
    raw = files.read_json_documents(warehouse.spark, path, LOAN_FEED)
    return warehouse["loans"].replace(cleaning.clean_loans(raw)).read()


def build_warehouse(warehouse: Warehouse, sources: SourceFiles) -> DataFrame:
    """Rebuild the four curated tables and return a load report with one row per table.

    The report is saved as ``load_report``, along with ``column_widths`` and ``repeated_ssns``. Each
    table is replaced atomically, so an interrupted run is safe to retry.
    """
    spark = warehouse.spark
    readers = {
        "transactions": partial(files.read_json_lines, feed=TRANSACTION_FEED),
        "customers": partial(files.read_json_lines, feed=CUSTOMER_FEED),
        "loans": partial(files.read_json_documents, feed=LOAN_FEED),
        "branches": partial(files.read_json_lines, feed=BRANCH_FEED),
    }
    read_tasks = [
        partial(read, spark, getattr(sources, name)) for name, read in readers.items()
    ]
    raw_tables = dict(zip(readers, run_concurrently(spark, *read_tasks)))
    area_codes = files.read_area_codes(spark, sources.area_codes)
    cleaners = {
        "customers": partial(cleaning.keyed_customers, area_codes=area_codes),
        "branches": cleaning.clean_branches,
        "transactions": cleaning.clean_transactions,
        "loans": cleaning.clean_loans,
    }

    def load_table(name: str) -> _TableLoadReport:
        counts = Observation()
        observed = raw_tables[name].observe(counts, *_source_counts(name))
        published = warehouse[name].replace(cleaners[name](observed)).read()
        report_tasks = [
            partial(_build_load_report, name, raw_tables[name], counts, published)
        ]
        if name == "customers":
            report_tasks.append(partial(report_repeats, warehouse, published))
        return run_concurrently(spark, *report_tasks)[0]

    results = run_concurrently(
        spark, *[partial(load_table, name) for name in raw_tables]
    )
    widths = [row for result in results for row in result.widths]
    warehouse.replace_all(
        load_report=literal_rows(
            spark, _REPORT_SCHEMA, [result.report for result in results]
        ),
        column_widths=literal_rows(spark, COLUMN_WIDTHS_SCHEMA, widths),
    )
    return warehouse["load_report"].read()


def report_repeats(warehouse: Warehouse, customers: DataFrame) -> None:
    """Write duplicate SSNs to ``repeated_ssns`` and log a warning if there are any."""
    duplicates_table = warehouse["repeated_ssns"].replace(
        find_key_violations(customers, "ssn")
    )
    if num_duplicates := duplicates_table.read().count():
        log.warning(
            "%d customer numbers occur more than once; see repeated_ssns",
            num_duplicates,
        )


def column_widths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the maximum length of each string column in the curated tables."""
    widths = {name: string_widths(df.drop(MONTH)) for name, df in tables.items()}
    return union_with_labels(widths, "table_name")


def _source_counts(name: str) -> list[Column]:
    is_dropped = (
        F.lit(False) if name == "loans" else F.isnull(cleaning.TABLE_KEYS[name])
    )
    return [
        F.count("*").alias("rows_read"),
        F.count(F.when(is_dropped, 1)).alias("rows_dropped"),
    ]


def profile_table(name: str, published: DataFrame) -> TableProfile:
    """Compute a curated table's row, distinct key and null counts and its string column widths."""
    str_cols = text_columns(published)
    stats = published.agg(
        F.count("*"),
        sum(F.count("*") - F.count(column) for column in published.columns),
        *[F.max(F.length(column)) for column in str_cols],
    )
    # Count distinct keys separately to avoid shuffling all the other aggregation buffers per key.
    key_stats = published.agg(F.count_distinct(cleaning.TABLE_KEYS[name]))
    (row_count, null_count, *max_lens), (key_count,) = run_concurrently(
        published.sparkSession, stats.first, key_stats.first
    )
    widths = [
        (name, column, length, length or 1)
        for column, length in zip(str_cols, max_lens)
    ]
    return TableProfile((row_count, key_count, null_count), widths)


def _build_load_report(
    name: str, raw: DataFrame, counts: Observation, published: DataFrame
) -> _TableLoadReport:
    """Build a table's load report, counting source and target independently for reconciliation."""
    (row_count, key_count, null_count), widths = profile_table(name, published)
    read, dropped = counts.get.values() if row_count else (0, 0)
    # Observed metrics double-count retried tasks and may be missing after an empty write.
    if not row_count or read != dropped + row_count:
        read, dropped = raw.agg(*_source_counts(name)).first()
    return _TableLoadReport(
        (name, read, dropped, row_count, key_count, null_count), widths
    )


def append_deliveries(table: Table, incoming: DataFrame) -> list[str]:
    """Append the daily raw transaction deliveries not yet loaded and return their dates.

    Appended rows include ``delivered_on`` and ``loaded_in_run``. The loaded dates are committed
    atomically with the rows, so an interrupted run cannot lose or duplicate a delivery.
    """
    metadata = table.notes()
    run = metadata.get("runs", 0) + 1
    loaded = metadata.get("deliveries", {})
    days = (
        incoming.select("delivered_on")
        .distinct()
        .select(F.col("delivered_on").cast("string"))
    )
    new_days = sorted({day for (day,) in days.collect()} - loaded.keys())
    # Filter on date literals so the scan can skip files for dates that are already loaded.
    literals = ", ".join(f"DATE '{day}'" for day in new_days) or "NULL"
    batch = incoming.where(f"delivered_on IN ({literals})").withColumn(
        "loaded_in_run", F.lit(run)
    )
    cleaned = cleaning.clean_transactions(batch, keep=["delivered_on", "loaded_in_run"])
    table.append(
        cleaned, {"runs": run, "deliveries": loaded | dict.fromkeys(new_days, run)}
    )
    return new_days


def compute_delivery_totals(transactions: DataFrame) -> DataFrame:
    """Compute monthly counts and totals for each delivery loaded by :func:`append_deliveries`."""
    with_keys = with_lookup_keys("transactions", transactions)
    grouped = with_keys.groupBy("delivered_on", MONTH, "loaded_in_run")
    return grouped.agg(txn_count(), total_value())
