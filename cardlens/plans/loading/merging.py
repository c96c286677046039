"""Upsert incremental extracts into the customers, branches and transactions tables.

Each merge computes its inserts and updates first, then applies them atomically. Merges are
idempotent and safe to retry after an interruption. The ``store_`` functions return only the changed
rows, while the ``upsert_`` and ``merge_`` functions return the whole table. Rows include a
``merge_action`` of ``inserted``, ``updated`` or ``kept``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.sizing import Measured, checkpoint, measure
from cardlens.operators.skew import balanced_join
from cardlens.plans.loading.cleaning import (
    clean_branches,
    clean_transactions,
    keyed_customers,
)
from cardlens.plans.loading.extracts import read_feed
from cardlens.session import run_concurrently
from cardlens.sources.schemas import BRANCH_FEED, CUSTOMER_FEED, TRANSACTION_FEED
from cardlens.sources.warehouse import (
    MONTH,
    Table,
    Warehouse,
    in_months,
    get_distinct_months,
)


def _latest_per_key(incoming: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` with nulls first, without ``line_id``."""
    values = F.struct(
        *[name for name in incoming.columns if name not in (key, "line_id")]
    )
    latest_row = F.max_by(values, F.struct(*order_by)).alias("last")
    return incoming.groupBy(key).agg(latest_row).select(key, "last.*")


def _apply_changes(existing: DataFrame, changes: Measured, key: str) -> DataFrame:
    unchanged = balanced_join(existing, changes.select(key), [key], "left_anti")
    changed = changes.frame.drop("merge_action")
    return unchanged.unionByName(changed, allowMissingColumns=True).select(
        existing.columns
    )


def _with_merge_actions(merged: DataFrame, changes: Measured, key: str) -> DataFrame:
    joined = balanced_join(merged, changes.select(key, "merge_action"), [key], "left")
    action = F.coalesce("merge_action", F.lit("kept")).alias("merge_action")
    return joined.select(*merged.columns, action)


def get_rows_to_upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the latest incoming row per key if it is new or newer than the key's existing rows."""
    latest = _latest_per_key(incoming, key, "last_updated", "line_id")
    # Compare as structs so a null timestamp sorts before any other and equals another null.
    max_timestamps = existing.groupBy(key).agg(
        F.struct(F.max("last_updated")).alias("newest")
    )
    is_newer = F.struct("last_updated") > F.col("newest")
    action = F.when(F.isnull("newest"), "inserted").when(is_newer, "updated")
    classified = latest.join(max_timestamps, key, "left").withColumn(
        "merge_action", action
    )
    return classified.where(F.isnotnull("merge_action")).drop("newest")


def upsert_customers(
    warehouse: Warehouse, lines: DataFrame, area_codes: DataFrame
) -> DataFrame:
    """Run :func:`store_customers` and return all customers with their ``merge_action``."""
    changes = store_customers(warehouse, lines, area_codes)
    return _with_merge_actions(warehouse["customers"].read(), changes, "ssn")


def upsert_branches(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Run :func:`store_branches` and return all branches with their ``merge_action``."""
    changes = store_branches(warehouse, lines)
    return _with_merge_actions(warehouse["branches"].read(), changes, "branch_code")


def merge_transactions(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Run :func:`store_transactions` and return all transactions with their ``merge_action``."""
    changes = store_transactions(warehouse, lines)
    return _with_merge_actions(
        warehouse["transactions"].read(), changes, "transaction_id"
    )


def _upsert(table: Table, incoming: DataFrame, key: str) -> Measured:
    existing = table.read_with_keys()
    changes = measure(get_rows_to_upsert(existing, incoming, key))
    table.rewrite(_apply_changes(existing, changes, key))
    return changes


def store_customers(
    warehouse: Warehouse, lines: DataFrame, area_codes: DataFrame
) -> Measured:
    """Upsert the extract's new and more recently updated customers and return the changed rows."""
    incoming = keyed_customers(
        read_feed(lines, CUSTOMER_FEED), area_codes, keep=["line_id"]
    )
    return _upsert(warehouse["customers"], incoming, "ssn")


def store_branches(warehouse: Warehouse, lines: DataFrame) -> Measured:
    """Upsert the extract's new and more recently updated branches and return the changed rows."""
    incoming = clean_branches(read_feed(lines, BRANCH_FEED), keep=["line_id"])
    return _upsert(warehouse["branches"], incoming, "branch_code")


def store_transactions(warehouse: Warehouse, lines: DataFrame) -> Measured:
    """Upsert the extract's new and corrected transactions and return the changed rows.

    Only affected month partitions are rewritten; other partitions are scanned for IDs only.
    """
    key = "transaction_id"
    table = warehouse["transactions"]
    existing = table.read_with_keys()
    incoming = clean_transactions(read_feed(lines, TRANSACTION_FEED), keep=["line_id"])
    latest = measure(_latest_per_key(incoming, key, "line_id"))
    matched = checkpoint(
        balanced_join(
            existing.select(key, MONTH), latest.select(key), [key], "left_semi"
        ).distinct()
    )
    updated = matched.select(key, F.lit("updated").alias("merge_action")).distinct()
    changes, months = run_concurrently(
        warehouse.spark,
        lambda: measure(
            latest.frame.join(updated, key, "left").fillna("inserted", "merge_action")
        ),
        lambda: get_distinct_months(
            matched.select(MONTH).union(latest.frame.select(MONTH))
        ),
    )
    table.replace_months(
        _apply_changes(existing.where(in_months(months)), changes, key), months
    )
    return changes
