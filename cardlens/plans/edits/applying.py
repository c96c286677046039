"""Apply accepted edits to the customer table.

The latest edit per customer and field wins, regardless of arrival order or source: batch, service
desk and streaming edits share the ``accepted_edits`` log. Edits are aggregated to one row per
customer before the join, so heavily edited accounts do not cause skew.
"""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.sizing import Measured, checkpoint, measure
from cardlens.operators.skew import balanced_join, flag_matches, semi_join
from cardlens.plans.edits import rules
from cardlens.plans.edits.rules import EDITABLE_FIELDS
from cardlens.session import run_concurrently
from cardlens.sources.lookup_keys import KEY_BY_NAME_COLUMN, without_lookup_keys
from cardlens.sources.warehouse import CommitMetadata, Table, Warehouse

# Rewrite the table instead of patching it when the ratio of edits to customers exceeds this value.
_MAX_PATCH_FRACTION = 0.25


class ValidatedEditBatch(NamedTuple):
    """Edit validation results (``judged``), with the target table's field widths and row count."""

    judged: Measured
    widths: dict[str, int]
    customers: int


def _latest_per_field(
    accepted: DataFrame, applied_edits: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``ssn`` with an ``edits`` array holding the latest edit of each field.

    Fields found only in ``applied_edits`` get a null value, since those edits were already written.
    """
    edits = accepted.withColumn("is_new", F.lit(True))
    if applied_edits is not None:
        edits = edits.unionByName(applied_edits.withColumn("is_new", F.lit(False)))
    latest = F.max(F.struct("edited_at", "edit_id", "field_name", "stored_value"))
    resolved_edit = latest.withField(
        "stored_value", F.when(F.max("is_new"), latest["stored_value"])
    )
    latest_edits = edits.groupBy("ssn", "field_name").agg(resolved_edit.alias("edit"))
    return latest_edits.groupBy("ssn").agg(F.collect_list("edit").alias("edits"))


def _apply_field_edits(customers: DataFrame) -> DataFrame:
    """Apply each row's ``edits`` and set ``last_updated`` to the latest edit timestamp."""
    values = F.col("values")
    updates = {
        name: F.coalesce(rules.cast_to_field_type(name, values[name]), name)
        for name in EDITABLE_FIELDS
    }
    for name, key in KEY_BY_NAME_COLUMN.items():
        if key in customers.columns:
            updates[key] = F.coalesce(F.lower(values[name]), key)
    updates["last_updated"] = F.coalesce(F.array_max("edits.edited_at"), "last_updated")
    values_by_field = F.map_from_arrays("edits.field_name", "edits.stored_value")
    return customers.withColumn("values", values_by_field).withColumns(updates)


def apply_edits(
    customers: DataFrame, accepted: DataFrame, applied_edits: DataFrame | None = None
) -> DataFrame:
    """Apply accepted edits to every customer row with a matching ``ssn``.

    ``applied_edits`` are already reflected in ``customers``; older edits must not overwrite them.
    """
    joined = balanced_join(
        customers, _latest_per_field(accepted, applied_edits), ["ssn"], "left"
    )
    return _apply_field_edits(joined).select(customers.columns)


def reapply_newer_edits(reloaded: DataFrame, accepted: DataFrame) -> DataFrame:
    """Reapply the edits that are newer than each reloaded customer's ``last_updated``.

    ``fields_kept`` counts the fields taken from edits. Older edits are superseded by the source.
    """
    last_updated = F.col("last_updated")
    newer_edits = F.filter(
        "edits", lambda edit: last_updated.isNull() | (edit["edited_at"] > last_updated)
    )
    joined = balanced_join(reloaded, _latest_per_field(accepted), ["ssn"], "left")
    fields_kept = F.coalesce(F.array_size("edits"), F.lit(0)).alias("fields_kept")
    return _apply_field_edits(joined.withColumn("edits", newer_edits)).select(
        *reloaded.columns, fields_kept
    )


def create_single_edit(
    spark: SparkSession, ssn: int, field_name: str, new_value: str
) -> DataFrame:
    """Create a single-row edit batch with the current timestamp."""
    now = F.lit(datetime.now(timezone.utc))
    return spark.range(1, numPartitions=1).select(
        F.unix_micros(now).alias("edit_id"),
        F.lit(ssn).cast("bigint").alias("ssn"),
        F.lit(field_name).alias("field_name"),
        F.lit(new_value).alias("new_value"),
        now.alias("edited_at"),
    )


def store_edits(
    warehouse: Warehouse, edits: DataFrame, metadata: CommitMetadata | None = None
) -> Measured:
    """Validate edits and store them with :func:`store_batch`."""
    return store_batch(
        warehouse, validate_batch(warehouse["customers"], edits), metadata
    )


def validate_batch(table: Table, edits: DataFrame) -> ValidatedEditBatch:
    """Validate edits against the stored customers without modifying the table."""
    customers = table.read_with_keys()
    # Use the load-time widths so that shortening the longest value does not invalidate later edits.
    widths = table.notes().get("widths") or rules.get_field_widths(table.read())
    validated, customer_count = run_concurrently(
        table.spark,
        lambda: measure(rules.validate_edits(edits, customers, widths)),
        customers.count,
    )
    return ValidatedEditBatch(validated, widths, customer_count)


def store_batch(
    warehouse: Warehouse,
    batch: ValidatedEditBatch,
    metadata: CommitMetadata | None = None,
) -> Measured:
    """Apply a validated batch to ``customers`` and log its accepted and rejected edits.

    Small batches write only the affected customers. Each table's commit records ``metadata``.
    Idempotent: storing the same batch again changes no rows. Returns the accepted edits.
    """
    table = warehouse["customers"]
    edit_log = warehouse["accepted_edits"]
    customers = table.read_with_keys()
    validated = batch.judged
    table_metadata = {**(metadata or {}), "widths": batch.widths}
    accepted = validated.subset(rules.accepted)
    rejected = validated.subset(rules.refused)
    edited_ssns = accepted.select("ssn")
    applied_edits = (
        semi_join(edit_log.read(), edited_ssns) if edit_log.exists() else None
    )

    def update_customers() -> None:
        if validated.rows > _MAX_PATCH_FRACTION * batch.customers:
            table.rewrite(
                apply_edits(customers, accepted.frame, applied_edits), table_metadata
            )
        else:
            updated = apply_edits(
                semi_join(customers, edited_ssns), accepted.frame, applied_edits
            )
            table.patch(updated, "ssn", table_metadata).compact()

    run_concurrently(
        warehouse.spark,
        update_customers,
        lambda: _append_new_edits(edit_log, accepted, metadata),
        lambda: _append_new_edits(warehouse["refused_edits"], rejected, metadata),
    )
    return accepted


def edit_customers(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Run :func:`store_edits` and return all customers, with ``was_edited`` set for this batch."""
    accepted = store_edits(warehouse, edits)
    return flag_matches(
        warehouse["customers"].read(), accepted.frame.select("ssn"), "was_edited"
    )


def reload_customers(
    warehouse: Warehouse, reloaded: DataFrame, edits: DataFrame
) -> DataFrame:
    """Overwrite ``customers`` with a full reload, preserving edits newer than the source rows.

    Considers both ``edits`` and the edit log. Returns the new table with ``fields_kept``.
    """
    widths = rules.get_field_widths(without_lookup_keys("customers", reloaded))
    edit_log = warehouse["accepted_edits"]
    _append_new_edits(
        edit_log, measure(rules.accepted(rules.validate_edits(edits, reloaded, widths)))
    )
    merged = checkpoint(reapply_newer_edits(reloaded, edit_log.read()))
    warehouse["customers"].rewrite(merged.drop("fields_kept"), {"widths": widths})
    return without_lookup_keys("customers", merged)


def _append_new_edits(
    edit_log: Table, edits: Measured, metadata: CommitMetadata | None = None
) -> None:
    new_edits = edits.frame
    if edit_log.exists():
        existing_ids = semi_join(
            edit_log.read().select("edit_id"), edits.select("edit_id"), probe=False
        )
        new_edits = new_edits.join(existing_ids, "edit_id", "left_anti")
    edit_log.append(new_edits, metadata).compact()
