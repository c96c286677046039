"""Audit trail and version history derived from customer edits."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.ordering import nulls_last_struct
from cardlens.operators.ordered import following, ordered_groups, previous, row_number
from cardlens.operators.sizing import measure
from cardlens.operators.skew import balanced_join, fan_out
from cardlens.plans.edits.rules import EDITABLE_FIELDS, cast_to_field_type
from cardlens.sources.lookup_keys import KEY_BY_NAME_COLUMN

ADDRESS_FIELDS = ("full_street_address", "cust_city", "cust_state", "cust_zip")


def build_audit_trail(customers: DataFrame, accepted_edits: DataFrame) -> DataFrame:
    """Return every accepted edit with the ``old_value`` it replaced.

    For the first edit of a field, ``old_value`` is the originally loaded value (the minimum if the
    customer has several rows). ``is_current`` flags the latest edit per customer and field.
    """
    edits = measure(accepted_edits)
    trail = (
        ordered_groups(edits, ["ssn", "field_name"], ["edited_at", "edit_id"])
        .add(
            earlier=previous(F.col("stored_value")), next_id=following(F.col("edit_id"))
        )
        .rows()
    )
    min_values = [F.min(F.col(name).cast("string")) for name in EDITABLE_FIELDS]
    initial_values = customers.groupBy("ssn").agg(F.array(*min_values).alias("loaded"))
    position = F.array_position(F.lit(list(EDITABLE_FIELDS)), F.col("field_name")).cast(
        "int"
    )
    old_value = F.coalesce("earlier", F.element_at("loaded", position))
    return balanced_join(trail, initial_values, ["ssn"], probe=edits).select(
        "edit_id",
        "ssn",
        "field_name",
        "edited_at",
        old_value.alias("old_value"),
        "stored_value",
        (~old_value.eqNullSafe(F.col("stored_value"))).alias("is_change"),
        F.isnull("next_id").alias("is_current"),
    )


def build_address_history(customers: DataFrame, accepted_edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history with numbered versions and contiguous validity periods.

    Version 1 is the originally loaded address and has a null ``valid_from``. Each timestamp whose
    edits actually change the address starts a new version, valid until the next one starts.
    """
    edits = _pivot_edits_by_timestamp(accepted_edits, ADDRESS_FIELDS)
    events = measure(_get_latest_addresses(customers).unionByName(edits))
    change_conditions = [
        F.isnotnull(name) & ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
        for name in ADDRESS_FIELDS
    ]
    versions = (
        ordered_groups(events, ["ssn"], [F.asc_nulls_first("valid_from")])
        .add(**{f"old_{name}": previous(F.col(name)) for name in ADDRESS_FIELDS})
        .where(reduce(operator.or_, change_conditions, F.isnull("valid_from")))
        .add(version_no=row_number(), valid_to=following(F.col("valid_from")))
        .rows()
    )
    return versions.select(
        "ssn",
        F.col("version_no").cast("int"),
        *[F.coalesce(name, f"old_{name}").alias(name) for name in ADDRESS_FIELDS],
        "valid_from",
        "valid_to",
    )


def build_customer_versions(
    customers: DataFrame, accepted_edits: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each customer row's ``fields``, versioned by ``valid_from`` and ``valid_to``.

    Each timestamp at which one of the fields was edited starts a new version; a null bound is
    open-ended. Name lookup keys are recomputed from the edited names.
    """
    initial_events = customers.select("ssn").distinct()
    edits = _pivot_edits_by_timestamp(accepted_edits, fields)
    events = measure(edits.unionByName(initial_events, allowMissingColumns=True))
    previous_values = {f"old_{name}": previous(F.col(name)) for name in fields}
    forward_filled = F.struct(
        *[F.coalesce(name, f"old_{name}").alias(name) for name in fields]
    )
    periods = (
        ordered_groups(events, ["ssn"], [F.asc_nulls_first("valid_from")])
        .add(**previous_values, valid_to=following(F.col("valid_from")))
        .rows()
        .select("ssn", "valid_from", "valid_to", forward_filled.alias("edited"))
    )
    values = {name: F.col("edited")[name] for name in fields}
    for name, key in KEY_BY_NAME_COLUMN.items():
        if name in fields and key in customers.columns:
            values[key] = F.lower(values[name])
    return fan_out(
        periods, customers.select("ssn", *values), ["ssn"], probe=events
    ).select(
        *("ssn", "valid_from", "valid_to"),
        *[F.coalesce(value, name).alias(name) for name, value in values.items()],
    )


def _get_latest_addresses(customers: DataFrame) -> DataFrame:
    """Return the address from each customer's most recently updated row."""
    latest = (
        customers.withColumn("age", -F.unix_micros("last_updated"))
        .groupBy("ssn")
        .agg(F.min(nulls_last_struct("age", *ADDRESS_FIELDS)).alias("row"))
    )
    null_valid_from = F.lit(None).cast("timestamp").alias("valid_from")
    return latest.select(
        "ssn", null_valid_from, *[f"row.{name}" for name in ADDRESS_FIELDS]
    )


def _pivot_edits_by_timestamp(
    accepted_edits: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Pivot edits to one row per customer and timestamp, leaving unedited fields null."""
    field = F.col("field_name")
    latest = {
        name: F.max_by("stored_value", F.when(field == name, F.col("edit_id")))
        for name in fields
    }
    return (
        accepted_edits.where(field.isin(*fields))
        .groupBy("ssn", F.col("edited_at").alias("valid_from"))
        .agg(
            *[
                cast_to_field_type(name, value).alias(name)
                for name, value in latest.items()
            ]
        )
    )
