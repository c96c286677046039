"""Tests for applying edits to the customers table. All customer data is synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cardlens.plans.edits import applying, rules
from cardlens.plans.loading import deduplication, merging
from cardlens.plans.loading.loads import load_customers
from cardlens.streaming.queries import stream_customer_edits
from tests import awkward
from tests.helpers import (
    assert_tables_equal,
    raw_table,
    count_rows_on_disk,
    sorted_rows,
    stop_before_saving,
)


@pytest.fixture
def customers(warehouse, source_files):
    return load_customers(warehouse, source_files.customers, source_files.area_codes)


def make_edits(spark, *changes):
    """Build an edits DataFrame from (ssn, field, value) tuples, dated on consecutive days."""
    rows = [
        {
            "edit_id": day,
            "edited_at": datetime(2024, 2, day, tzinfo=timezone.utc),
            **dict(zip(("ssn", "field_name", "new_value"), change)),
        }
        for day, change in enumerate(changes, start=1)
    ]
    return raw_table(spark, "customer_edits", rows)


def test_field_rules_accept_valid_and_reject_invalid_edits(spark, customers):
    cases = {
        (1, "first_name", " jo ANN\t"): ("Jo ann", None),
        (1, "first_name", "Josephine"): (None, "too_long"),
        (1, "middle_name", " KAI "): ("kai", None),
        (1, "credit_card_no", "0" * 16): ("0" * 16, None),
        (1, "credit_card_no", "0" * 15): (None, "bad_value"),
        (1, "cust_zip", "000"): ("0", None),
        (1, "cust_zip", "1\n"): (None, "bad_value"),
        (1, "cust_phone", "(200)555-0100"): ("(200)555-0100", None),
        (1, "cust_phone", "2005550100"): (None, "bad_value"),
        (1, "cust_email", "x c@d.ex y"): ("x c@d.ex y", None),
        (1, "cust_email", "c@d"): (None, "bad_value"),
        (1, "cust_state", ""): ("", None),
        (1, "cust_city", None): (None, "bad_value"),
        (1, "ssn", "3"): (None, "not_editable"),
        (1, "CUST_CITY", "x"): (None, "not_editable"),
        (9, "ssn", None): (None, "unknown_ssn"),
    }
    validated_df = rules.validate_edits(
        make_edits(spark, *cases), customers, rules.get_field_widths(customers)
    )
    rows = sorted_rows(
        validated_df.select("ssn", "field_name", "new_value", "stored_value", "reason")
    )
    assert {row[:3]: row[3:] for row in rows} == cases


def test_batch_recovers_from_failure_and_is_idempotent(spark, warehouse, customers):
    # The second edit shortens the longest first name; this must not invalidate the first edit.
    edits_df = make_edits(
        spark,
        (1, "first_name", "Marianne"),
        (1, "first_name", "jo"),
        (1, "first_name", None),
    )
    with stop_before_saving("customers"):
        applying.edit_customers(warehouse, edits_df)
    assert_tables_equal(warehouse["customers"].read(), customers)

    edited_df = applying.edit_customers(warehouse, edits_df)
    assert sorted_rows(
        edited_df.select("ssn", "first_name", "last_updated", "was_edited")
    ) == [
        (1, "Jo", datetime(2024, 2, 2), True),
        *[(2, None, None, False)] * 2,
    ]
    assert_tables_equal(applying.edit_customers(warehouse, edits_df), edited_df)
    rejected_df = warehouse["refused_edits"].read()
    assert sorted_rows(rejected_df.select("edit_id", "reason")) == [(3, "bad_value")]


def make_edit(month, field, value):
    metadata = {
        "edit_id": month,
        "edited_at": datetime(2024, month, 1, tzinfo=timezone.utc),
    }
    return {**metadata, "ssn": 1, "field_name": field, "new_value": value}


@pytest.fixture
def batch(spark, warehouse, customers):
    """Return a function that applies a single edit as a batch."""
    return lambda edit: applying.edit_customers(
        warehouse, raw_table(spark, "customer_edits", [edit])
    )


@pytest.fixture
def stream(spark, warehouse, customers, tmp_path):
    """Return a function that applies a single edit through the streaming query."""

    def stream_edit(edit):
        awkward.write_part(tmp_path, "customer_edits", [edit], part=edit["edit_id"])
        stream_customer_edits(spark, str(tmp_path), warehouse.path)

    return stream_edit


def get_first_customer(warehouse, *columns):
    (row,) = sorted_rows(
        warehouse["customers"].read_with_keys().where("ssn = 1").select(*columns)
    )
    return row


def test_late_arriving_edit_does_not_overwrite_newer_edit(warehouse, batch):
    batch(make_edit(6, "cust_city", "Jun"))
    batch(make_edit(1, "cust_city", "Jan"))
    assert get_first_customer(warehouse, "cust_city", "last_updated") == (
        "Jun",
        datetime(2024, 6, 1),
    )


def test_stream_does_not_overwrite_newer_batch_edit(warehouse, batch, stream):
    stream(make_edit(1, "cust_city", "Jan"))
    batch(make_edit(3, "cust_city", "Mar"))
    stream(make_edit(4, "first_name", "JO"))
    stream(make_edit(2, "cust_city", "Feb"))
    columns = ("cust_city", "first_name", "first_name_key", "last_updated")
    assert get_first_customer(warehouse, *columns) == (
        "Mar",
        "Jo",
        "jo",
        datetime(2024, 4, 1),
    )
    assert warehouse["accepted_edits"].read().count() == 4


def test_reload_preserves_journaled_edits(spark, warehouse, customers, batch):
    batch(make_edit(6, "cust_city", "Jun"))
    applying.reload_customers(warehouse, customers, make_edits(spark))
    assert get_first_customer(warehouse, "cust_city") == ("Jun",)


def test_table_metadata_survives_merges_and_old_edits_are_not_replayed(
    spark, warehouse, batch, stream
):
    stream(make_edit(2, "cust_city", "Feb"))
    metadata = warehouse["customers"].notes()
    assert metadata.keys() == {"widths", "stream:apply_edits"}
    city_update = '{"SSN": 1, "CUST_CITY": "May", "LAST_UPDATED": "2024-05-01"}'
    line = {"line_id": 1, "feed": "customer", "line_text": city_update}
    extract_df = raw_table(spark, "extract_lines", [line])
    merging.upsert_customers(
        warehouse, extract_df, raw_table(spark, "phone_area_codes", [])
    )
    deduplication.deduplicate_customers(
        warehouse, warehouse["customers"].read_with_keys()
    )
    assert warehouse["customers"].notes() == metadata
    batch(make_edit(6, "first_name", "jo"))
    assert get_first_customer(warehouse, "cust_city", "first_name") == ("May", "Jo")


def test_single_edit_writes_only_one_customer_row(warehouse, customers, batch, stream):
    ssns = F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(100_000)))
    table = warehouse["customers"].replace(
        customers.where("ssn = 1").withColumn("ssn", ssns)
    )
    initial_row_count = count_rows_on_disk(table)
    batch(make_edit(2, "cust_city", "Feb"))
    stream(make_edit(3, "first_name", "jo"))
    assert count_rows_on_disk(table) == initial_row_count + 2
    assert table.read().count() == 100_000
    assert get_first_customer(warehouse, "cust_city", "first_name") == ("Feb", "Jo")
