"""Test desk session replay and pagination on synthetic data with hand-computed results."""

from datetime import datetime, timezone

import pytest

from cardlens.catalog import QUERIES
from cardlens.plans.dataset import Dataset
from cardlens.plans.desk import pages, replay
from cardlens.sources.schemas import RAW_TABLE_SCHEMAS
from tests import awkward
from tests.helpers import sorted_rows, stop_before_saving


def timestamp_at(hour):
    return datetime(2024, 6, 1, hour, tzinfo=timezone.utc)


def make_name_fields(last_name):
    return {"first_name": "ann", "middle_name": "LEE", "last_name": last_name}


def make_request(number, hour, kind, **input_fields):
    return {
        "request_id": number,
        "requested_at": timestamp_at(hour),
        "request_kind": kind,
        **input_fields,
    }


def make_edit(number, hour, field, value):
    change = {"ssn": 1, "field_name": field, "new_value": value}
    return {"edit_id": number, "edited_at": timestamp_at(hour), **change}


def make_purchase(day, value):
    txn_fields = {
        "transaction_id": day,
        "transaction_value": value,
        "credit_card_no": "01",
    }
    return {
        "cust_ssn": 1,
        "txn_year": 2024,
        "txn_month": 2,
        "txn_day": day,
        **txn_fields,
    }


def write_tables(data_dir, **tables):
    for name in RAW_TABLE_SCHEMAS:
        awkward.write_part(data_dir, name, tables.get(name, []))
    return str(data_dir)


@pytest.fixture
def data(spark, tmp_path):
    february = {"year_text": "2024", "month_text": "2"}
    data_dir = write_tables(
        tmp_path,
        card_customers=[{"ssn": 1, "cust_zip": "07501", **make_name_fields("roe")}],
        card_transactions=[
            make_purchase(1, 1.0),
            make_purchase(2, None),
            make_purchase(3, 2.5),
        ],
        customer_edits=[
            make_edit(2, 10, "last_name", "poe"),
            make_edit(1, 10, "last_name", "doe"),
            make_edit(3, 11, "cust_zip", "none"),
            make_edit(4, 12, "cust_zip", "00012"),
        ],
        desk_requests=[
            make_request(1, 9, "account_name", **make_name_fields("ROE")),
            make_request(2, 10, "account_name", **make_name_fields("roe")),
            make_request(3, 10, "account_name", **make_name_fields("poe")),
            make_request(4, 11, "zip_month", zip_text="7501", **february),
            make_request(5, 12, "zip_month", zip_text="12", **february),
            make_request(6, 12, "bill", card_text="01", **february),
            make_request(7, 12, "bill", card_text="0x", **february),
        ],
    )
    return Dataset(spark, data_dir)


def test_edits_take_effect_at_their_timestamp_after_restart(data):
    warehouse = data.publish("customers", "transactions")
    replay_args = warehouse, data.raw("desk_requests"), data.raw("customer_edits")
    with stop_before_saving("refused_edits"):
        replay.replay_session(*replay_args)
    replay.replay_session(*replay_args)

    def read_rows(table, columns):
        return sorted_rows(warehouse[table].read().select(*columns.split()))

    assert read_rows(
        "session_answers", "request_id outcome last_name cust_zip found_rows"
    ) == [
        (1, "answered", "Roe", 7501, 3),
        (2, "no_match", None, None, 0),
        (3, "answered", "Poe", 7501, 3),
        (4, "answered", "Poe", 7501, 3),
        (5, "answered", "Poe", 12, 3),
        (6, "answered", None, None, 1),
        (7, "refused", None, None, 0),
    ]
    assert read_rows("customers", "last_name cust_zip") == [("Poe", 12)]
    assert read_rows("refused_requests", "request_id reason") == [(7, "not_digits")]
    assert read_rows("refused_edits", "edit_id reason") == [(3, "bad_value")]


def test_paginated_results_populate_only_columns_for_request_kind(data):
    tables = data.raw("desk_requests"), data.transactions, data.cardholders
    paginated_df = pages.get_paginated_results(*tables, page_rows=2).where(
        "request_id > 1"
    )
    columns = "request_id page_no line_no timed last_name bill_total".split()
    assert sorted_rows(paginated_df.select(columns)) == [
        (2, 1, 1, None, "Roe", None),
        (2, 1, 2, None, "Roe", None),
        (2, 2, 1, None, "Roe", None),
        (4, 1, 1, "20240203", None, None),
        (4, 1, 2, "20240202", None, None),
        (4, 2, 1, "20240201", None, None),
        (6, 1, 1, None, None, 3.5),
    ]


@pytest.mark.parametrize("name", ["replay_desk_session", "request_answer_pages"])
def test_empty_tables_produce_empty_results(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).isEmpty()
