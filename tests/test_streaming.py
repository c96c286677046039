"""Test streaming and batch parity across micro-batch boundaries, arrival orders and restarts."""

from datetime import date

import pytest

from cardlens import sqlspec
from cardlens.catalog import QUERIES
from cardlens.sources.files import stream_raw_table
from cardlens.streaming import figures
from cardlens.streaming.batches import MicroBatch
from tests import awkward
from tests.helpers import assert_tables_equal, count_rows_on_disk, run_sql, sorted_rows

SIDE_TABLES = {
    "stream_load_transactions": "quarantined_lines",
    "stream_customer_edits": "refused_edits",
    "stream_state_daily_totals": "late_transactions",
}


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, warehouse):
    table, df = warehouse["numbers"], spark.range(3)
    for batch_id in (0, 1, 1):
        MicroBatch("counting", batch_id, df).append(table, df)
    assert table.read().count() == 6
    with pytest.raises(RuntimeError, match="progress was lost"):
        MicroBatch("counting", 0, df).append(table, df)


def test_running_stream_processes_new_files(spark, tmp_path, warehouse):
    rows = awkward.generate_tables()["card_transactions"]
    awkward.write_part(tmp_path, "card_transactions", rows[:100])
    stream_df = stream_raw_table(
        spark, str(tmp_path), "card_transactions", files_per_batch=1
    )
    query = figures.track_bills(stream_df, warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        awkward.write_part(tmp_path, "card_transactions", [], part=1)
        awkward.write_part(tmp_path, "card_transactions", rows[100:], part=2)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(sqlspec.get_statement("stream_monthly_bills"), str(tmp_path))
    assert_tables_equal(figures.read_current_bills(warehouse), expected)


def make_purchase(txn_id, value):
    txn_fields = {
        "cust_ssn": txn_id,
        "credit_card_no": str(txn_id),
        "transaction_value": value,
    }
    date_fields = {
        "txn_year": 2024,
        "txn_month": 1,
        "txn_day": 1,
        "delivered_on": date(2024, 1, 2),
    }
    return {"transaction_id": txn_id, **txn_fields, **date_fields}


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_monthly_bills", "running_bills"),
        ("stream_top_customers", "customer_totals"),
    ],
)
def test_single_row_batch_writes_only_one_row(spark, tmp_path, warehouse, name, table):
    awkward.write_part(tmp_path, "card_customers", [{"ssn": ssn} for ssn in range(20)])
    batches = [
        [make_purchase(txn_id, 1.0) for txn_id in range(100_000)],
        [make_purchase(15, 2.0)],
    ]
    for part, rows in enumerate(batches):
        awkward.write_part(tmp_path, "card_transactions", rows, part)
        result = QUERIES[name](spark, str(tmp_path), warehouse.path)
    assert count_rows_on_disk(warehouse[table]) == 100_001
    assert_tables_equal(result, run_sql(sqlspec.get_statement(name), str(tmp_path)))


def test_refund_promotes_customer_from_earlier_batch_into_top_n(
    spark, tmp_path, warehouse
):
    awkward.write_part(tmp_path, "card_customers", [{"ssn": ssn} for ssn in range(12)])
    batches = [
        [make_purchase(txn_id, 100.0 - txn_id) for txn_id in range(12)],
        [make_purchase(0, -50.0)],
    ]
    for part, rows in enumerate(batches):
        awkward.write_part(tmp_path, "card_transactions", rows, part)
        top_customers = QUERIES["stream_top_customers"](
            spark, str(tmp_path), warehouse.path
        )
    assert sorted_rows(top_customers.select("place", "ssn")) == [
        (n, n) for n in range(1, 11)
    ]
