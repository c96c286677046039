"""Test queries on small synthetic datasets with hand-computed results."""

from datetime import date, datetime, timezone

import pytest

from cardlens.catalog import QUERIES
from cardlens.sources.schemas import RAW_TABLE_SCHEMAS
from tests import awkward
from tests.helpers import sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns the selected columns. Omitted input tables are empty."""

    def run_query(name, columns, **tables):
        for table in RAW_TABLE_SCHEMAS:
            awkward.write_part(tmp_path, table, tables.get(table, []))
        return sorted_rows(QUERIES[name](spark, str(tmp_path)).select(*columns.split()))

    return run_query


def make_purchase(txn_id, txn_date, value, delivered="2025-01-01", **others):
    date_fields = dict(
        zip(("txn_year", "txn_month", "txn_day"), map(int, txn_date.split("-")))
    )
    defaults = {
        "credit_card_no": "01",
        "cust_ssn": 1,
        "branch_code": 7,
        "transaction_type": "Food",
    }
    record = {
        "transaction_id": txn_id,
        "transaction_value": value,
        **date_fields,
        **defaults,
    }
    return {**record, "delivered_on": date.fromisoformat(delivered), **others}


def customer(ssn=1, **others):
    names = {"first_name": "ann", "middle_name": "LEE", "last_name": "roe"}
    address = {"cust_city": "Aton", "cust_state": "AA", "cust_zip": "07501"}
    return {"ssn": ssn, **names, **address, **others}


def make_edit(edit_id, timestamp, field, value):
    edited_at = datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)
    return {
        "edit_id": edit_id,
        "edited_at": edited_at,
        "ssn": 1,
        "field_name": field,
        "new_value": value,
    }


def test_top_customers_exclude_unmatched_ssns_and_rank_duplicates_separately(run):
    purchases = [(1, 5.0), (1, 2.5), (2, 7.5), (3, None), (9, 100.0)]
    assert run(
        "top_customers",
        "place chart_position ssn display_name total_value is_top",
        card_customers=[
            customer(1),
            customer(1, last_name=None),
            *map(customer, (2, 3, 4)),
        ],
        card_transactions=[
            make_purchase(1, "2024-02-30", value, cust_ssn=ssn)
            for ssn, value in purchases
        ],
    ) == [
        (1, 4, 1, "Ann\nlee\nRoe", 7.5, True),
        (2, 3, 1, None, 7.5, False),
        (3, 2, 2, "Ann\nlee\nRoe", 7.5, False),
        (4, 1, 3, "Ann\nlee\nRoe", None, False),
    ]


def test_top_months_aggregate_across_years_and_rank_by_value(run):
    purchases = [
        ("2023-01-05", 4.0),
        ("2024-01-05", 4.0),
        ("2024-12-01", 7.0),
        ("2024-03-01", 7.0),
    ]
    small_or_invalid = [*[("2024-05-01", 1.0)] * 5, ("2023-02-29", 99.0)]
    assert run(
        "top_months",
        "place month_name total_value",
        card_transactions=[
            make_purchase(1, *args) for args in purchases + small_or_invalid
        ],
    ) == [(1, "January", 8.0), (2, "March", 7.0), (3, "December", 7.0)]


def test_married_outcomes_are_shares_of_all_applications(run):
    matching = [
        ("Male", "Yes", "N"),
        *[("Male", "Yes", "Y")] * 2,
        ("Female", "Yes", "Y"),
    ]
    non_matching = [
        ("Female", "yes", "N"),
        ("Male", "No", "N"),
        ("Male", "Yes", None),
        (None,) * 3,
    ]
    fields = ("gender", "married", "application_status")
    assert run(
        "married_outcomes",
        "place application_count base_count share_text",
        loan_applications=[
            dict(zip(fields, values)) for values in matching + non_matching
        ],
    ) == [
        (1, 1, 8, "12.50%"),
        (2, 2, 8, "25.00%"),
        (3, 0, 8, "0.00%"),
        (4, 1, 8, "12.50%"),
    ]


def test_statement_running_totals_order_by_date_and_id_and_reset_monthly(run):
    purchases = [
        (5, "2024-01-02", 0.1),
        (4, "2024-01-02", 0.2),
        (9, "2024-01-01", None),
    ]
    assert run(
        "card_statements",
        "month_key line_no transaction_id branch_city running_total",
        card_transactions=[
            make_purchase(*args) for args in [*purchases, (1, "2024-02-01", -3.0)]
        ],
        bank_branches=[
            {"branch_code": 7, "branch_city": city} for city in ("b", "B", None)
        ],
    ) == [
        ("202401", 1, 9, "B", 0.0),
        ("202401", 2, 4, "B", 0.2),
        ("202401", 3, 5, "B", 0.3),
        ("202402", 1, 1, "B", -3.0),
    ]


def test_bills_are_restated_only_for_deliveries_after_third_of_next_month(run):
    assert run(
        "restated_bills",
        "month_key issued_count issued_total late_count late_total final_total last_delivery",
        card_transactions=[
            make_purchase(1, "2023-12-31", 10.0, delivered="2024-01-03"),
            make_purchase(2, "2023-12-01", 2.5, delivered="2024-01-04"),
            make_purchase(3, "2024-01-31", 1.0, delivered="2024-02-03"),
            make_purchase(4, "2024-02-29", None, delivered="2024-03-04"),
        ],
    ) == [
        ("202312", 1, 10.0, 1, 2.5, 12.5, date(2024, 1, 4)),
        ("202402", 0, 0.0, 1, 0.0, 0.0, date(2024, 3, 4)),
    ]


def test_rolling_spend_window_includes_exactly_29_preceding_days(run):
    purchases = [
        ("2023-12-10", 1.0),
        ("2024-01-08", 2.0),
        ("2024-01-09", 4.0),
        ("2024-03-01", None),
    ]
    assert run(
        "rolling_card_spend",
        "txn_date day_total period_count period_total",
        card_transactions=[make_purchase(1, *args) for args in purchases],
    ) == [
        (date(2023, 12, 10), 1.0, 1, 1.0),
        (date(2024, 1, 8), 2.0, 2, 3.0),
        (date(2024, 1, 9), 4.0, 2, 6.0),
        (date(2024, 3, 1), 0.0, 1, 0.0),
    ]


def test_duplicate_charges_require_distinct_ids_and_positive_amount(run):
    charges = [
        (3, 1.1),
        (1, 1.1),
        (2, 1.1),
        (2, 1.1),
        (4, 5.0),
        (4, 5.0),
        (5, -2.0),
        (6, -2.0),
    ]
    other_type = make_purchase(7, "2024-01-01", 1.1, transaction_type="food")
    assert run(
        "double_charges",
        "transaction_value charge_count first_id last_id excess_value",
        card_transactions=[
            other_type,
            *[make_purchase(n, "2024-01-01", value) for n, value in charges],
        ],
    ) == [(1.1, 3, 1, 3, 2.2)]


def test_audit_trail_breaks_timestamp_ties_by_edit_id(run):
    assert run(
        "edit_audit_trail",
        "edit_id old_value stored_value is_change is_current",
        card_customers=[customer()],
        customer_edits=[
            *[make_edit(2, "2024-01-01", "cust_city", "Cton")] * 2,
            make_edit(1, "2024-01-01", "cust_city", "Bton"),
            make_edit(3, "2024-01-02", "cust_city", "Far too long"),
            make_edit(4, "2024-01-03", "cust_zip", "07501"),
        ],
    ) == [
        (1, "Aton", "Bton", True, False),
        (2, "Bton", "Cton", True, True),
        (4, "7501", "7501", False, True),
    ]


def test_address_history_merges_simultaneous_edits_and_skips_no_ops(run):
    assert run(
        "customer_address_history",
        "version_no cust_city cust_state valid_from valid_to",
        card_customers=[customer(cust_city="A"), customer(last_updated="2020-01-01")],
        customer_edits=[
            make_edit(3, "2024-01-01", "cust_city", "Cton"),
            make_edit(2, "2024-01-01", "cust_city", "Bton"),
            make_edit(1, "2024-01-01", "cust_state", "CC"),
            make_edit(4, "2024-02-01", "cust_city", "Cton"),
            make_edit(5, "2024-03-01", "cust_city", "cton"),
        ],
    ) == [
        (1, "Aton", "AA", None, datetime(2024, 1, 1)),
        (2, "Cton", "CC", datetime(2024, 1, 1), datetime(2024, 3, 1)),
        (3, "cton", "CC", datetime(2024, 3, 1), None),
    ]


def test_reload_keeps_only_edits_strictly_after_last_updated(run):
    assert run(
        "reload_keeping_edits",
        "fields_kept cust_city cust_state last_updated",
        card_customers=[
            customer(last_updated=ts) for ts in (None, "2024-01-01", "2024-02-01")
        ],
        customer_edits=[
            make_edit(1, "2024-01-01", "cust_state", "BB"),
            make_edit(3, "2024-02-01", "cust_city", "Bton"),
            make_edit(2, "2024-02-01", "cust_city", "Cton"),
        ],
    ) == [
        (0, "Aton", "AA", datetime(2024, 2, 1)),
        (1, "Bton", "AA", datetime(2024, 2, 1)),
        (2, "Bton", "BB", datetime(2024, 2, 1)),
    ]


def test_customer_state_change_takes_effect_next_day(run):
    purchases = [("2024-01-10", 1.0), ("2024-01-11", 2.0), ("2024-01-20", 4.0)]
    orphan_txn = make_purchase(1, "2024-01-11", 8.0, cust_ssn=9)
    assert run(
        "spend_by_state_at_purchase",
        "cust_state txn_count moved_count total_value",
        card_customers=[customer(), customer(cust_state="ZZ")],
        card_transactions=[
            orphan_txn,
            *[make_purchase(1, *args) for args in purchases],
        ],
        customer_edits=[
            make_edit(2, "2024-01-10T00:00", "cust_state", "BB"),
            make_edit(1, "2024-01-10T00:00", "cust_state", "CC"),
            make_edit(3, "2024-01-19T23:59", "cust_state", "AA"),
        ],
    ) == [("AA", 2, 0, 5.0), ("BB", 1, 1, 2.0)]
