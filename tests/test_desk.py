"""Tests for single lookups, request batch pagination, and SQL views."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardlens import sqlspec
from cardlens.plans.dataset import Dataset
from cardlens.plans.desk import lookups, pages, queries, requests, views
from cardlens.plans.desk.single import Desk, by_name, by_ssn
from cardlens.plans.loading import cleaning
from cardlens.plans.loading.loads import build_warehouse
from cardlens.sources.lookup_keys import NAME_KEYS
from cardlens.sources.warehouse import Warehouse
from tests import awkward
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    SIXTEEN_TASKS_WITHOUT_BROADCASTS,
    assert_tables_equal,
    collect_rows,
    largest_partition_share,
    get_physical_plan,
    raw_table,
    run_sql,
    settings,
    sorted_rows,
)

CARD = "0000000000000001"


@pytest.fixture(scope="module")
def desk(spark, source_files, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("desk")))
    build_warehouse(warehouse, source_files)
    table_names = ("transactions", "customers", "branches")
    return Desk(*[warehouse[name].read_with_keys() for name in table_names])


def test_zip_month_lists_newest_first(desk):
    assert collect_rows(desk.zip_month(7501, 2024, 2)) == [
        ("20240229", 7501, "Travel Insurance", 2, -0.5),
        ("20240203", 7501, "Travel", 1, 1200.0),
    ]


def test_totals_use_exact_match_unless_contains_is_set(desk):
    assert collect_rows(desk.type_totals("Travel")) == [
        ("Travel", 2, 1234.5, "1,234.50")
    ]
    assert desk.type_totals("Travel", contains=True).count() == 2
    assert collect_rows(desk.state_totals("AA")) == [("AA", 4, 1241.0, "1,241.00")]
    assert [desk.state_totals("A", contains).count() for contains in (False, True)] == [
        0,
        1,
    ]


def test_account_returns_one_row_per_transaction(desk):
    expected = [(1, "Mary Ann", "lee", "Roe", 7, CARD)] * 4
    assert collect_rows(desk.account(by_ssn(1))) == expected
    assert collect_rows(desk.account(by_name("MARY ann", "Lee", "roe"))) == expected
    assert desk.account(by_ssn(2)).isEmpty()
    assert desk.account(by_name("%", "%", "' OR ''='")).isEmpty()


def test_bill_preserves_leading_zeros_and_includes_refunds(desk):
    assert collect_rows(desk.bill(CARD, 2024, 2)) == [(CARD, "202402", 1199.5)]
    assert desk.bill("1", 2024, 2).isEmpty()


def test_history_date_range_is_inclusive(desk):
    history_df = desk.history(by_ssn(1), date(2024, 2, 29), date(2024, 3, 1))
    assert [row.timed for row in history_df.collect()] == ["20240301", "20240229"]
    assert desk.history(by_ssn(1), date(2024, 3, 1), date(2024, 2, 29)).isEmpty()


def test_lookups_prune_partitions_and_push_down_filters(desk):
    bill_plan = get_physical_plan(desk.bill(CARD, 2024, 2))
    assert "PartitionFilters: [isnotnull(month_key), (month_key = 202402)]" in bill_plan
    assert f"EqualTo(cust_cc_no,{CARD})" in bill_plan
    history_plan = get_physical_plan(
        desk.history(by_ssn(1), date(2024, 2, 29), date(2024, 3, 1))
    )
    assert "(month_key >= 202402), (month_key <= 202403)]" in history_plan
    assert "EqualTo(cust_ssn,1)" in history_plan


@pytest.mark.parametrize(
    ("page_rows", "plans"), [(7, {}), (7, LARGE_DATA_SETTINGS), (1000, {})]
)
def test_batch_writes_first_page_of_each_result(
    spark, awkward_data, warehouse, page_rows, plans
):
    def run_reference_sql(name):
        return run_sql(sqlspec.get_statement(name), awkward_data)

    dataset = Dataset(spark, awkward_data)
    dataset.publish("customers", "transactions", target=warehouse.path)
    with settings(spark, plans):
        outcomes = pages.process_request_batch(
            warehouse, dataset.raw("desk_requests"), page_rows
        ).collect()

    written_pages = defaultdict(list)
    answers_df = warehouse["transaction_answers"].read()
    for row in answers_df.orderBy("line_no").collect():
        written_pages[row.request_id].append((row.timed, row.transaction_id))
        assert row.line_no == len(written_pages[row.request_id])
    for outcome in outcomes:
        assert outcome.shown_rows == min(outcome.found_rows, page_rows)
        if outcome.request_kind != "bill":
            assert len(written_pages[outcome.request_id]) == outcome.shown_rows

    full_results = defaultdict(list)
    for name in ("transactions_by_zip_month", "history_by_ssn", "history_by_name"):
        lines = run_reference_sql(name).select(
            ["request_id", "place", "timed", "transaction_id"]
        )
        for request_id, _, *line in sorted_rows(lines):
            full_results[request_id].append(tuple(line))
    assert all(
        written_pages[request] == lines[:page_rows]
        for request, lines in full_results.items()
    )

    assert_tables_equal(
        warehouse["bill_answers"].read(), run_reference_sql("monthly_bill")
    )
    validation_rows = sorted_rows(run_reference_sql("validate_requests"))
    expected_rejects = [
        row for row in validation_rows if row[2] not in (None, "not_on_record")
    ]
    assert sorted_rows(warehouse["refused_requests"].read()) == expected_rejects


def test_bound_parameters_prevent_sql_injection(spark, small_data):
    def count_by_type(txn_type):
        statement = "SELECT count(*) FROM credit_table WHERE transaction_type = :wanted"
        return queries.sql_over_views(
            spark, small_data, statement, {"wanted": txn_type}
        ).first()[0]

    assert count_by_type("Food") > 0
    assert count_by_type("Food' OR ''='") == 0
    assert dict(spark.table("credit_table_date").dtypes)["timed"] == "date"
    assert "full_street_address" in spark.table("cust_table").columns


def test_views_expose_curated_columns_and_push_down_date_range(spark, desk):
    statement = "SELECT * FROM credit_table_date WHERE timed BETWEEN :start AND :end"
    date_range = {"start": date(2024, 2, 29), "end": date(2024, 3, 1)}
    result_df = views.run_statement(
        desk.transactions, desk.customers, statement, date_range
    )
    assert sorted(row.timed for row in result_df.collect()) == list(date_range.values())
    assert "GreaterThanOrEqual(purchase_date,2024-02-29)" in get_physical_plan(
        result_df
    )
    assert tuple(result_df.columns) == cleaning.TRANSACTION_COLUMNS
    assert tuple(spark.table("credit_table").columns) == cleaning.TRANSACTION_COLUMNS
    assert tuple(spark.table("cust_table").columns) == cleaning.CUSTOMER_COLUMNS


def test_ask_distinguishes_invalid_request_from_empty_result(desk):
    assert (
        desk.ask("history_ssn", ssn=1, start_text="202411", end_text="2024229").count()
        == 2
    )
    assert desk.ask("bill", card_text=CARD, year_text="2024", month_text="13").isEmpty()
    with pytest.raises(requests.Refusal, match="bad_length"):
        desk.ask("bill", card_text=CARD, year_text="24", month_text="2")
    with pytest.raises(requests.Refusal, match="not_digits"):
        desk.ask("zip_month", zip_text="7501", year_text="2024", month_text="Feb")
    with pytest.raises(requests.Refusal, match="bad_date"):
        desk.ask("history_ssn", ssn=1, start_text="20240230", end_text="20240301")


def make_valid_requests(spark, kind, count=1, **fields):
    rows = [
        {"request_id": request_id, "request_kind": kind, **fields}
        for request_id in range(count)
    ]
    return requests.get_valid_requests(raw_table(spark, "desk_requests", rows), kind)


MARY_ANN = {
    "ssn": 1,
    "first_name": "mary ann",
    "middle_name": "lee",
    "last_name": "roe",
}


@pytest.mark.parametrize(
    ("kind", "answer"),
    [
        ("zip_month", lookups.zip_months),
        ("history_ssn", lambda *tables: lookups.lookup_histories(*tables, by=["ssn"])),
        (
            "history_name",
            lambda *tables: lookups.lookup_histories(*tables, by=NAME_KEYS),
        ),
    ],
)
def test_lookups_scan_only_requested_months_and_rank_each_row_once(
    spark, desk, monkeypatch, kind, answer
):
    original_measure, calls = lookups.measure, []

    def measure_spy(df):
        calls.append((get_physical_plan(df), original_measure(df)))
        return calls[-1][1]

    monkeypatch.setattr(lookups, "measure", measure_spy)
    march = {
        "year_text": "2024",
        "month_text": "3",
        "start_text": "202431",
        "end_text": "202439",
    }
    requests_df = make_valid_requests(
        spark, kind, count=5, zip_text="7501", **march, **MARY_ANN
    )
    with settings(spark, SIXTEEN_TASKS_WITHOUT_BROADCASTS):
        assert answer(requests_df, desk.transactions, desk.customers).count() == 5
    plan, measured = calls[-1]
    partition_filters = plan.partition("PartitionFilters:")[2].splitlines()[0]
    assert "(month_key >= 202403), (month_key <= 202403)" in partition_filters
    assert measured.rows == 1


@pytest.mark.parametrize(
    ("periods", "expected"),
    [
        ([("10000101", "99991231")], [(0, 1, 3), (0, 2, 2), (0, 3, 1)]),
        ([("20230101", "20240131"), ("20240301", "20250101")], [(1, 1, 3)]),
        ([("10000101", "10000101"), ("20240201", "20240228")], [(1, 1, 1)]),
        ([], []),
    ],
)
def test_histories_handle_very_wide_and_far_apart_date_ranges(
    spark, desk, periods, expected
):
    rows = [
        {
            "request_id": n,
            "request_kind": "history_ssn",
            "ssn": 1,
            "start_text": start,
            "end_text": end,
        }
        for n, (start, end) in enumerate(periods)
    ]
    requests_df = requests.get_valid_requests(
        raw_table(spark, "desk_requests", rows), "history_ssn"
    )
    result_df = lookups.lookup_histories(
        requests_df, desk.transactions, desk.customers, ["ssn"]
    )
    assert (
        sorted_rows(result_df.select("request_id", "place", "transaction_id"))
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "by"), [("account_ssn", ["ssn"]), ("account_name", NAME_KEYS)]
)
def test_account_lookup_spreads_hot_key_across_partitions(spark, desk, kind, by):
    transactions_df = spark.range(0, 4000, numPartitions=1).select(
        F.lit(1).cast("bigint").alias("cust_ssn"),
        (F.col("id") % 300).alias("branch_code"),
        F.lit(CARD).alias("cust_cc_no"),
    )
    requests_df = make_valid_requests(spark, kind, count=500, **MARY_ANN)
    with settings(spark, SIXTEEN_TASKS_WITHOUT_BROADCASTS):
        result_df = lookups.lookup_accounts(
            requests_df, transactions_df, desk.customers, by
        )
        assert result_df.count() == 4000 * 500
        assert largest_partition_share(result_df) < 0.2


def test_names_match_on_lowercase_not_title_case(spark, tmp_path, warehouse):
    # Synthetic customers. The first two names collide when converted to title case.
    first_names = {1: "ılgın", 2: "ilgın", 3: "élise"}
    other_names = {"middle_name": "a", "last_name": "b"}
    date_fields = {
        "txn_year": 2024,
        "txn_month": 1,
        "txn_day": 1,
        "delivered_on": date(2024, 1, 1),
    }
    date_range = {"start_text": "20240101", "end_text": "20240101"}
    cases = [
        (kind, first) for kind in requests.NAME_KINDS for first in ("ilgın", "ÉLISE")
    ]
    tables = {
        "card_customers": [
            {"ssn": n, "first_name": name, **other_names}
            for n, name in first_names.items()
        ],
        "card_transactions": [
            {"transaction_id": n, "cust_ssn": n, **date_fields} for n in first_names
        ],
        "desk_requests": [
            {
                "request_id": n,
                "request_kind": kind,
                "first_name": first,
                **other_names,
                **date_range,
            }
            for n, (kind, first) in enumerate(cases)
        ],
        "phone_area_codes": [],
    }
    for name, rows in tables.items():
        awkward.write_part(tmp_path, name, rows)

    def collect_matches(df, ssn_col):
        return sorted_rows(df.select("request_id", ssn_col))

    assert collect_matches(queries.account_by_name(spark, str(tmp_path)), "ssn") == [
        (0, 2),
        (1, 3),
    ]
    assert collect_matches(
        queries.history_by_name(spark, str(tmp_path)), "cust_ssn"
    ) == [(2, 2), (3, 3)]
    queries.answer_request_batch(spark, str(tmp_path), warehouse.path)
    answers_df = warehouse["transaction_answers"].read()
    assert collect_matches(answers_df, "cust_ssn") == [(0, 2), (1, 3), (2, 2), (3, 3)]
    stored_dfs = [
        warehouse[name].read_with_keys() for name in ("transactions", "customers")
    ]
    account_df = Desk(*stored_dfs, branches=None).ask(
        "account_name", first_name="ılgın", **other_names
    )
    assert [row.ssn for row in account_df.collect()] == [1]
