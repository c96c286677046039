"""Tests for full loads from source files, incremental loads and merges."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from cardlens import sqlspec
from cardlens.plans.dataset import Dataset
from cardlens.plans.loading import cleaning, deduplication, loads, merging
from cardlens.sources import files
from cardlens.sources.schemas import CUSTOMER_FEED, LOAN_FEED, TRANSACTION_FEED
from tests.helpers import (
    assert_tables_equal,
    raw_table,
    run_sql,
    settings,
    sorted_rows,
    stop_before_saving,
)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_cleaned_tables_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    for name, df in Dataset(spark, data_dir).curated().items():
        assert_tables_equal(
            df.drop("month_key"), run_sql(sqlspec.get_statement(name), data_dir)
        )


def test_build_publishes_cleaned_tables_and_reconciles_row_counts(
    warehouse, source_files, caplog
):
    report_df = loads.build_warehouse(warehouse, source_files)
    assert sorted_rows(report_df) == [
        ("branches", 2, 1, 1, 1, 4),
        ("customers", 6, 3, 3, 2, 22),
        ("loans", 2, 0, 2, 1, 14),
        ("transactions", 5, 1, 4, 4, 1),
    ]
    assert sorted_rows(warehouse["customers"].read())[0] == (
        *(
            1,
            "Mary Ann",
            "lee",
            "Roe",
            "0000000000000001",
            "12,Elm",
            "Aton",
            "AA",
            "Nowhere",
        ),
        *(7501, "(917)555-0100", "a@b.example", datetime(2024, 1, 10, 12)),
    )
    assert sorted_rows(
        warehouse["branches"].read().select("branch_zip", "branch_phone")
    ) == [(99999, "(200)555-0100")]
    assert sorted_rows(warehouse["repeated_ssns"].read()) == [(2, "duplicate", 2, 1)]
    assert "repeated_ssns" in caplog.text
    assert ("customers", "first_name", 8, 8) in sorted_rows(
        warehouse["column_widths"].read()
    )


def test_build_can_be_rerun_after_failure(warehouse, source_files):
    first_report_df = loads.build_warehouse(warehouse, source_files)
    with stop_before_saving("transactions"):
        loads.build_warehouse(warehouse, source_files)
    assert warehouse["transactions"].read().count() == 4
    assert_tables_equal(loads.build_warehouse(warehouse, source_files), first_report_df)


def test_single_table_loads_overwrite_target(warehouse, source_files):
    for _ in range(2):
        loaded_dfs = [
            loads.load_customers(
                warehouse, source_files.customers, source_files.area_codes
            ),
            loads.load_branches(warehouse, source_files.branches),
            loads.load_transactions(warehouse, source_files.transactions),
            loads.load_loans(warehouse, source_files.loans),
        ]
    assert [df.count() for df in loaded_dfs] == [3, 1, 4, 2]
    assert tuple(loaded_dfs[2].columns) == cleaning.TRANSACTION_COLUMNS


def test_published_tables_have_only_curated_columns(warehouse, source_files):
    loads.build_warehouse(warehouse, source_files)
    assert (
        tuple(warehouse["transactions"].read().columns) == cleaning.TRANSACTION_COLUMNS
    )
    assert tuple(warehouse["customers"].read().columns) == cleaning.CUSTOMER_COLUMNS


def test_build_reconciles_row_counts_when_all_keys_are_missing(
    warehouse, source_files, tmp_path
):
    (tmp_path / "keyless.json").write_text("{}\n{}")
    sources = replace(source_files, transactions=str(tmp_path / "keyless.json"))
    assert ("transactions", 2, 2, 0, 0, 0) in sorted_rows(
        loads.build_warehouse(warehouse, sources)
    )


# These documents are intentionally malformed.
@pytest.mark.parametrize(
    "body",
    [
        '[{"Application_ID": 5}, {"Application_ID": 6}, {"App',
        "<html>",
        '{"error": "busy"}',
    ],
)
def test_malformed_loan_document_raises_and_leaves_table_unchanged(
    warehouse, source_files, tmp_path, body
):
    original_df = loads.load_loans(warehouse, source_files.loans)
    (tmp_path / "damaged.json").write_text(body)
    with pytest.raises(PySparkException, match="damaged.json is not one JSON array"):
        loads.load_loans(warehouse, str(tmp_path / "damaged.json"))
    assert_tables_equal(warehouse["loans"].read(), original_df)


def test_json_readers_preserve_numeric_literals_in_string_fields(spark, tmp_path):
    (tmp_path / "line").write_text('{"SSN": 1, "CUST_PHONE": 555.0100, "APT_NO": 1e3}')
    (tmp_path / "array").write_text('[{"Dependents":\n1.50}]', encoding="utf-8-sig")
    customer = files.read_json_lines(
        spark, str(tmp_path / "line"), CUSTOMER_FEED
    ).first()
    loan = files.read_json_documents(spark, str(tmp_path / "array"), LOAN_FEED).first()
    assert (customer.cust_phone, customer.apt_no, loan.dependents) == (
        "555.0100",
        "1e3",
        "1.50",
    )


def test_read_json_lines_infers_schema_when_omitted(spark, source_files):
    inferred_df = files.read_json_lines(spark, source_files.transactions)
    assert set(inferred_df.schema) == set(TRANSACTION_FEED.fields)


def test_lookup_tables_preserve_quotes_commas_and_accents(
    spark, source_files, states_file
):
    area_codes_df = files.read_area_codes(spark, source_files.area_codes)
    regions_df = cleaning.describe_regions(
        area_codes_df, files.read_state_names(spark, states_file)
    )
    assert sorted_rows(regions_df) == [
        ("AA", 917, 3, "Aaland"),
        ('Île "Far", Outer', 800, 1, None),
    ]


def test_extract_lines_are_numbered_in_file_and_line_order(
    spark, tmp_path, as_if_large
):
    lines = [f"line {n}" for n in range(300)]
    (tmp_path / "a.json").write_text("\n".join(lines[:50]))
    (tmp_path / "b.json").write_text("\n".join(lines[50:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        extract_df = files.read_extract(spark, str(tmp_path), TRANSACTION_FEED)
        numbered_lines = sorted_rows(extract_df.select("line_id", "line_text"))
    assert numbered_lines == list(enumerate(lines, start=1))


def make_purchase(transaction_id, month, delivered_on=date(2024, 5, 1)):
    date_fields = {
        "txn_year": 2024,
        "txn_month": month,
        "txn_day": 1,
        "delivered_on": delivered_on,
    }
    return {"transaction_id": transaction_id, "transaction_value": 1.0, **date_fields}


def test_deliveries_are_appended_exactly_once_despite_late_arrival_or_failure(
    spark, warehouse
):
    table = warehouse["transactions"]
    first_delivery = [make_purchase(1, 3, date(2024, 3, 2))]
    all_deliveries_df = raw_table(
        spark,
        "card_transactions",
        [*first_delivery, make_purchase(2, 1, date(2024, 3, 1))],
    )
    loads.append_deliveries(
        table, raw_table(spark, "card_transactions", first_delivery)
    )
    with stop_before_saving("transactions"):
        loads.append_deliveries(table, all_deliveries_df)
    assert loads.append_deliveries(table, all_deliveries_df) == ["2024-03-01"]
    assert loads.append_deliveries(table, all_deliveries_df) == []
    assert sorted_rows(loads.compute_delivery_totals(table.read())) == [
        (date(2024, 3, 1), "202401", 2, 1, 1.0),
        (date(2024, 3, 2), "202403", 1, 1, 1.0),
    ]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    existing_rows = [
        make_purchase(1, 1),
        make_purchase(1, None),
        make_purchase(2, 2),
        make_purchase(2, 2),
    ]
    table = warehouse["transactions"]
    table.replace(
        cleaning.clean_transactions(
            raw_table(spark, "card_transactions", existing_rows)
        )
    )
    february_files = {
        path for path in table.read().inputFiles() if "month_key=202402" in path
    }
    incoming_records = [
        {"TRANSACTION_ID": transaction_id, "YEAR": 2024, "MONTH": month, "DAY": 1}
        for transaction_id, month in [(1, 2), (1, 3), (3, 3)]
    ]
    rows = [
        {"line_id": n, "feed": "transaction", "line_text": json.dumps(record)}
        for n, record in enumerate(incoming_records)
    ]
    extract_df = raw_table(spark, "extract_lines", rows)

    with stop_before_saving("transactions"):
        merging.merge_transactions(warehouse, extract_df)
    merged_df = merging.merge_transactions(warehouse, extract_df)
    assert sorted_rows(merged_df.select("transaction_id", "timed", "merge_action")) == [
        (1, "20240301", "updated"),
        *[(2, "20240201", "kept")] * 2,
        (3, "20240301", "inserted"),
    ]
    assert february_files and february_files <= set(table.read().inputFiles())
    rerun_df = merging.merge_transactions(warehouse, extract_df)
    assert_tables_equal(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_upsert_customers_is_idempotent(spark, awkward_data, warehouse):
    dataset = Dataset(spark, awkward_data)
    dataset.publish("customers", target=warehouse.path)
    input_dfs = (dataset.raw("extract_lines"), dataset.raw("phone_area_codes"))
    first_run_df = merging.upsert_customers(warehouse, *input_dfs)
    second_run_df = merging.upsert_customers(warehouse, *input_dfs)
    assert {row.merge_action for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert {row.merge_action for row in second_run_df.collect()} == {"kept"}
    assert_tables_equal(
        second_run_df.drop("merge_action"), first_run_df.drop("merge_action")
    )


def test_union_of_deduplicated_and_superseded_customers_equals_input(
    spark, awkward_data, warehouse
):
    customers_df = Dataset(spark, awkward_data).customers
    deduplication.deduplicate_customers(warehouse, customers_df)
    superseded_df = warehouse["set_aside_customers"].read()
    exploded_df = superseded_df.selectExpr("*", "explode(sequence(1, copies))").select(
        customers_df.columns
    )
    assert_tables_equal(warehouse["customers"].read().union(exploded_df), customers_df)
