"""End-to-end CLI tests, from source files to query results."""

import shlex

import pytest

from cardlens.catalog import QUERIES
from cardlens.cli import main
from cardlens.sources.database import URL_SETTING, Database
from tests import awkward
from tests.helpers import settings


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def built(run, source_files, warehouse):
    """Build a warehouse and return the --warehouse option that points to it."""
    source_options = [
        f"--{name.replace('_', '-')} {path}"
        for name, path in vars(source_files).items()
    ]
    assert "rows_published" in run(
        f"build --warehouse {warehouse.path} {' '.join(source_options)}"
    )
    return f"--warehouse {warehouse.path}"


def test_list_describes_every_query(run):
    output = run("list")
    assert all(f"  {name} " in output for name in QUERIES)


def test_query_prints_or_saves_results(spark, run, small_data, tmp_path, warehouse):
    assert "month_name" in run(f"query top_months --data {small_data}")
    run(f"query top_months --data {small_data} --output {tmp_path / 'result'}")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    run(f"query bill_all_cards --data {small_data} --warehouse {warehouse.path}")
    assert warehouse["bills"].exists()
    with pytest.raises(SystemExit, match="stores no tables"):
        run(f"query top_months --data {small_data} --warehouse {warehouse.path}")


def test_lookups_and_reports(run, built, states_file, small_data):
    assert "Travel Insurance" in run(f"choices {built}")
    assert "20240229" in run(f"zip-month {built} --zip 07501 --year 2024 --month 2")
    assert "1,234.50" in run(f"type-totals {built} --type Travel")
    assert "1,241.00" in run(f"state-totals {built} --state A --contains")
    assert "Mary Ann" in run(f"account {built} --name 'mary ann' LEE roe")
    assert "1199.5" in run(
        f"bill {built} --card 0000000000000001 --year 2024 --month 2"
    )
    assert "20240301" in run(
        f"history {built} --ssn 1 --start 2024-03-01 --end 2024-03-31"
    )
    assert "Aaland" in run(f"reports {built} --states {states_file}")
    assert "no_match" in run(
        f"answer {built} --requests {small_data}/desk_requests.parquet"
    )


def test_lookups_validate_input_and_resolve_state_names(run, built, states_file):
    assert "20240203" in run(f"history {built} --ssn 1 --start 202411 --end 202431")
    assert "no match" in run(f"bill {built} --card 1 --year 2024 --month 2")
    with pytest.raises(SystemExit, match="refused: bad_length"):
        run(f"bill {built} --card 1 --year 24 --month 2")
    assert "Aaland" in run(f"choices {built} --states {states_file}")
    assert "Aaland" in run(f"state-totals {built} --state AA --states {states_file}")


def test_updates_are_visible_in_pages_and_session_replay(
    run, built, source_files, tmp_path
):
    transaction_json = '{"TRANSACTION_ID": 9, "CUST_SSN": 1, "BRANCH_CODE": 4711, "TRANSACTION_VALUE": 8}'
    line = {
        "line_id": 1,
        "feed": "transaction",
        "file_name": "a.json",
        "line_text": transaction_json,
    }
    timestamp = awkward.INSTANTS[0]
    request = {
        "request_id": 1,
        "requested_at": timestamp,
        "request_kind": "account_ssn",
        "ssn": 1,
    }
    edit = {
        "edit_id": 1,
        "edited_at": timestamp,
        "ssn": 1,
        "field_name": "last_name",
        "new_value": "poe",
    }
    row_by_table = {
        "extract_lines": line,
        "desk_requests": request,
        "customer_edits": edit,
    }
    for name, row in row_by_table.items():
        awkward.write_part(tmp_path, name, [row])
    lines_path, requests_path, edits_path = (
        tmp_path / f"{name}.parquet" for name in row_by_table
    )

    assert "1249.0" in run(
        f"update {built} --lines {lines_path} --area-codes {source_files.area_codes}"
    )
    assert "4711" in run(f"pages {built} --requests {requests_path}")
    assert "Poe" in run(
        f"replay {built} --requests {requests_path} --edits {edits_path}"
    )
    assert "4711" in run(f"account {built} --name 'mary ann' lee POE")


def test_failed_fetch_leaves_loans_unchanged(run, built, warehouse, tmp_path):
    urls_path = tmp_path / "urls.txt"
    urls_path.write_text("not an address\n")
    with pytest.raises(SystemExit, match="left as they were"):
        run(f"fetch {built} --urls {urls_path}")
    assert warehouse["loans"].read().count() == 2
    assert warehouse["loan_responses"].read().first().error.startswith("ValueError")


def test_changes_propagate_to_published_database(
    spark, run, built, tmp_path, small_data
):
    assert "Eton" in run(f"edit {built} --ssn 1 --field cust_city --value Eton")
    with pytest.raises(SystemExit, match="bad_value"):
        run(f"edit {built} --ssn 1 --field cust_zip --value none")
    assert "unknown_ssn" in run(
        f"edit-batch {built} --edits {small_data}/customer_edits.parquet"
    )
    assert "loaded_in_run" in run(f"append {built} --data {small_data}")

    extract_path = tmp_path / "extract.json"
    extract_path.write_text(
        '{"TRANSACTION_ID": 9, "TRANSACTION_TYPE": "Fee", "TRANSACTION_VALUE": 8}'
    )
    assert "inserted" in run(f"merge transaction {built} --extract {extract_path}")
    assert "/transactions/load=" in run(f"compact {built} --table transactions")

    with settings(spark, {URL_SETTING: Database.embedded(spark).url}):
        assert "distinct_count" in run(f"publish {built}")
        assert "8.00" in run("type-totals --type Fee")
        run(f"edit {built} --ssn 1 --field last_name --value poe")
        assert "Poe" in run("account --name 'mary ann' lee POE")
