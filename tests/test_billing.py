"""Billing reruns for selected months."""

import pytest

from cardlens import sqlspec
from cardlens.plans.billing import queries
from tests import awkward
from tests.helpers import assert_tables_equal, run_sql


@pytest.mark.parametrize("query", [queries.bill_all_cards, queries.card_statements])
def test_rerun_overwrites_only_selected_month_partitions(
    spark, tmp_path, warehouse, query
):
    tables = awkward.generate_tables()
    transactions = tables["card_transactions"]
    late_transactions = [
        row for row in transactions if (row["txn_year"], row["txn_month"]) == (2024, 2)
    ]
    awkward.write_part(tmp_path, "bank_branches", tables["bank_branches"])
    awkward.write_part(tmp_path, "card_transactions", transactions)
    initial_files = set(query(spark, str(tmp_path), warehouse.path).inputFiles())

    awkward.write_part(tmp_path, "card_transactions", late_transactions, part=1)
    rerun_df = query(spark, str(tmp_path), warehouse.path, months=["202402"])
    assert_tables_equal(
        rerun_df, run_sql(sqlspec.get_statement(query.__name__), str(tmp_path))
    )
    assert {
        "=202402/" in path for path in initial_files ^ set(rerun_df.inputFiles())
    } == {True}
