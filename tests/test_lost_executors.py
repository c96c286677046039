"""Tests that salted joins and sliced windows return the same rows after partial recomputation."""

import pytest

from cardlens import sqlspec
from cardlens.catalog import QUERIES
from tests.helpers import assert_tables_equal, run_sql


@pytest.mark.parametrize("name", ["card_statements", "history_by_ssn"])
def test_lost_shuffle_outputs_do_not_change_results(
    spark, awkward_data, as_if_large, losing_outputs, name
):
    assert_tables_equal(
        QUERIES[name](spark, awkward_data),
        run_sql(sqlspec.get_statement(name), awkward_data),
    )
