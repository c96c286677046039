"""Every query with a reference SQL statement must exactly match DuckDB's result for it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardlens import sqlspec
from cardlens.catalog import QUERIES
from tests.helpers import LARGE_DATA_SETTINGS, settings

NON_ANSI_NON_UTC_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}
SCENARIOS = {
    "typical_tables": ("medium_data", {}),
    "awkward_tables_in_a_lenient_session_abroad": (
        "awkward_data",
        NON_ANSI_NON_UTC_SETTINGS,
    ),
    "awkward_tables_with_the_plans_for_large_ones": (
        "awkward_data",
        LARGE_DATA_SETTINGS,
    ),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(spark, request):
    """Run the selected queries concurrently and yield the data directory and futures by name."""
    fixture_name, session_settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    tests = [test for test in request.session.items if "scenario" in test.fixturenames]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(spark, session_settings), ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert {name for name in QUERIES if not sqlspec.has_statement(name)} == {
        "approx_active_customers",
        "approx_frequent_cards",
        "approx_value_quantiles",
        "customer_segments",
        "loan_approval_factors",
        "loan_approval_scores",
        "resolve_duplicate_customers",
    }
