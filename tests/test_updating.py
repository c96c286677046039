"""Test a full warehouse update from one synthetic extract that includes malformed lines."""

from cardlens.plans.loading import loads, updating
from cardlens.sources import files
from tests.helpers import raw_table, sorted_rows, stop_before_saving

LINES = [
    (
        "customer",
        '{"SSN": 1, "LAST_NAME": "stale", "LAST_UPDATED": "2020-01-01T00:00:00Z"}',
    ),
    ("customer", '{"SSN": 5, "LAST_NAME": "longfellow"}'),
    ("customer", '{"SSN": 6, "'),
    ("branch", '{"BRANCH_CODE": 7, "LAST_UPDATED": "2025-01-01T00:00:00Z"}'),
    ("transaction", '{"TRANSACTION_ID": 1, "TRANSACTION_VALUE": 1}'),
    ("transaction", '{"TRANSACTION_ID": 1, "TRANSACTION_VALUE": 2, "CUST_SSN": 5}'),
    ("transaction", '{"TRANSACTION_ID": 9, "CUST_SSN": 5, "BRANCH_CODE": 7}'),
    ("loan", "{}"),
]


def test_rerun_after_interrupted_update_reconciles_all_lines(
    spark, warehouse, source_files
):
    loads.build_warehouse(warehouse, source_files)
    extract_rows = [
        {"line_id": line_id, "feed": feed, "file_name": "a.json", "line_text": text}
        for line_id, (feed, text) in enumerate(LINES)
    ]
    lines = raw_table(spark, "extract_lines", extract_rows)
    area_codes = files.read_area_codes(spark, source_files.area_codes)
    with stop_before_saving("transactions"):
        updating.update_warehouse(warehouse, lines, area_codes)
    report = updating.update_warehouse(warehouse, lines, area_codes)

    assert sorted_rows(report.drop("null_cells")) == [
        ("branches", 1, 1, 0, 0, 0, 1, 1, 1, None, None),
        ("customers", 4, 3, 1, 0, 0, 2, 4, 3, None, None),
        ("transactions", 4, 3, 0, 1, 1, 1, 5, 5, 1, 43.0),
    ]
    quarantined = warehouse["quarantined_lines"].read().select("line_id", "reason")
    assert sorted_rows(quarantined) == [(2, "malformed"), (7, "unknown_feed")]
    assert sorted_rows(warehouse["repeated_ssns"].read().select("key_value")) == [(2,)]
    widths = {row[:2]: row[2] for row in sorted_rows(warehouse["column_widths"].read())}
    assert (widths["customers", "last_name"], widths["loans", "gender"]) == (10, 6)
    assert warehouse["loans"].read().count() == 2
