"""Tests for column expressions, using hand-written cases."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardlens.functions import dates, money, text, validators
from tests.helpers import evaluate, frame, settings


def assert_function_cases(spark, function, cases, ddl="a string"):
    """Check ``function`` against ``cases``, a mapping of arguments to expected values."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = [F.col(column.split()[0]) for column in ddl.split(", ")]
    assert dict(zip(cases, evaluate(spark, ddl, rows, function(*columns)))) == cases


def test_title_name_capitalises_after_spaces_only(spark):
    cases = {
        "mcDONALD": "Mcdonald",
        "mary  ann": "Mary  Ann",
        "anne-marie": "Anne-marie",
    }
    assert_function_cases(
        spark,
        text.title_name,
        cases | {"ÉLISE": "Élise", "\tx": "\tx", "": "", None: None},
    )


def test_capitalized_and_strip(spark):
    assert_function_cases(
        spark,
        text.capitalized,
        {"mary ANN": "Mary ann", "éa": "Éa", "": "", None: None},
    )
    assert_function_cases(
        spark, text.strip, {" \ta b\r\n": "a b", "\u00a0a": "\u00a0a"}
    )


def test_street_address_skips_null_parts(spark):
    cases = {
        ("12", "Elm"): "12,Elm",
        (None, "Elm"): "Elm",
        ("", "Elm"): ",Elm",
        (None, None): "",
    }
    assert_function_cases(spark, text.street_address, cases, "a string, b string")


def test_display_name_requires_all_three_names(spark):
    cases = {("A", "b", "C"): "A\nb\nC", ("A", None, "C"): None}
    assert_function_cases(
        spark, text.display_name, cases, "a string, b string, c string"
    )


def test_format_phone_requires_exactly_ten_digits(spark):
    formatted = "(200)555-0100"
    cases = {"2005550100": formatted, "200-555-0100\n": formatted, "200555010": None}
    assert_function_cases(
        spark, text.format_phone, cases | {"12005550100": None, "２005550100": None}
    )
    area_code_cases = {
        ("555 0100", 200): formatted,
        ("2005550100", None): None,
        (None, 200): None,
    }
    assert_function_cases(
        spark, text.format_phone, area_code_cases, "a string, b bigint"
    )


def test_spelled_integer(spark):
    valid_cases = {
        "07501": 7501,
        " -3\n": -3,
        "+12": 12,
        "2147483647": 2**31 - 1,
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        "2147483648",
        "12345-6789",
        "7.0",
        "1e3",
        "７",
        "\x001",
        "+",
        "",
        None,
    ]
    assert_function_cases(
        spark, text.spelled_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_open_ended_count(spark):
    cases = {
        "3+": 3,
        "10+": 10,
        " 2": 2,
        "1+2": 12,
        "3++": None,
        " 3+": None,
        "+": None,
    }
    assert_function_cases(spark, text.open_ended_count, cases)


def test_day_key_from_parts_matches_python_date(spark):
    def get_expected_key(year, month, day):
        try:
            return date(year, month, day).strftime("%Y%m%d") if year >= 1000 else None
        except (TypeError, ValueError, OverflowError):
            return None

    date_parts = [
        (year, month, day)
        for year in (999, 1000, 1900, 2000, 2023, 2024, 9999, 10000, 2**62, None)
        for month in (*range(14), None)
        for day in (0, 1, 28, 29, 30, 31, 32, -(2**63), None)
    ]
    cases = {case: get_expected_key(*case) for case in date_parts}
    assert_function_cases(
        spark, dates.day_key_from_parts, cases, "y bigint, m bigint, d bigint"
    )


def test_typed_day_key_matches_strptime(spark):
    def get_expected_key(date_str):
        try:
            return datetime.strptime(date_str, "%Y%m%d").strftime("%Y%m%d")
        except ValueError:
            return None

    inputs = [
        f"2024{n:0{width}d}"
        for width in (1, 2, 3, 4)
        for n in range(min(10**width, 1400))
    ]
    invalid_cases = dict.fromkeys(
        ["0999011", "20240101\n", " 202411", "2024-1-1", "２02411", "", None]
    )
    assert_function_cases(
        spark,
        dates.typed_day_key,
        {case: get_expected_key(case) for case in inputs} | invalid_cases,
    )


def test_month_arithmetic(spark):
    def get_next_month(key):
        return dates.month_index_to_key(dates.month_index(key) + 1)

    assert_function_cases(
        spark, get_next_month, {"202401": "202402", "20241231": "202501"}
    )
    assert_function_cases(
        spark, dates.month_name, {1: "January", 9: "September", 13: None}, "a int"
    )
    assert_function_cases(
        spark, dates.parse_day_key, {"15000228": date(1500, 2, 28), "20240230": None}
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    noon = datetime(2024, 1, 10, 12)
    valid_inputs = [
        "2024-01-10T12:00:00.000Z",
        "2024-01-10T07:00:00-05:00",
        "2024-01-10T12:00:00",
    ]
    valid_inputs += [
        "2024-01-10 12:00",
        "2024-01-10T17:30+0530",
        "20240110T130000,0+01",
    ]
    invalid_inputs = [
        "2024-02-30T00:00:00Z",
        "2024-01-10T25:00:00Z",
        "2024",
        "10:30",
        "now",
        "",
        None,
    ]
    cases = dict.fromkeys(valid_inputs, noon) | dict.fromkeys(invalid_inputs)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_cases(
            spark, dates.parse_instant, cases | {"2024-01-10": datetime(2024, 1, 10)}
        )
        date_cases = {
            "2024-01-10T00:30Z": noon.date(),
            "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        }
        assert_function_cases(
            spark, lambda iso: dates.utc_date(dates.parse_instant(iso)), date_cases
        )


def test_totals_are_exact_and_round_half_away_from_zero(spark):
    def compute_total(values):
        df = frame(spark, "a double", [(value,) for value in values]).repartition(3)
        return df.agg(money.sum_dollars(F.col("a"))).first()[0]

    assert compute_total([5e13, *[0.01] * 1001, -5e13]) == 10.01
    assert compute_total([1.005]) == 1.01
    assert compute_total([-2.675, None]) == -2.68
    assert compute_total([0.004, 0.004]) == 0.01
    assert compute_total([1e300]) == 1e300
    assert compute_total([None]) is None


@pytest.mark.parametrize("sign", [1, -1])
@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([9e9, 0.0049], 9e9),
        ([9e9, 0.005], 9_000_000_000.01),
        ([8e13, 0.00499999], 8e13),
        ([56_791_353.195, *[0.0001] * 1000], 56_791_353.30),
        ([1.0, -0.005], 1.0),
        ([1.0, -0.0051], 0.99),
    ],
)
def test_half_cent_rounding_threshold_is_exact_at_any_magnitude(
    spark, amounts, expected, sign
):
    df = frame(spark, "a double", [(sign * amount,) for amount in amounts]).repartition(
        3
    )
    assert df.agg(money.sum_dollars(F.col("a"))).first()[0] == sign * expected


def test_parses_basic_and_reduced_precision_iso_formats(spark):
    cases = {
        "20240110T1230Z": datetime(2024, 1, 10, 12, 30),
        "20240110T123045,5-0130": datetime(2024, 1, 10, 14, 0, 45, 500_000),
        "2024-01-10T12Z": datetime(2024, 1, 10, 12),
        "2024-01-10T12+02:00": datetime(2024, 1, 10, 10),
        "20240110": datetime(2024, 1, 10),
        "20240110T1": None,
        "20240110T123": None,
        "202401101": None,
        "20240230": None,
    }
    assert_function_cases(spark, dates.parse_instant, cases)


def test_formatting(spark):
    def format_dollars(dollars):
        return money.format_money(money.to_dollars(money.to_cents(dollars)))

    assert_function_cases(
        spark,
        format_dollars,
        {-1234.5: "-1,234.50", -0.004: "0.00", None: None},
        "a double",
    )
    assert_function_cases(
        spark,
        money.format_percent,
        {7.5: "7.50%", 1.005: "1.01%", None: None},
        "a double",
    )
    assert_function_cases(
        spark, money.percent, {(1, 8): 12.5, (0, 0): None}, "a bigint, b bigint"
    )


def test_validators_are_anchored_and_never_null(spark):
    phone = "(200)555-0100"
    assert_function_cases(
        spark, validators.is_phone, {phone: True, phone + "\n": False, None: False}
    )
    assert_function_cases(
        spark,
        validators.is_card_number,
        {"0" * 16: True, "0" * 15: False, "０" * 16: False},
    )
    assert_function_cases(
        spark,
        validators.is_zip_code,
        {"1": True, "123456": False, "": False, " 1": False},
    )


def test_is_email_matches_substrings_unless_strict(spark):
    long_input = "a" * 200_000 + "@" + "b." * 100_000
    lenient_cases = {
        "a@b.co": True,
        "x a@b.co y": True,
        "a@b": False,
        "a_@b.co": False,
        long_input: False,
    }
    assert_function_cases(spark, validators.is_email, lenient_cases)
    strict_cases = lenient_cases | {
        "x a@b.co y": False,
        "first.last@in.box.example": True,
    }
    assert_function_cases(
        spark, lambda value: validators.is_email(value, strict=True), strict_cases
    )
