"""Small raw test tables dominated by edge cases.

Values are sampled from short lists, so nulls, duplicates, ties and join matches are frequent. The
data is skewed: the first customer has about a third of all rows. All people, numbers and malformed
strings are synthetic.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from cardlens.sources import schemas
from tests.helpers import arrow_table

Row = dict[str, Any]

SSNS = [1] * 12 + list(range(2, 22)) + [2**40, None]
CARDS = (
    ["0000000000000001"] * 5
    + [f"99990000000000{n:02d}" for n in range(6)]
    + ["1", "", None]
)
FIRST_NAMES = [
    "ann",
    "ANN",
    "mary  ann",
    "anne-marie",
    "élise",
    " ann\t",
    "o'%",
    "",
    None,
]
MIDDLE_NAMES = ["lee", "LEE", "Lee", "", None]
LAST_NAMES = ["roe", "ROE", "Roe", "røe", "de la roe", None]
STATES = ["AA", "AA", "BB", "CC", "aa", "ZZ", "", None]
ZIPS = [
    "07501",
    "7501",
    " 7501\n",
    "+12",
    "-3",
    "12345-6789",
    "3000000000",
    "7.5",
    "７",
    "",
    None,
]
EMAILS = [
    "a@b.example",
    "A@B.example",
    "x c@d.ex y",
    "a@b",
    "a_@b.example",
    "none",
    "",
    None,
]
TYPES = ["Healthcare"] * 3 + [
    "Pet Healthcare",
    "healthcare",
    "Travel",
    "Café 🏠",
    "e",
    "",
    None,
]
VALUES = [
    10.0,
    10.0,
    0.1,
    0.2,
    19.99,
    -19.99,
    0.0,
    0.004,
    1.005,
    -2.675,
    1234567.89,
    None,
]
TIMES = [
    "2024-01-10T12:00:00.000Z",
    "2024-01-10T07:00:00.000-05:00",
    "2024-01-10T12:00:00",
    "2024-02-01T05:30:00.000+05:30",
    "2023-03-12T02:30:00",
    "2024-02-30T00:00:00.000Z",
    "unknown",
    None,
]
INSTANTS = [
    datetime(2024, 1, 10, tzinfo=timezone.utc) + timedelta(hours=hours)
    for hours in (-2000, -217, -216, 0, 12, 13, 504, 527, 528, 1200)
]
TYPED_DATES = [
    "20231115",
    "202411",
    "2024111",
    "2024110",
    "2024131",
    "20240229",
    "10000101",
]
TYPED_DATES += [
    "99991231",
    "20240230",
    "20241301",
    "0999011",
    "2024-1-1",
    "20240101\n",
    "",
    None,
]

CUSTOMER_CHOICES = {
    "ssn": SSNS[6:-3] + [30, 31, 2**40, None],
    "first_name": FIRST_NAMES,
    "middle_name": MIDDLE_NAMES,
    "last_name": LAST_NAMES,
    "credit_card_no": CARDS[4:] + [f"88880000000000{n:02d}" for n in range(90)],
    "street_name": ["Elm", "Elm", "elm", 'Two\nLines "🏠"', None],
    "apt_no": ["1", "", None],
    "cust_city": ["Aton", "Beeton ", None],
    "cust_state": STATES,
    "cust_country": [None],
    "cust_zip": ZIPS,
    "cust_phone": ["5550100", "555-0100", "555010", "2005550100", "５550100", "", None],
    "cust_email": EMAILS + [f"user{n}@b.example" for n in range(90)],
    "last_updated": TIMES,
}
BRANCH_CHOICES = {
    "branch_code": [1, 2, 3, 4, 5, 6, 7, None],
    "branch_name": ["Main", "", None],
    "branch_street": ["High Street"],
    "branch_city": ["Aton", "Beeton", None],
    "branch_state": STATES,
    "branch_zip": ZIPS,
    "branch_phone": ["2005550100", "200-555-0100", "200555010", "12005550100", None],
    "last_updated": TIMES,
}
TRANSACTION_CHOICES = {
    "transaction_id": [2**33 + n for n in range(250)] + [None] * 5,
    "credit_card_no": CARDS,
    "cust_ssn": SSNS,
    "branch_code": [1, 1, 1, 2, 3, 4, 5, 6, 99, None],
    "transaction_type": TYPES,
    "transaction_value": VALUES,
    "txn_year": [2024] * 12 + [2023] * 4 + [1500, 999, 2**62, None],
    "txn_month": [1] * 6 + [2, 2, 2, 11, 12, 13, 0, None],
    "txn_day": [1, 1, 1, 10, 10, 11, 29, 30, 31, -1, None],
    "delivered_on": [
        date(2024, 1, 8),
        date(2024, 1, 9),
        date(2024, 2, 3),
        date(2024, 2, 4),
    ]
    + [date(2024, 6, 30), date(2024, 7, 1)],
}
LOAN_CHOICES = {
    "application_id": list(range(60)) + [None],
    "gender": ["Male", "Female", "male", None],
    "married": ["Yes", "Yes", "No", "Yes ", None],
    "dependents": ["0", "3+", "10+", " 2", "+", "+1", "1+2", "two", "", None],
    "education": ["Degree", "School", None],
    "self_employed": ["Yes", "No", "", None],
    "credit_history": ["1", "0", " 1", "1.0", "n/a", None],
    "property_area": ["City", None],
    "income_band": ["A", "B", None],
    "application_status": ["Y", "Y", "N", "y", None],
}
NEW_VALUES = {
    "first_name": [" mary ANN\t", "éa", "a far too long first name", "", None],
    "middle_name": [" KAI\n", "kaia"],
    "last_name": ["ROE", "doe"],
    "credit_card_no": CARDS + ["0000000000000002\n"],
    "full_street_address": ["1,Elm", "2,Oak", "x" * 40],
    "cust_city": ["Aton", "Ceeton", None],
    "cust_state": ["AA", "BB", "CC", "🏠🏠", "ABC", ""],
    "cust_country": ["X", "XY"],
    "cust_zip": ["07501", "000", "99999", "123456", " 1", "７"],
    "cust_phone": ["(200)555-0100", "(200)555-0100\n", "2005550100"],
    "cust_email": EMAILS,
    "ssn": ["2"],
    "last_updated": ["2024-01-01"],
    "CUST_CITY": ["Aton"],
    None: ["x"],
}
REQUEST_CHOICES = {
    "requested_at": INSTANTS,
    "request_kind": ["zip_month", "bill", "history_ssn", "history_name"] * 4
    + ["account_ssn", "account_name", "account_name", "Bill", None],
    "ssn": SSNS[9:],
    "first_name": FIRST_NAMES + ["Ann"] * 6,
    "middle_name": MIDDLE_NAMES,
    "last_name": LAST_NAMES,
    "zip_text": ["7501", "07501", "7501", "12", "99", "007501", " 7501", "", None],
    "card_text": CARDS + ["0" * 17],
    "year_text": ["2024"] * 6 + ["2023", "0000", "24", "２０２４", None],
    "month_text": ["1", "01", "1", "2", "11", "13", "001", "1\n", None],
    "start_text": TYPED_DATES + ["202311"] * 10,
    "end_text": TYPED_DATES + ["20241231"] * 10,
}
# Raw JSON values with mismatched types, and payloads that are not a valid JSON object.
EDGE_CASE_JSON_VALUES = [
    '"7"',
    "7",
    "7.5",
    "true",
    "null",
    '{"k":"v \\"w\\""}',
    '[1,"a"]',
    '""',
    "2" * 20,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "[]",
    "<html>",
    "{'SSN':1}",
    '{"SSN":1',
]
INVALID_JSON_OBJECTS += [
    '{"SSN":1} x',
    '{"SSN":1}{"SSN":2}',
    '{"SSN":1},{"SSN":2}',
    '{"SSN":1}]',
]


def _generate_rows(
    rng: random.Random, choices: Mapping[str, Sequence], count: int
) -> list[Row]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _with_duplicates(
    rng: random.Random, rows: list[Row], hot_copies: int = 3
) -> list[Row]:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * hot_copies
    return rng.sample(rows, len(rows))


def _to_json_object(rng: random.Random, row: Row, feed: schemas.Feed) -> str:
    pairs = [
        (field, json.dumps(row[column], ensure_ascii=rng.random() < 0.5))
        for field, column in zip(feed.fields.names, feed.columns.names)
        if rng.random() < 0.95
    ]
    if rng.random() < 0.4:
        pairs.append(
            (
                rng.choice([*feed.fields.names, feed.key, "end"]),
                rng.choice(EDGE_CASE_JSON_VALUES),
            )
        )
    rng.shuffle(pairs)
    return "{" + ", ".join(f'"{field}": {value}' for field, value in pairs) + "} "


def _generate_transactions(rng: random.Random) -> list[Row]:
    base_row = {name: values[0] for name, values in TRANSACTION_CHOICES.items()}
    rows = [base_row, *_generate_rows(rng, TRANSACTION_CHOICES, 400)]
    duplicate_charges = [
        {**row, "transaction_id": n} for n, row in enumerate(rows[:40])
    ]
    redelivered_rows = [
        {**row, "delivered_on": date(2025, 1, 1)} for row in rows[40:60]
    ]
    fees_with_outlier = [
        {
            **base_row,
            "transaction_id": -n,
            "transaction_type": "Fee",
            "transaction_value": value,
        }
        for n, value in enumerate([1.0] * 20 + [500.0], start=1)
    ]
    singleton_row = {**base_row, "transaction_id": -99, "transaction_type": "Lone"}
    return _with_duplicates(
        rng,
        [
            *rows,
            *duplicate_charges,
            *redelivered_rows,
            *fees_with_outlier,
            singleton_row,
        ],
        hot_copies=80,
    )


def _generate_edits(rng: random.Random) -> list[Row]:
    fields = [*NEW_VALUES, "cust_state", "cust_state", "cust_city"]
    rows = _generate_rows(
        rng, {"ssn": SSNS, "field_name": fields, "edited_at": INSTANTS}, 500
    )
    for edit_id, row in enumerate(rows):
        row.update(edit_id=edit_id, new_value=rng.choice(NEW_VALUES[row["field_name"]]))
    return _with_duplicates(rng, rows)


def _generate_extract_lines(rng: random.Random) -> list[Row]:
    customer_choices = {**CUSTOMER_CHOICES, "ssn": SSNS + list(range(28, 40))}
    transaction_choices = {
        **TRANSACTION_CHOICES,
        "transaction_id": [2**33 + n * 5 for n in range(70)],
    }
    lines = [("other", '{"SSN": 1}'), ("customer", "{}")]
    for feed, choices in zip(
        schemas.LINE_FEEDS, [customer_choices, BRANCH_CHOICES, transaction_choices]
    ):
        lines += [
            (feed.name, _to_json_object(rng, row, feed))
            for row in _generate_rows(rng, choices, 80)
        ]
        lines += [(feed.name, text) for text in INVALID_JSON_OBJECTS]
    return [
        {
            "line_id": line_id,
            "feed": feed,
            "file_name": f"{feed}.json",
            "line_text": text,
        }
        for line_id, (feed, text) in enumerate(rng.sample(lines, len(lines)))
    ]


def _generate_loan_responses(rng: random.Random) -> list[Row]:
    bodies = [
        *INVALID_JSON_OBJECTS,
        "[{}]",
        "[{},null]",
        "[{},1]",
        "[[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "{}",
    ]
    for size in range(1, 12):
        items = [
            _to_json_object(rng, row, schemas.LOAN_FEED)
            for row in _generate_rows(rng, LOAN_CHOICES, size)
        ]
        bodies.append("\n[" + ",\n".join(items) + "]")
    bodies.append(bodies[-1][:-30])
    response_choices = {
        "url": [f"https://loans.example/{n}" for n in range(9)],
        "fetched_at": INSTANTS[:3],
        "http_status": [200, 299, 300, 503, None],
    }
    responses = zip(
        _generate_rows(rng, response_choices, len(bodies)),
        rng.sample(bodies, len(bodies)),
    )
    return [
        {**row, "response_id": n, "body_text": body}
        for n, (row, body) in enumerate(responses)
    ]


def generate_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = random.Random(seed)
    regions = {
        212: "AA",
        917: "AA",
        315: "AA",
        200: "BB",
        201: "ZZ",
        800: 'The "Far", Île',
    }
    return {
        "card_customers": _with_duplicates(
            rng, _generate_rows(rng, CUSTOMER_CHOICES, 45)
        ),
        "bank_branches": _with_duplicates(rng, _generate_rows(rng, BRANCH_CHOICES, 12)),
        "card_transactions": _generate_transactions(rng),
        "loan_applications": _with_duplicates(
            rng, _generate_rows(rng, LOAN_CHOICES, 140)
        ),
        "loan_responses": _generate_loan_responses(rng),
        "extract_lines": _generate_extract_lines(rng),
        "customer_edits": _generate_edits(rng),
        "desk_requests": [
            {**r, "request_id": n}
            for n, r in enumerate(_generate_rows(rng, REQUEST_CHOICES, 300))
        ],
        "phone_area_codes": [
            {"area_code": c, "area_region": r} for c, r in regions.items()
        ],
        "state_names": [
            {"state_code": code, "state_name": f"{code}ia"} for code in STATES[1:4]
        ],
    }


def write_part(
    data_dir: Path, table_name: str, rows: Sequence[Row], part: int = 0
) -> None:
    """Write one Parquet part file to a raw table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Publish the file with an atomic rename, in case a streaming query is reading the directory.
    temp_path = table_dir / "_draft"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, seed: int = 7, num_parts: int = 3) -> None:
    """Write every raw table as multiple Parquet part files."""
    for table_name, rows in generate_tables(seed).items():
        for part in range(num_parts):
            write_part(data_dir, table_name, rows[part::num_parts], part)
