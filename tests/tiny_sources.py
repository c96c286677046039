"""Minimal source file contents for tests. All data, including malformed lines, is synthetic."""

import json

_CARD = "0000000000000001"
_MARY_ANN = {
    "SSN": 1,
    "FIRST_NAME": "mary ANN",
    "MIDDLE_NAME": "LEE",
    "LAST_NAME": "roe",
    "CREDIT_CARD_NO": _CARD,
    "STREET_NAME": "Elm",
    "APT_NO": "12",
    "CUST_CITY": "Aton",
    "CUST_STATE": "AA",
    "CUST_COUNTRY": "Nowhere",
    "CUST_ZIP": "07501",
    "CUST_PHONE": 5550100,
    "CUST_EMAIL": "a@b.example",
    "LAST_UPDATED": "2024-01-10T08:00:00.000-04:00",
}


def _make_purchase_json(
    txn_id: int | None, month: int, day: int, txn_type: str, amount: float
) -> str:
    foreign_keys = {"CREDIT_CARD_NO": _CARD, "CUST_SSN": 1, "BRANCH_CODE": 7}
    txn_fields = {
        "TRANSACTION_ID": txn_id,
        "TRANSACTION_TYPE": txn_type,
        "TRANSACTION_VALUE": amount,
    }
    return json.dumps(
        {**foreign_keys, **txn_fields, "YEAR": 2024, "MONTH": month, "DAY": day}
    )


SOURCE_FILE_CONTENTS = {
    "customers": "\n".join(
        [
            json.dumps(_MARY_ANN),
            '{"SSN": 2}',
            '{"SSN": 2}',
            '{"SSN": "3"}',
            '{"SSN": 4, "',
            "junk",
        ]
    ),
    "branches": '{"BRANCH_CODE": 7, "BRANCH_STATE": "AA", "BRANCH_PHONE": "200-555-0100"}\n{}',
    "transactions": "\n".join(
        [
            _make_purchase_json(1, 2, 3, "Travel", 1200),
            _make_purchase_json(2, 2, 29, "Travel Insurance", -0.5),
            _make_purchase_json(3, 3, 1, "Travel", 34.5),
            _make_purchase_json(2**40, 2, 30, "Healthcare", 7),
            _make_purchase_json(None, 2, 3, "Travel", 99),
        ]
    ),
    "loans": """[
        {"Application_ID": 1, "Self_Employed": "Yes", "Dependents": "3+", "Credit_History": 1,
         "Application_Status": "Y"},
        {"Gender": "Female", "Dependents": "two"}
    ]""",
    "area_codes": 'code,region\n212,AA\n917,AA\n315,AA\n800,"Île ""Far"", Outer"\n',
}
STATES_CSV = "name,code\nAaland,AA\nBeeland,BB\n"
