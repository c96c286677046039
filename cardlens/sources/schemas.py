"""Declared schemas of the raw tables and of the JSON feeds that populate them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A JSON feed definition: its key field and its schema, using the source's field names."""

    name: str
    key: str
    fields: StructType

    @property
    def columns(self) -> StructType:
        """The feed's schema with its fields renamed to the raw table's column names."""
        date_parts = {"YEAR": "txn_year", "MONTH": "txn_month", "DAY": "txn_day"}
        return _build_schema(
            **{date_parts.get(f.name, f.name.lower()): f.dataType for f in self.fields}
        )


CUSTOMER_FEED = Feed(
    "customer",
    "SSN",
    _build_schema(
        SSN=BIGINT,
        FIRST_NAME=TEXT,
        MIDDLE_NAME=TEXT,
        LAST_NAME=TEXT,
        CREDIT_CARD_NO=TEXT,
        STREET_NAME=TEXT,
        APT_NO=TEXT,
        CUST_CITY=TEXT,
        CUST_STATE=TEXT,
        CUST_COUNTRY=TEXT,
        CUST_ZIP=TEXT,
        CUST_PHONE=TEXT,
        CUST_EMAIL=TEXT,
        LAST_UPDATED=TEXT,
    ),
)
BRANCH_FEED = Feed(
    "branch",
    "BRANCH_CODE",
    _build_schema(
        BRANCH_CODE=BIGINT,
        BRANCH_NAME=TEXT,
        BRANCH_STREET=TEXT,
        BRANCH_CITY=TEXT,
        BRANCH_STATE=TEXT,
        BRANCH_ZIP=TEXT,
        BRANCH_PHONE=TEXT,
        LAST_UPDATED=TEXT,
    ),
)
TRANSACTION_FEED = Feed(
    "transaction",
    "TRANSACTION_ID",
    _build_schema(
        TRANSACTION_ID=BIGINT,
        CREDIT_CARD_NO=TEXT,
        CUST_SSN=BIGINT,
        BRANCH_CODE=BIGINT,
        TRANSACTION_TYPE=TEXT,
        TRANSACTION_VALUE=DoubleType(),
        YEAR=BIGINT,
        MONTH=BIGINT,
        DAY=BIGINT,
    ),
)
LOAN_FEED = Feed(
    "loan",
    "Application_ID",
    _build_schema(
        Application_ID=BIGINT,
        Gender=TEXT,
        Married=TEXT,
        Dependents=TEXT,
        Education=TEXT,
        Self_Employed=TEXT,
        Credit_History=TEXT,
        Property_Area=TEXT,
        Income_Band=TEXT,
        Application_Status=TEXT,
    ),
)
LINE_FEEDS = (CUSTOMER_FEED, BRANCH_FEED, TRANSACTION_FEED)

RAW_TABLE_SCHEMAS = {
    "card_customers": CUSTOMER_FEED.columns,
    "bank_branches": BRANCH_FEED.columns,
    "card_transactions": TRANSACTION_FEED.columns.add("delivered_on", DateType()),
    "loan_applications": LOAN_FEED.columns,
    "loan_responses": _build_schema(
        response_id=BIGINT,
        url=TEXT,
        fetched_at=INSTANT,
        http_status=IntegerType(),
        body_text=TEXT,
    ),
    "extract_lines": _build_schema(
        line_id=BIGINT, feed=TEXT, file_name=TEXT, line_text=TEXT
    ),
    "customer_edits": _build_schema(
        edit_id=BIGINT, ssn=BIGINT, field_name=TEXT, new_value=TEXT, edited_at=INSTANT
    ),
    "desk_requests": _build_schema(
        request_id=BIGINT,
        requested_at=INSTANT,
        request_kind=TEXT,
        ssn=BIGINT,
        first_name=TEXT,
        middle_name=TEXT,
        last_name=TEXT,
        zip_text=TEXT,
        card_text=TEXT,
        year_text=TEXT,
        month_text=TEXT,
        start_text=TEXT,
        end_text=TEXT,
    ),
    "phone_area_codes": _build_schema(area_code=BIGINT, area_region=TEXT),
    "state_names": _build_schema(state_code=TEXT, state_name=TEXT),
}
