"""Single-request lookups from raw request fields or parsed arguments."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.profile import union_with_labels
from cardlens.operators.skew import balanced_join
from cardlens.plans.desk import requests
from cardlens.plans.desk.lookups import NAME_COLUMNS
from cardlens.plans.measures import total_value, with_state_name
from cardlens.plans.reports import totals
from cardlens.sources.lookup_keys import NAME_KEYS, with_lookup_keys


def by_ssn(ssn: int | None) -> Column:
    """Build a filter that matches customers by SSN."""
    return F.col("ssn") == ssn


def by_name(first: str | None, middle: str | None, last: str | None) -> Column:
    """Build a filter that matches customers by full name, lowercasing both sides."""
    first_matches, middle_matches, last_matches = (
        F.col(key) == F.lower(F.lit(name))
        for key, name in zip(NAME_KEYS, (first, middle, last))
    )
    return first_matches & middle_matches & last_matches


def _matches_choice(column: str, choice: str, contains: bool) -> Column:
    return F.col(column).contains(choice) if contains else F.col(column) == choice


class Desk:
    """Single-request lookups on the curated tables. Pass ``state_names`` to include state names.

    Arguments become literal filters. Stored tables read with their lookup keys get partition
    pruning by month, and the remaining predicates are pushed down to the scan or database.
    """

    def __init__(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        branches: DataFrame,
        state_names: DataFrame | None = None,
    ):
        self.transactions = with_lookup_keys("transactions", transactions)
        self.customers = with_lookup_keys("customers", customers)
        self.branches = branches
        self.state_names = state_names

    def ask(self, kind: str, **raw_fields: str | int) -> DataFrame:
        """Parse and run one request whose ``raw_fields`` follow the ``desk_requests`` schema.

        A malformed request raises :class:`~cardlens.plans.desk.requests.Refusal`, so
        an empty result always means that nothing matched.
        """
        request = requests.parse_single_request(
            self.transactions.sparkSession, kind, **raw_fields
        )
        if kind == "zip_month":
            return self.zip_month(
                request.cust_zip, int(request.year_text), int(request.month_text)
            )
        if kind == "bill":
            return self.bill(
                request.cust_cc_no, int(request.year_text), int(request.month_text)
            )
        names = [request[name] for name in NAME_COLUMNS]
        customer_filter = (
            by_ssn(request.ssn) if kind in requests.SSN_KINDS else by_name(*names)
        )
        if kind in requests.HISTORY_KINDS:
            return self.history(
                customer_filter,
                *map(date.fromisoformat, (request.first_day, request.last_day)),
            )
        return self.account(customer_filter)

    def choices(self) -> DataFrame:
        """List the options for totals: transaction types and branch states with transactions."""
        active_branches = self.transactions.select("branch_code").distinct()
        menus = {
            "transaction_type": self.transactions,
            "branch_state": self.branches.join(
                active_branches, "branch_code", "left_semi"
            ),
        }
        values = {
            name: df.select(F.col(name).alias("choice")) for name, df in menus.items()
        }
        options = union_with_labels(values, "menu_name").dropna().distinct()
        state = F.when(F.col("menu_name") == "branch_state", F.col("choice"))
        return self._with_state_name(options.withColumn("branch_state", state)).drop(
            "branch_state"
        )

    def zip_month(self, zip_code: int, year: int, month: int) -> DataFrame:
        """Return one month's transactions for the customers in a ZIP code, newest first."""
        matched = self._transactions_of(F.col("cust_zip") == zip_code, "cust_zip")
        return _sort_newest_first(matched.where(_is_in_month(year, month))).select(
            "timed",
            "cust_zip",
            "transaction_type",
            "transaction_id",
            "transaction_value",
        )

    def type_totals(self, transaction_type: str, contains: bool = False) -> DataFrame:
        """Return the count and total per matching type; ``contains`` matches substrings."""
        type_filter = _matches_choice("transaction_type", transaction_type, contains)
        return totals.compute_totals_by_type(self.transactions.where(type_filter))

    def state_totals(self, state: str, contains: bool = False) -> DataFrame:
        """Return the count and total per matching branch state; ``contains`` matches substrings."""
        branches = self.branches.where(_matches_choice("branch_state", state, contains))
        return self._with_state_name(
            totals.compute_totals_by_branch_state(self.transactions, branches)
        )

    def account(self, customer_filter: Column) -> DataFrame:
        """Return the matching customers' names with the branch and card of each transaction."""
        return self._transactions_of(customer_filter, *NAME_COLUMNS).select(
            F.col("cust_ssn").alias("ssn"), *NAME_COLUMNS, "branch_code", "cust_cc_no"
        )

    def bill(self, card: str, year: int, month: int) -> DataFrame:
        """Return a card's total for one month, or no rows if it has no transactions that month."""
        card_txns = self.transactions.where(
            (F.col("cust_cc_no") == card) & _is_in_month(year, month)
        )
        return card_txns.groupBy("cust_cc_no", "month_key").agg(
            total_value().alias("bill_total")
        )

    def history(self, customer_filter: Column, start: date, end: date) -> DataFrame:
        """Return the matching customers' transactions in an inclusive date range, newest first."""
        start_key, end_key = (day.isoformat().replace("-", "") for day in (start, end))
        matched = self._transactions_of(customer_filter, *NAME_COLUMNS).where(
            F.col("month_key").between(start_key[:6], end_key[:6])
            & F.col("timed").between(start_key, end_key)
        )
        return _sort_newest_first(matched).select(
            "timed",
            "cust_ssn",
            *NAME_COLUMNS,
            "transaction_type",
            "transaction_value",
            "transaction_id",
        )

    def _with_state_name(self, df: DataFrame) -> DataFrame:
        if self.state_names is None:
            return df
        return with_state_name(df, self.state_names, "branch_state")

    def _transactions_of(self, customer_filter: Column, *columns: str) -> DataFrame:
        customers = self.customers.where(customer_filter).select(
            F.col("ssn").alias("cust_ssn"), *columns
        )
        return balanced_join(self.transactions, customers, ["cust_ssn"])


def _is_in_month(year: int, month: int) -> Column:
    # Database sources have no month column, so only the day range is pushed down to them.
    key = f"{year:04d}{month:02d}"
    return (F.col("month_key") == key) & F.col("timed").between(f"{key}01", f"{key}31")


def _sort_newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("timed"), "transaction_id")
