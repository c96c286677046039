"""SQL views over the curated tables for ad hoc analyst queries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.plans.loading.cleaning import TRANSACTION_COLUMNS
from cardlens.sources.lookup_keys import (
    PURCHASE_DATE,
    with_lookup_keys,
    without_lookup_keys,
)

# Daily spending for one transaction type by customer state. Both sides are pre-aggregated so that
# customers with many transactions or duplicate rows do not skew the join.
DAILY_SPEND_BY_STATE_SQL = """
WITH daily AS (
    SELECT cust_ssn, timed, count(*) AS purchases, sum(round(transaction_value * 100, 4)) AS cents
    FROM credit_table_date
    WHERE transaction_type = :type AND timed BETWEEN :start AND :end
    GROUP BY cust_ssn, timed
), homes AS (
    SELECT ssn, cust_state, count(*) AS copies FROM cust_table GROUP BY ssn, cust_state
)
SELECT timed AS txn_date, cust_state, sum(purchases * copies) AS txn_count,
       round(sum(cents * copies)) / 100 AS total_value
FROM daily JOIN homes ON cust_ssn = ssn
GROUP BY timed, cust_state
"""


def register_views(transactions: DataFrame, customers: DataFrame) -> None:
    """Register ``cust_table``, ``credit_table`` and ``credit_table_date`` (``timed`` as a date).

    For stored tables read with their lookup keys, filters on that date are pushed down to the scan.
    """
    without_lookup_keys("customers", customers).createOrReplaceTempView("cust_table")
    transactions.select(*TRANSACTION_COLUMNS).createOrReplaceTempView("credit_table")
    dated_txns = with_lookup_keys("transactions", transactions).withColumn(
        "timed", F.col(PURCHASE_DATE)
    )
    dated_txns.select(*TRANSACTION_COLUMNS).createOrReplaceTempView("credit_table_date")


def run_statement(
    transactions: DataFrame,
    customers: DataFrame,
    statement: str,
    parameters: Mapping[str, Any],
) -> DataFrame:
    """Run SQL against the three views. ``:name`` parameters are bound, never interpolated."""
    register_views(transactions, customers)
    return transactions.sparkSession.sql(statement, args=dict(parameters))
