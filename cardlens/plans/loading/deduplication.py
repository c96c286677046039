"""Deduplicate customers and transactions, keeping one whole row per key.

Rows are selected with an aggregate rather than a ranking window, so each task shuffles only one
candidate per key, regardless of skew. Ties are broken by the smallest values, never by arrival
order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.ordering import nulls_last_struct
from cardlens.operators.sizing import checkpoint, measure
from cardlens.operators.skew import balanced_join
from cardlens.plans.loading.cleaning import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from cardlens.sources.lookup_keys import without_lookup_keys
from cardlens.sources.warehouse import Warehouse


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return the most recently updated row per ``ssn``, with that key's input ``row_count``."""
    value_columns = [name for name in customers.columns if name != "ssn"]
    latest_row = F.min(nulls_last_struct("age", *value_columns))
    return (
        customers.withColumn("age", -F.unix_micros("last_updated"))
        .groupBy("ssn")
        .agg(latest_row.alias("row"), F.count("*").alias("row_count"))
        .select("ssn", *[f"row.{name}" for name in value_columns], "row_count")
    )


def set_aside_customers(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the distinct rows dropped by :func:`get_latest_customers`, counted in ``copies``."""
    row = F.struct(*CUSTOMER_COLUMNS)
    retained = latest.where(F.col("row_count") > 1).select("ssn", row.alias("survivor"))
    retained_count = F.max((row == F.col("survivor")).cast("int"))
    return (
        balanced_join(customers, retained, ["ssn"])
        .groupBy(*CUSTOMER_COLUMNS)
        .agg((F.count("*") - retained_count).alias("copies"))
        .where(F.col("copies") > 0)
    )


def deduplicate_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Write one row per ``ssn`` to ``customers`` and superseded rows to ``set_aside_customers``."""
    latest = checkpoint(get_latest_customers(customers))
    # Write superseded rows first: once the table is overwritten, a rerun cannot recover them.
    warehouse["set_aside_customers"].replace(set_aside_customers(customers, latest))
    warehouse["customers"].rewrite(latest.drop("row_count"))
    return without_lookup_keys("customers", latest)


def get_latest_transactions(deliveries: DataFrame) -> DataFrame:
    """Return the most recently delivered row per ``transaction_id``.

    ``row_count`` is the number of input rows for the ID, and ``was_corrected`` flags whether their
    content differed. Duplicates are rare, so IDs are counted first and only rows with duplicate
    IDs are compared.
    """
    key = ["transaction_id"]
    duplicate_ids = measure(
        deliveries.groupBy(key).count().where(F.col("count") > 1).select(key)
    )
    unique_rows, duplicate_rows = (
        balanced_join(deliveries, duplicate_ids, key, how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = _latest_per_transaction(duplicate_rows)
    passthrough = unique_rows.withColumns(
        {"row_count": F.lit(1), "was_corrected": F.lit(False)}
    )
    return deduplicated.unionByName(passthrough.select(deduplicated.columns))


def _latest_per_transaction(deliveries: DataFrame) -> DataFrame:
    value_columns = [name for name in TRANSACTION_COLUMNS if name != "transaction_id"]
    content = F.struct(*value_columns)
    return (
        deliveries.withColumn("age", -F.unix_date("delivered_on"))
        .groupBy("transaction_id")
        .agg(
            F.min(nulls_last_struct("age", *value_columns)).alias("row"),
            F.max("delivered_on").alias("delivered_on"),
            F.count("*").alias("row_count"),
            (F.min(content) != F.max(content)).alias("was_corrected"),
        )
        .select(*[f"row.{name}" for name in value_columns], "*")
        .drop("row")
    )


def deduplicate_transactions(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Write ``transactions`` with one row per ``transaction_id``."""
    return warehouse["transactions"].rewrite(get_latest_transactions(deliveries)).read()
