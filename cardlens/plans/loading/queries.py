"""Load jobs over a directory of raw tables. Writes go to the ``target`` warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.loading import (
    deduplication,
    extracts,
    loads,
    merging,
    updating,
)
from cardlens.sources.database import Database
from cardlens.sources.schemas import CUSTOMER_FEED
from cardlens.sources.warehouse import Warehouse


def read_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw customers from the incremental extract, skipping malformed and keyless lines."""
    return extracts.read_feed(
        Dataset(spark, data_dir).raw("extract_lines"), CUSTOMER_FEED
    )


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each feed in the extract to help detect schema drift."""
    return extracts.infer_schemas(Dataset(spark, data_dir).raw("extract_lines"))


def quarantine_extract_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the extract's invalid lines with their rejection reasons for later repair."""
    invalid_lines = extracts.get_invalid_lines(
        Dataset(spark, data_dir).raw("extract_lines")
    )
    return Warehouse(spark, target)["quarantined_lines"].replace(invalid_lines).read()


def string_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated string column's max length, to size database columns and limit edits."""
    return loads.column_widths(Dataset(spark, data_dir).curated())


def upsert_customer_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the customers, then merge the incremental extract into them."""
    data = Dataset(spark, data_dir)
    warehouse = data.publish("customers", target=target)
    lines = data.raw("extract_lines")
    area_codes = data.raw("phone_area_codes")
    return merging.upsert_customers(warehouse, lines, area_codes)


def upsert_branch_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the branches, then merge the incremental extract into them."""
    data = Dataset(spark, data_dir)
    warehouse = data.publish("branches", target=target)
    return merging.upsert_branches(warehouse, data.raw("extract_lines"))


def merge_transaction_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the transactions, then merge the incremental extract into them."""
    data = Dataset(spark, data_dir)
    warehouse = data.publish("transactions", target=target)
    return merging.merge_transactions(warehouse, data.raw("extract_lines"))


def update_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load three tables, merge all extract feeds into them, and reconcile every input line."""
    data = Dataset(spark, data_dir)
    warehouse = data.publish(*updating.FEED_BY_TABLE, target=target)
    lines = data.raw("extract_lines")
    area_codes = data.raw("phone_area_codes")
    return updating.update_warehouse(warehouse, lines, area_codes)


def deduplicate_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the latest row for each customer so that ``ssn`` can be a primary key."""
    customers = Dataset(spark, data_dir).keyed_customers
    return deduplication.deduplicate_customers(Warehouse(spark, target), customers)


def deduplicate_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each transaction's last delivered version, dropping duplicate and superseded rows."""
    deliveries = Dataset(spark, data_dir).deliveries
    return deduplication.deduplicate_transactions(Warehouse(spark, target), deliveries)
