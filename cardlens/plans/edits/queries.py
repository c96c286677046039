"""Customer edit jobs over a directory of raw tables. Writes go to the ``target`` warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.plans.dataset import Dataset
from cardlens.plans.edits import applying, history, rules
from cardlens.sources.warehouse import Warehouse


def _get_validated_edits(data: Dataset) -> DataFrame:
    widths = rules.get_field_widths(data.customers)
    return rules.validate_edits(data.raw("customer_edits"), data.customers, widths)


def validate_customer_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every requested edit with its normalized value or rejection reason."""
    return _get_validated_edits(Dataset(spark, data_dir)).drop("edited_at", "new_value")


def apply_customer_edits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the customers, then apply all accepted edits to the stored table."""
    data = Dataset(spark, data_dir)
    warehouse = data.publish("customers", target=target)
    return applying.edit_customers(warehouse, data.raw("customer_edits"))


def reload_keeping_edits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the customers, preserving edits not yet reflected in the source."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return applying.reload_customers(
        warehouse, data.keyed_customers, data.raw("customer_edits")
    )


def edit_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values for every accepted edit."""
    data = Dataset(spark, data_dir)
    return history.build_audit_trail(
        data.customers, rules.accepted(_get_validated_edits(data))
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each customer's address history with validity periods."""
    data = Dataset(spark, data_dir)
    versions = history.build_address_history(
        data.customers, rules.accepted(_get_validated_edits(data))
    )
    return Warehouse(spark, target)["address_history"].replace(versions).read()
