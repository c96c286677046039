"""A folder of raw tables, and the curated tables derived from it on demand."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import day_key_to_month_key
from cardlens.plans.loading import cleaning
from cardlens.sources.files import read_raw_table, stream_raw_table
from cardlens.sources.warehouse import MONTH, Warehouse


class Dataset:
    """The raw Parquet tables in ``data_dir``. Cleaning is lazy, so unused columns are pruned."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_raw_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a raw table as a file stream."""
        return stream_raw_table(self.spark, self.data_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        """The curated customers."""
        return cleaning.clean_customers(
            self.raw("card_customers"), self.raw("phone_area_codes")
        )

    @cached_property
    def keyed_customers(self) -> DataFrame:
        """The curated customers as stored in the warehouse."""
        return cleaning.keyed_customers(
            self.raw("card_customers"), self.raw("phone_area_codes")
        )

    @cached_property
    def cardholders(self) -> DataFrame:
        """The curated customers without street, phone or update time; needs no area-code lookup."""
        cardholders = cleaning.clean_cardholders(self.raw("card_customers"))
        return cardholders.drop("street_name", "apt_no", "cust_phone", "last_updated")

    @cached_property
    def branches(self) -> DataFrame:
        """The curated branches."""
        return cleaning.clean_branches(self.raw("bank_branches"))

    @cached_property
    def transactions(self) -> DataFrame:
        """The curated transactions."""
        return cleaning.clean_transactions(self.raw("card_transactions"))

    @cached_property
    def transactions_by_day(self) -> DataFrame:
        """The curated transactions, for jobs with several predicates on the day and month.

        The ``explode`` keeps Catalyst from inlining the date arithmetic into each predicate.
        """
        df = self.transactions.withColumn("timed", F.explode(F.array("timed")))
        return df.withColumn(MONTH, day_key_to_month_key(F.col("timed")))

    @cached_property
    def deliveries(self) -> DataFrame:
        """The curated transactions with ``delivered_on``, the day each row arrived."""
        return cleaning.clean_transactions(
            self.raw("card_transactions"), keep=["delivered_on"]
        )

    @cached_property
    def loans(self) -> DataFrame:
        """The curated loan applications."""
        return cleaning.clean_loans(self.raw("loan_applications"))

    def curated(self, *names: str) -> dict[str, DataFrame]:
        """Return the named curated tables, or all four by default."""
        return {name: getattr(self, name) for name in names or cleaning.TABLE_KEYS}

    def publish(self, *names: str, target: str | None = None) -> Warehouse:
        """Write the named curated tables, or all four, to the warehouse at ``target``."""
        tables = {
            name: self.keyed_customers if name == "customers" else getattr(self, name)
            for name in names or cleaning.TABLE_KEYS
        }
        return Warehouse(self.spark, target).replace_all(**tables)
