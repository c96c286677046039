"""Group customers into connected components based on shared or similar attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import text, validators
from cardlens.functions.money import sum_cents, to_dollars
from cardlens.operators.components import link_to_group_min, with_component
from cardlens.operators.sizing import measure
from cardlens.operators.skew import balanced_join
from cardlens.operators.text_matching import link_similar
from cardlens.plans.measures import cents, zero_if_null


def _with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *aggs: Column
) -> DataFrame:
    """Return each ``ssn`` with aggregates over its connected component, which may be any size."""
    members = measure(with_component(nodes, "ssn", edges))
    component_stats = members.frame.groupBy("component").agg(*aggs)
    joined = balanced_join(
        members.select("component", "ssn"), component_stats, ["component"]
    )
    return joined.drop("component")


def find_linked_accounts(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Assign each customer to a group of accounts linked by shared cards or email addresses.

    Each group is identified by its lowest ``ssn`` and includes its size and total spend. Invalid
    card numbers and email addresses, such as empty strings, do not create links.
    """
    card = F.col("credit_card_no")
    email = F.col("cust_email")
    match_keys = F.array(
        F.when(validators.is_card_number(card), card),
        F.when(email.contains("@"), F.lower(email)),
    )
    customer_keys = customers.select(
        "ssn", F.explode(match_keys).alias("detail")
    ).dropna()
    by_customer = transactions.groupBy(F.col("cust_ssn").alias("ssn"))
    customer_spend = by_customer.agg(sum_cents(cents()).alias("cents"))
    return _with_component_aggregates(
        customers.select("ssn").distinct().join(customer_spend, "ssn", "left"),
        link_to_group_min(customer_keys, "ssn"),
        F.min("ssn").alias("group_id"),
        F.count("*").alias("group_size"),
        zero_if_null(to_dollars(sum_cents("cents"))).alias("group_total"),
    )


def resolve_people(raw_customers: DataFrame) -> DataFrame:
    """Assign each ``ssn`` a ``person_id`` by fuzzy name matching, blocking on ZIP and street.

    Names match if their edit distance is at most two, ignoring case and surrounding whitespace.
    The ID is the person's lowest ``ssn``. Requires the raw table, where the street name is still
    a separate column.
    """
    customers = raw_customers.where(F.isnotnull("ssn"))
    first, last = (
        F.lower(text.strip(F.col(part))) for part in ("first_name", "last_name")
    )
    candidates = customers.select(
        "ssn",
        F.concat(first, F.lit(" "), last).alias("name"),
        text.spelled_integer(F.col("cust_zip")).alias("zip"),
        "street_name",
    ).dropna()
    return _with_component_aggregates(
        customers.select("ssn").distinct(),
        link_similar(candidates, "ssn", "name", block=["zip", "street_name"]),
        F.min("ssn").alias("person_id"),
        F.count("*").alias("ssn_count"),
    )
