"""Parsing, quarantine and schema inference for incremental extracts in raw JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.functions import json_text
from cardlens.sources.schemas import LINE_FEEDS, Feed


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so downstream filters do not re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def _rejection_reason(feed: Feed) -> Column:
    """Return the rejection reason for a line parsed into ``record``, or null if it is valid."""
    record = F.col("record")
    parse_error = F.when(F.col("line_text").rlike(r"\S"), "malformed").otherwise(
        "blank"
    )
    return (
        F.when(record.isNull(), parse_error)
        .when(~json_text.has_field(record, feed.key), "missing_key")
        .when(json_text.field(record, feed.fields[feed.key]).isNull(), "bad_key")
    )


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line of the feed into raw columns, with a rejection ``reason`` if invalid."""
    record = json_text.parse_object(F.col("line_text"), feed.fields)
    columns = [
        json_text.field(F.col("record"), field).alias(name)
        for field, name in zip(feed.fields, feed.columns.names)
    ]
    parsed = _with_column_evaluated_once(
        lines.where(F.col("feed") == feed.name), "record", record
    )
    return parsed.select(
        *lines.columns, *columns, _rejection_reason(feed).alias("reason")
    )


def get_valid_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``line_id`` and raw columns of the valid lines from :func:`parse_feed`."""
    return parsed.where(F.isnull("reason")).select("line_id", *feed.columns.names)


def read_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a raw row for each feed line that is a single JSON object with an integer key."""
    return get_valid_rows(parse_feed(lines, feed), feed)


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines from all feeds with their rejection ``reason``. Only keys are parsed."""
    key_schema = StructType([feed.fields[feed.key] for feed in LINE_FEEDS])
    reason = F.when(
        ~F.col("feed").isin([feed.name for feed in LINE_FEEDS]), "unknown_feed"
    )
    for feed in LINE_FEEDS:
        reason = reason.when(F.col("feed") == feed.name, _rejection_reason(feed))
    parsed = _with_column_evaluated_once(
        lines, "record", json_text.parse_object(F.col("line_text"), key_schema)
    )
    return parsed.select(*lines.columns, reason.alias("reason")).where(
        F.isnotnull("reason")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each feed's top-level fields, with their data types and non-null counts.

    Every well-formed line is scanned, so even a field or type that occurs once is reported.
    Integers mixed with other numbers widen to ``double``; any other mix, or an all-null field,
    falls back to ``string``.
    """
    parsed = lines.select(
        "feed", json_text.parse_entries(F.col("line_text")).alias("entries")
    )
    type_counts = (
        parsed.select("feed", F.inline(json_text.last_of_each_key(F.col("entries"))))
        .groupBy("feed", "key", json_text.kind_of(F.col("value")).alias("kind"))
        .agg(F.count("value").alias("filled"))
    )
    inferred_type = (
        F.when(F.count("kind") == 1, F.max("kind"))
        .when(F.bool_and(F.col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts.groupBy(
        "feed", json_text.as_text(F.col("key")).alias("field_name")
    ).agg(inferred_type.alias("inferred_type"), F.sum("filled").alias("filled_count"))
