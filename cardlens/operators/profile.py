"""Table profiling: string widths, column statistics and key violations."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def literal_rows(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame from a single plan literal, so no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_all`, but prepend a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def string_widths(df: DataFrame) -> DataFrame:
    """Return each string column's maximum length in code points as ``longest``, in a single pass.

    ``fitted_width`` is the width to declare for the column: the same length, but at least 1.
    """
    string_cols = text_columns(df)
    max_lengths = df.agg(*[F.max(F.length(name)).alias(name) for name in string_cols])
    return max_lengths.unpivot([], string_cols, "column_name", "longest").withColumn(
        "fitted_width", F.greatest("longest", F.lit(1))
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Return each column's row, non-null and distinct counts, and its maximum string length."""
    strings_df = df.select(
        *[_to_canonical_string(field).alias(field.name) for field in df.schema]
    )
    value_counts = (
        strings_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A count of zero per column keeps the columns of an empty table in the result.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    is_string = F.col("column_name").isin(text_columns(df))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), 0).otherwise(F.col("count"))).alias(
                "filled_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_string, F.length("value"))).alias("longest"),
        )
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast to strings that are equal exactly when the values are, even across DST and for -0.0."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, DoubleType):
        value = value + 0.0
    return value.cast("string")


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicated value of ``key``, and one for all rows where it is null.

    ``version_count`` is the number of distinct rows among the ``row_count``. Grouping by all
    columns first spreads the work over all tasks, even if one key holds most of the table's rows.
    """
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .where(F.isnull("key_value") | (F.col("row_count") > 1))
        .select(
            "key_value",
            F.when(F.isnull("key_value"), "null_key")
            .otherwise("duplicate")
            .alias("violation"),
            "row_count",
            "version_count",
        )
    )
