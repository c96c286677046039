"""Test helpers for comparing results with each other and with DuckDB reference queries."""

import io
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlens.operators.sizing import HOT_KEY_ROWS_SETTING
from cardlens.sources.folder import HadoopFolder
from cardlens.sources.schemas import RAW_TABLE_SCHEMAS
from cardlens.sources.warehouse import Table

# Force large-table query plans on small tables: disable broadcast joins and treat most keys as hot.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    HOT_KEY_ROWS_SETTING: "6",
}
SIXTEEN_TASKS_WITHOUT_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_saving(
    table: str, seen_as: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Fail the enclosed job after a table's data files are written but before they are committed."""
    original_create = HadoopFolder.create

    def create_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            raise InterruptedError("stopped for the test")
        original_create(folder, name, text)

    with patch.object(HadoopFolder, "create", create_or_fail):
        with pytest.raises(seen_as, match="stopped for the test"):
            yield


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without expression IDs."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def count_rows_on_disk(table: Table) -> int:
    """Count the rows in all Parquet files under a table's path, whether committed or not."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )


def arrow_table(table_name: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with a raw table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(RAW_TABLE_SCHEMAS[table_name])
    )


def raw_table(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Return the result of :func:`arrow_table` as a DataFrame."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def frame(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so that no Python workers are needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def evaluate(
    spark: SparkSession, ddl: str, rows: Sequence[tuple], expression: Column
) -> list:
    """Evaluate a column expression for each row."""
    return [
        value for (value,) in collect_rows(frame(spark, ddl, rows).select(expression))
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in RAW_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(path_glob)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps and nullable columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return list(
        zip(*[column.to_pylist() for column in _normalize_table(result).columns])
    )


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        collect_rows(result), key=lambda row: [(value is None, value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows are equal, ignoring row order.

    Doubles may differ by floating-point error, which is far below a cent for all tested amounts.
    """
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-7)
    return got == wanted
