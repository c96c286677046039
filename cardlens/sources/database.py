"""Read and write relational database tables over JDBC."""

import operator
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.profile import text_columns
from cardlens.session import new_scratch_path, is_local_mode

URL_SETTING = "spark.cardlens.jdbc.url"
_SETTING_PREFIX = "spark.cardlens.jdbc."

_MAX_LOAD_ATTEMPTS = 3

# With its small default log sizes, Derby spends half of a bulk load waiting on disk I/O.
_DERBY_BULK_LOAD_SETTINGS = {
    "derby.storage.logBufferSize": 2**22,
    "derby.storage.logSwitchInterval": 2**25,
    "derby.storage.checkpointInterval": 2**27,
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``.

    ``connections`` limits the number of concurrent JDBC connections per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database named by ``spark.cardlens.jdbc.url``, if any.

        Every other ``spark.cardlens.jdbc.*`` setting becomes a connection property.
        """
        properties = {
            name.removeprefix(_SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_SETTING_PREFIX)
        }
        url = properties.pop("url", None)
        return None if url is None else cls(spark, url, properties)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded database using Spark's bundled Derby engine. Local mode only."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        scheme, _, db_path, *_ = urlsplit(new_scratch_path(spark, "database"))
        if scheme not in ("", "file"):
            db_path = f"{tempfile.mkdtemp(prefix='cardlens-')}/database"
        for name, value in {
            **_DERBY_BULK_LOAD_SETTINGS,
            "derby.stream.error.file": f"{db_path}.log",
        }.items():
            spark._jvm.System.getProperties().putIfAbsent(name, str(value))
        return cls(spark, f"jdbc:derby:{db_path};create=true", connections=4)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a full table, in parallel if ``split_by`` names an integer partition column."""
        options = {"dbtable": _validate_table_name(table), "fetchsize": 10_000}
        if split_by is not None:
            column = self._quoted(split_by)
            bounds_query = f"SELECT MIN({column}) AS low_end, MAX({column}) AS high_end FROM {table}"
            lower_bound, upper_bound = self._read(query=bounds_query).first()
            if lower_bound is not None:
                options.update(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
                options.update(numPartitions=self.connections)
        return self._read(**options)

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append rows to a table, creating it if it does not exist."""
        self._write(df.limit(0), _validate_table_name(table), {}, "append")
        self._insert(df, table, {}, df.count())

    def update(self, df: DataFrame, table: str, key: str) -> None:
        """Atomically upsert rows into a table, matching on ``key``."""
        row_count, _, widths = self._measure(df)
        self._insert(
            df,
            _validate_table_name(table),
            widths if self._is_derby else {},
            row_count,
            key,
        )

    def replace(
        self, df: DataFrame, table: str, primary_key: str | None = None
    ) -> None:
        """Create or replace a table, sizing each VARCHAR column to its longest value.

        Rows are loaded into a staging table that is swapped in at the end, so the existing table
        stays readable until then and survives a failed load. ``primary_key`` must name a unique,
        non-null integer column. Strings are never truncated: an unsupported width raises an error.
        """
        _validate_table_name(table)
        row_count, null_text_count, widths = self._measure(df)
        if primary_key is not None:
            df = df.withColumn(primary_key, _as_non_nullable(primary_key))
        with self._work_table() as staging_table:
            self._declare(df, staging_table, widths)
            # Spark binds null strings as CLOBs, which Derby cannot insert directly into a VARCHAR.
            if self._is_derby and null_text_count:
                has_null = _has_null_text(df)
                self._load(
                    df.where(~has_null),
                    staging_table,
                    widths,
                    row_count - null_text_count,
                )
                self._insert(df.where(has_null), staging_table, widths, null_text_count)
            else:
                self._load(df, staging_table, widths, row_count)
            if primary_key is not None:
                self._execute(
                    f"ALTER TABLE {staging_table} ADD PRIMARY KEY ({self._quoted(primary_key)})"
                )
            drop_statements = [f"DROP TABLE {table}"] if self.has_table(table) else []
            rename_sql = (
                f"RENAME TABLE {staging_table}"
                if self._is_derby
                else f"ALTER TABLE {staging_table} RENAME"
            )
            self._execute(*drop_statements, f"{rename_sql} TO {table}")

    def has_table(self, table: str) -> bool:
        """Return whether the table exists and can be queried."""
        with self.connection() as connection:
            exists_query = self._dialect.getTableExistsQuery(
                _validate_table_name(table)
            )
            try:
                connection.createStatement().executeQuery(exists_query).close()
            except Py4JJavaError:
                return False
            return True

    @contextmanager
    def connection(self) -> Iterator[Any]:
        """Yield an open ``java.sql.Connection`` for statements that Spark has no API for."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _dialect(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _measure(self, df: DataFrame) -> tuple[int, int, dict[str, int]]:
        """Return the row count, count of rows with null strings, and VARCHAR widths by column."""
        text_cols = text_columns(df)
        # Derby measures length in UTF-16 code units, whereas other databases use code points.
        length_exprs = [
            (
                F.octet_length(F.encode(name, "UTF-16BE")) / 2
                if self._is_derby
                else F.length(name)
            )
            for name in text_cols
        ]
        row_count, null_text_count, *max_lengths = df.agg(
            F.count("*"), F.count_if(_has_null_text(df)), *map(F.max, length_exprs)
        ).first()
        widths = {
            name: max(int(length or 0), 1)
            for name, length in zip(text_cols, max_lengths)
        }
        return row_count, null_text_count, widths

    def _declare(self, df: DataFrame, table: str, widths: Mapping[str, int]) -> None:
        with self.connection():
            try:
                self._write(df.limit(0), table, widths, "overwrite")
            except Py4JJavaError as exc:
                column_defs = ", ".join(
                    f"{name} VARCHAR({width})" for name, width in widths.items()
                )
                raise ValueError(
                    f"the database cannot hold a table with {column_defs}"
                ) from exc

    def _load(
        self, df: DataFrame, table: str, widths: Mapping[str, int], expected_count: int
    ) -> None:
        # Verify the count: a task lost just after it commits is retried and writes duplicates.
        for _ in range(_MAX_LOAD_ATTEMPTS):
            # Without the shuffle, the upstream scan and cleaning would also run in these few tasks.
            self._write(df.repartition(self.connections), table, widths, "overwrite")
            (loaded_count,) = self._read(
                query=f"SELECT COUNT(*) AS loaded FROM {table}"
            ).first()
            if loaded_count == expected_count:
                return
        raise RuntimeError(
            f"the database received {loaded_count} rows instead of {expected_count}"
        )

    def _insert(
        self,
        df: DataFrame,
        table: str,
        widths: Mapping[str, int],
        expected_count: int,
        upsert_key: str | None = None,
    ) -> None:
        """Insert rows via a staging table, first deleting matches on ``upsert_key`` if given."""
        columns = [self._quoted(name) for name in df.columns]
        select_exprs = [
            f"CAST({column} AS VARCHAR({widths[name]}))" if name in widths else column
            for name, column in zip(df.columns, columns)
        ]
        insert_sql = f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(select_exprs)}"
        with self._work_table() as staging_table:
            self._load(df, staging_table, {}, expected_count)
            statements = [f"{insert_sql} FROM {staging_table}"]
            if upsert_key is not None:
                quoted_key = self._quoted(upsert_key)
                match_condition = (
                    f"{quoted_key} IN (SELECT {quoted_key} FROM {staging_table})"
                )
                statements.insert(0, f"DELETE FROM {table} WHERE {match_condition}")
            self._execute(*statements)

    def _read(self, **options: Any) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", url=self.url, **{**options, **self.properties}
        )

    def _write(
        self, df: DataFrame, table: str, widths: Mapping[str, int], mode: str
    ) -> None:
        options = {
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": 10_000,
        }
        if widths:
            column_defs = [
                f"`{name}` VARCHAR({width})" for name, width in widths.items()
            ]
            options["createTableColumnTypes"] = ", ".join(column_defs)
        df.write.save(
            format="jdbc", mode=mode, url=self.url, **{**options, **self.properties}
        )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction, where the database supports it."""
        with self.connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    @contextmanager
    def _work_table(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it still exists."""
        name = f"cardlens_work_{uuid.uuid4().hex[:12]}"
        try:
            yield name
        finally:
            if self.has_table(name):
                self._execute(f"DROP TABLE {name}")


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _has_null_text(df: DataFrame) -> Column:
    return reduce(operator.or_, map(F.isnull, text_columns(df)), F.lit(False))


def _as_non_nullable(column: str) -> Column:
    """Make an integer column non-nullable so Spark declares it NOT NULL. Nulls raise an error."""
    return F.coalesce(column, F.raise_error(f"{column} is null"), F.lit(0))
