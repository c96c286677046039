"""JDBC round trips through the embedded database, which needs no server."""

import pytest
from py4j.protocol import Py4JJavaError
from cardlens.plans.loading.cleaning import clean_transactions, keyed_customers
from cardlens.sources.database import Database
from tests.helpers import assert_tables_equal, frame, settings

PEOPLE_SCHEMA = "ssn bigint, name string, note string"


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def describe_table(database, table):
    """Return the declared widths of a table's VARCHAR columns and its primary key, if any."""
    with database.connection() as connection:
        metadata = connection.getMetaData()
        columns = metadata.getColumns(None, None, table.upper(), None)
        widths = {}
        while columns.next():
            if columns.getString("TYPE_NAME") == "VARCHAR":
                widths[columns.getString("COLUMN_NAME")] = columns.getInt("COLUMN_SIZE")
        primary_keys = metadata.getPrimaryKeys(None, None, table.upper())
        return widths, (
            primary_keys.getString("COLUMN_NAME") if primary_keys.next() else None
        )


def test_strings_round_trip_through_auto_sized_varchar_columns(spark, database):
    names = ["abc ", "abc", "", None, "é🏠", "o'\n"]
    df = frame(
        spark, PEOPLE_SCHEMA, [(n or None, name, None) for n, name in enumerate(names)]
    )
    for _ in range(2):
        database.replace(df, "people")
        assert_tables_equal(database.read("people", split_by="ssn"), df)
    assert describe_table(database, "people") == ({"name": 4, "note": 1}, None)
    assert database.read("people", split_by="ssn").rdd.getNumPartitions() > 1


def test_sizes_varchar_for_long_strings_up_to_database_limit(spark, database):
    df = frame(spark, PEOPLE_SCHEMA, [(1, "a", "x" * 20_000), (2, None, None)])
    database.replace(df, "essays")
    assert_tables_equal(database.read("essays"), df)
    assert describe_table(database, "essays")[0] == {"name": 1, "note": 20_000}

    with pytest.raises(ValueError, match=r"cannot hold .* note VARCHAR\(50000\)"):
        database.replace(
            frame(spark, PEOPLE_SCHEMA, [(1, "a", "x" * 50_000)]), "essays"
        )
    assert_tables_equal(database.read("essays"), df)


def test_failed_load_preserves_existing_table(spark, database):
    df = frame(spark, PEOPLE_SCHEMA, [(1, "a", "b")])
    database.replace(df, "kept")
    with pytest.raises(Py4JJavaError):
        database.replace(df.union(df), "kept", primary_key="ssn")
    assert_tables_equal(database.read("kept"), df)


def test_reloads_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_write, write_calls = Database._write, []

    def duplicate_first_write(self, df, *args):
        write_calls.append(df)
        original_write(self, df.union(df) if len(write_calls) == 1 else df, *args)

    monkeypatch.setattr(Database, "_write", duplicate_first_write)
    df = frame(spark, PEOPLE_SCHEMA, [(1, "a", "b")])
    database.replace(df, "retried")
    assert_tables_equal(database.read("retried"), df)


def test_append_creates_missing_table_then_adds_rows(spark, database):
    first_df, second_df = (
        frame(spark, PEOPLE_SCHEMA, [row])
        for row in [(1, "a", None), (2, "longer", "b")]
    )
    database.append(first_df, "growing")
    database.append(second_df, "growing")
    assert_tables_equal(database.read("growing"), first_df.union(second_df))


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError):
        database.read("people; DROP TABLE people")


def test_reads_connection_from_spark_conf_and_omits_password_from_repr(spark):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy values; no connection is opened.
    jdbc_conf = {
        "spark.cardlens.jdbc.url": "jdbc:x://db",
        "spark.cardlens.jdbc.password": "made-up",
    }
    with settings(spark, jdbc_conf):
        configured_db = Database.from_settings(spark)
    assert (configured_db.url, configured_db.properties) == (
        "jdbc:x://db",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(configured_db)
