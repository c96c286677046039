"""Test that table writes are atomic and temporary data is stored in the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardlens.session import run_concurrently, get_shared_folder
from cardlens.sources.folder import HadoopFolder
from cardlens.sources.warehouse import Warehouse
from tests.helpers import assert_tables_equal, frame, count_rows_on_disk, sorted_rows

MONTHLY_SCHEMA = "month_key string, n int"


def test_table_can_be_overwritten_from_its_own_data(spark, warehouse):
    table = warehouse["numbers"].replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert sorted_rows(table.read()) == [(10,), (11,), (12,)]
    assert sorted_rows(original_df) == [(0,), (1,), (2,)]


def test_failed_write_preserves_rows_and_metadata(spark, warehouse):
    table = warehouse["numbers"].replace(spark.range(3), {"load": 1})
    failing_df = spark.range(8).where(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df, {"load": 2})
    assert (table.read().count(), table.notes()) == (3, {"load": 1})


def test_replace_months_preserves_files_in_other_partitions(spark, warehouse):
    rows = [("202401", 1), ("202402", 2), ("202403", 3), (None, 4)]
    table = warehouse["monthly"].replace(
        frame(spark, MONTHLY_SCHEMA, rows), {"kept": True}
    )
    original_files = set(table.read().inputFiles())
    table.replace_months(
        frame(spark, MONTHLY_SCHEMA, [("202401", 5)]), ["202401", "202402", None]
    )
    assert sorted_rows(table.read()) == [("202401", 5), ("202403", 3)]
    assert len(original_files & set(table.read().inputFiles())) == 1
    assert table.notes() == {"kept": True}
    assert len(table.unused_folders()) == 3
    assert all(Path(folder).is_dir() for folder in table.unused_folders())


@pytest.mark.parametrize("columns", [["month_key", "n"], ["n"]])
def test_compaction_reduces_file_count_and_preserves_rows_and_metadata(
    spark, warehouse, columns
):
    table = warehouse["appended"]
    for n in range(3):
        table.append(
            frame(spark, MONTHLY_SCHEMA, [("202401", n), (None, n)]).select(columns),
            {"n": n},
        )
    original_df = table.read()
    assert table.compact(max_folders=3).unused_folders() == []
    assert_tables_equal(table.compact(max_folders=2).read(), original_df)
    assert len(table.read().inputFiles()) == len(columns)
    assert table.notes() == {"n": 2}


def test_empty_table_preserves_schema(spark, warehouse):
    empty_df = frame(spark, MONTHLY_SCHEMA, [])
    assert_tables_equal(warehouse["monthly"].replace(empty_df).read(), empty_df)


def test_reading_missing_table_raises(warehouse):
    assert not warehouse["absent"].exists()
    with pytest.raises(FileNotFoundError):
        warehouse["absent"].read()


def test_append_allows_new_columns_but_rejects_type_or_partitioning_changes(
    spark, warehouse
):
    table = warehouse["numbers"].append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'new' AS label", "id"))
    assert sorted_rows(table.read()) == [(0, None), (1, "new")]
    for expr in ("CAST(id AS STRING) AS id", "'202401' AS month_key"):
        with pytest.raises(ValueError):
            table.append(spark.range(1).selectExpr(expr))


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.create("1.json", "second")
    assert folder.read("1.json") == "first é"


def test_default_warehouse_path_is_unique_and_under_shared_folder(spark):
    assert Warehouse(spark).path.startswith(get_shared_folder(spark))
    assert Warehouse(spark).path != Warehouse(spark).path


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_patches_replace_rows_by_key_before_and_after_compaction(spark, warehouse):
    def make_df(keys, value):
        return frame(
            spark, "key int, value string", [(key, value) for key in keys]
        ).coalesce(1)

    table = warehouse["patched"].replace(
        make_df([1, 1, 2, 3], "loaded"), {"kept": True}
    )
    table.patch(make_df([1, 1, 2], "first"), "key").patch(make_df([2], "second"), "key")
    expected = [(1, "first"), (1, "first"), (2, "second"), (3, "loaded")]
    assert sorted_rows(table.read()) == expected
    assert table.unused_folders() == []
    assert sorted_rows(table.compact(max_folders=1).read()) == expected
    assert (len(table.unused_folders()), table.notes()) == (3, {"kept": True})


@pytest.mark.parametrize("patching", [False, True])
def test_compaction_does_not_rewrite_large_base_data(spark, warehouse, patching):
    table = warehouse["numbers"].replace(spark.range(100_000))
    for row_id in range(3):
        single_row = spark.range(row_id, row_id + 1, numPartitions=1)
        if patching:
            table.patch(single_row, "id")
        else:
            table.append(single_row)
    table.compact(max_folders=2)
    assert count_rows_on_disk(table) == 100_006
    assert table.read().count() == (100_000 if patching else 100_003)
