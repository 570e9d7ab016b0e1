"""Tests for stored tables: overwrites, failure recovery and reopening in a new catalog."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, "value int, part string")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse root under database names not yet registered in the catalog."""
    return Warehouse.open(
        warehouse.spark, warehouse.root, f"reopened_{files.generate_unique_name()}_"
    )


def test_table_can_be_overwritten_from_itself(warehouse, rows):
    table = warehouse.table("gold", "t")
    assert table.replace(rows((1, "a"))) == 1
    for _ in range(3):
        table.replace(table.read().selectExpr("value * 2 AS value", "part"))
    assert_rows(warehouse.spark.sql(f"SELECT * FROM {table.full_name}"), [(8, "a")])


def test_failed_writes_and_unpublished_drafts_preserve_existing_rows(warehouse, rows):
    table = warehouse.table("gold", "t")
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr(
                "int(raise_error('lost executor')) AS value", "part"
            )
        )
    draft = table.draft(rows((2, "b")))
    assert_rows(table.read(), [(1, "a")])
    assert_rows(reopen_warehouse(warehouse).table("gold", "t").read(), [(1, "a")])
    draft.publish()
    assert_rows(table.read(), [(2, "b")])


def test_create_append_truncate_and_drop(warehouse, rows):
    table = warehouse.table("bronze", "t")
    table.drop()
    table.create("value int, part string")
    table.append(rows((1, "a")))
    table.append(rows((1, "a")).select("part", "value"))
    table.create("other date")
    assert_rows(table.read(), [(1, "a"), (1, "a")])
    table.truncate()
    assert (table.read().columns, table.read().count()) == (["value", "part"], 0)
    table.drop()
    assert (
        not table.exists()
        and not reopen_warehouse(warehouse).table("bronze", "t").exists()
    )


@pytest.mark.parametrize("remove", [Table.truncate, Table.drop])
def test_truncate_and_drop_delete_data_files_of_all_versions(warehouse, rows, remove):
    table = warehouse.table("bronze", "t")
    for value in (1, 2):
        table.replace(rows((value, "a")))
    assert table.holds_data()
    remove(table)
    assert not table.holds_data()
    assert files.glob_recursive(warehouse.spark, table.folder, "*.parquet") == []


def test_append_and_drop_leave_external_files_unchanged(warehouse, rows, tmp_path):
    rows((1, "a")).write.parquet(str(tmp_path / "lent"))
    external_paths = sorted(tmp_path.rglob("*"))
    appended_table = warehouse.table("bronze", "appended")
    dropped_table = warehouse.table("bronze", "dropped")
    for table in (appended_table, dropped_table):
        table.borrow(str(tmp_path / "lent"), "value int, part string")
    appended_table.append(rows((2, "b")))
    dropped_table.drop()
    assert_rows(appended_table.read(), [(1, "a"), (2, "b")])
    assert sorted(tmp_path.rglob("*")) == external_paths


def test_replace_allows_schema_change(warehouse, rows):
    table = warehouse.table("gold", "t")
    table.replace(rows((1, "a")))
    table.replace(
        create_small_dataframe(warehouse.spark, [(date(1000, 1, 1),)], "day date")
    )
    assert_rows(table.read(), [(date(1000, 1, 1),)])


def test_upsert_uses_null_safe_key_matching(warehouse, rows):
    table = warehouse.table("gold", "t")
    table.replace(rows((1, "a"), (2, "b"), (3, None)))
    table.upsert(rows((None, "b"), (0, None), (5, "c")), ["part"])
    assert_rows(table.read(), [(1, "a"), (None, "b"), (0, None), (5, "c")])


def test_replace_partitions_adds_overwrites_and_clears_partitions(warehouse, rows):
    table = warehouse.table("gold", "t", partition_by="part")
    table.replace(rows((1, "kept"), (2, "replaced"), (3, "emptied")))
    table.replace_partitions(
        rows((4, "replaced"), (5, "007")), ["replaced", "emptied", "007", "never"]
    )
    expected = [(1, "kept"), (4, "replaced"), (5, "007")]
    assert_rows(table.read(), expected)
    assert_rows(reopen_warehouse(warehouse).table("gold", "t").read(), expected)


def test_open_completes_publish_interrupted_before_catalog_registration(
    warehouse, rows, monkeypatch
):
    table = warehouse.table("gold", "t")
    table.replace(rows((1, "a")))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_register", lambda *_: None)
        table.replace(rows((2, "b")))
    Warehouse.open(warehouse.spark, warehouse.root, warehouse.prefix)
    assert_rows(table.read(), [(2, "b")])


def test_open_rejects_database_owned_by_another_warehouse(warehouse, rows, tmp_path):
    warehouse.table("gold", "t").replace(rows((1, "a")))
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse.open(warehouse.spark, str(tmp_path), warehouse.prefix)


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir = files.create_scratch_folder(spark)
    second_dir = files.create_scratch_folder(spark)
    assert first_dir != second_dir and first_dir.startswith(
        files.qualify_path(spark, checkpoint_dir)
    )


def test_failed_action_cancels_concurrent_actions(spark):
    long_running_action = (
        spark.range(10**15, numPartitions=2).filter("id % 1000003 = xxhash64(id)").count
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, long_running_action])
