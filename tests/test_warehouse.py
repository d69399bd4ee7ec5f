"""Tests for stored tables, their catalog entries and the scratch directory."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from labtally.concurrency import together
from labtally.filesystem import Location
from labtally.operators.components import connected_components
from labtally.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from labtally.sinks.stored_table import (
    RETAINED_PREVIOUS_VERSIONS,
    Batch,
    MissingTableError,
)
from labtally.sinks.warehouse import PublishedTable, Warehouse
from tests.comparison import rows_of
from tests.faults import stopped_before_commit
from tests.made_up import create_df

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("absent").read()


def test_interrupted_replace_preserves_old_rows_and_succeeds_on_retry(spark, warehouse):
    table = warehouse.features()
    table.replace(spark.range(2))
    snapshot_df = table.read()
    with stopped_before_commit("features"):
        table.replace(spark.range(5, 6))
    assert rows_of(spark.table(table.name)) == [(0,), (1,)]
    assert len(table.unused_folders()) == 1

    warehouse.features().replace(spark.range(5, 6))
    assert rows_of(spark.table(table.name)) == [(5,)]
    assert rows_of(snapshot_df) == [(0,), (1,)]
    assert len(table.unused_folders()) == 2


def test_stale_catalog_entry_is_refreshed_after_interrupted_publish(
    spark, warehouse, monkeypatch
):
    table = warehouse.features()
    table.replace(spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(PublishedTable, "publish", lambda _: None)
        table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert rows_of(spark.table(table.name)) == [(0,)]
    assert rows_of(spark.table(warehouse.features().name)) == [("a", 1)]


def test_table_is_readable_after_each_schema_change_statement(
    spark, warehouse, monkeypatch
):
    table = warehouse.features()
    original_sql = spark.sql
    table.replace(spark.range(1))
    snapshots = []

    def run_sql_and_snapshot(statement, *args):
        result = original_sql(statement, *args)
        snapshots.append(tuple(rows_of(spark.table(table.name))))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert list(dict.fromkeys(snapshots)) == [((0,),), (("a", 1),)]


def test_external_table_at_same_location_is_replaced(spark, warehouse):
    table = warehouse.features()
    table.replace(spark.range(1))
    spark.sql(f"DROP VIEW {table.name}")
    spark.catalog.createTable(
        table.name, (table.folder / table.version().parts[0]).path
    )
    table.replace(spark.range(5, 6))
    assert rows_of(spark.table(table.name)) == [(5,)]


def test_application_removes_only_its_own_expired_versions(spark, warehouse):
    table = warehouse.table("numbers")
    other_app_path = (table.folder / "rows-000000-earlier").path
    spark.range(1).write.parquet(other_app_path)
    for size in range(6):
        table.replace(spark.range(size))
    assert len(table.unused_folders()) == RETAINED_PREVIOUS_VERSIONS + 1
    assert table.purge() == [other_app_path]
    assert table.read().count() == 5
    with pytest.raises(FileExistsError):
        table.commit(replace(table.version(), number=1))


def test_partial_compaction_preserves_deletes(spark, warehouse):
    table = warehouse.keyed("large", ["id"], bucket_by="id")
    table.replace(spark.range(50_000))
    (base_part,) = table.version().parts
    for deleted_id in (1, 2):
        table.upsert(
            spark.range(-deleted_id, 1 - deleted_id),
            deleted=spark.range(deleted_id, deleted_id + 1),
        )
    table.compact(max_parts=2)
    assert len(table.version().parts) == 2 and base_part in table.version().parts
    assert rows_of(table.read(matching=spark.range(-3, 4))) == [
        (-2,),
        (-1,),
        (0,),
        (3,),
    ]


def test_another_warehouse_cannot_overwrite_catalog_entry(spark, warehouse, tmp_path):
    warehouse.features().replace(spark.range(1))
    conflicting_table = Warehouse(
        spark, str(tmp_path / "rival"), warehouse.schema
    ).features()
    with pytest.raises(ValueError, match="already names a table"):
        conflicting_table.replace(spark.range(9))
    assert not conflicting_table.exists()
    assert rows_of(spark.table(conflicting_table.name)) == [(0,)]


def test_catalog_name_is_reusable_after_scratch_warehouse_cleanup(spark):
    for size in (1, 2):
        with scratch_scope(spark):
            Warehouse.scratch(spark).features().replace(spark.range(size))
            assert spark.table("sandbox.features").count() == size


def test_rejects_identifiers_that_need_quoting(spark, tmp_path):
    with pytest.raises(ValueError, match="plain identifier"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_second_commit_of_same_version_fails(spark, warehouse):
    table = warehouse.table("contested")
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(table.version())


def test_batches_are_appended_exactly_once_and_in_order(spark, warehouse):
    table = warehouse.table("log")
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), Batch("job", batch_id))
        table.compact(max_parts=1)
    with pytest.raises(ValueError, match="before batch 2"):
        table.append(spark.range(1), Batch("job", 3))
    with pytest.raises(ValueError, match="does not fit"):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, []))
    assert rows_of(table.read()) == [(0,), (1,)]


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, warehouse):
    table = warehouse.keyed("pairs", ["key"])
    table.replace(
        create_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(key, 1) for key in ("a", "a", "b", "c", "d", "d", None)],
        )
    )
    table.upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("e", 2)]),
        create_df(spark, KEY_VALUE_SCHEMA, [("b",), ("c",)]),
    )
    table.upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [("c", 3), ("c", 4), ("e", 3), (None, 3)])
    )
    expected = [
        (None, 1),
        (None, 3),
        ("a", 2),
        ("c", 3),
        ("c", 4),
        ("d", 1),
        ("d", 1),
        ("e", 3),
    ]
    assert rows_of(table.read()) == expected
    assert rows_of(table.read(matching=create_df(spark, "value bigint", [(2,)]))) == [
        ("a", 2)
    ]

    table.compact(max_parts=1)
    assert len(table.version().parts) == 1
    assert rows_of(table.read()) == expected


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = together(
            spark, lambda: materialize(outer_df.filter(F.col("id") > 0))
        )
        scoped_file = Location(spark, scoped_df.inputFiles()[0])
        assert get_checkpoint_dir(spark).contains(scoped_file) and scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    with scratch_scope(spark):
        vertices = spark.range(40)
        components = connected_components(
            vertices, vertices.selectExpr("id", "abs(id - 1)")
        )
        scope_dir = Location(spark, new_scratch_path(spark, "any").rpartition("/")[0])
        assert len(scope_dir.names()) == 1
        assert components.filter("component = 0").count() == 40


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
