"""Tests for conditional warehouse and database loads, and for the JSON export."""

import json
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from labtally.sinks.database import (
    DatabaseTable,
    get_jdbc_options,
    build_embedded_jdbc_options,
)
from labtally.sinks.json_records import export_json, read_json_records
from labtally.sinks.loading import conform_types, load_if_changed
from labtally.sinks.stored_table import MissingTableError
from tests.comparison import assert_tables_equal, rows_of
from tests.made_up import create_df

SCHEMA = "id bigint, name string, at timestamp_ntz, mean double, flag boolean"
ROWS = [
    (-(2**63), 'Zoë "😀" \\ \n ', datetime(2024, 3, 10, 2, 30), 1 / 3, True),
    (2**63 - 1, "n" * 40_000, datetime(1969, 12, 31), 1e-5, False),
    (7, "", None, None, None),
    (None, None, None, None, None),
]


@pytest.fixture(params=["warehouse", "database"])
def target(request, spark_as_if_large, warehouse):
    if request.param == "warehouse":
        return warehouse.features()
    return DatabaseTable(
        spark_as_if_large, build_embedded_jdbc_options(spark_as_if_large)
    )


def test_load_writes_only_when_data_changes(target, monkeypatch):
    def load_and_verify(df):
        report = load_if_changed(target, df)
        assert_tables_equal(target.read(), df)
        return report

    assert load_and_verify(create_df(target.spark, SCHEMA, ROWS)) == ("created", 4)
    with monkeypatch.context() as patch:
        patch.setattr(
            target, "replace", lambda _: pytest.fail("equal rows were written again")
        )
        assert load_and_verify(create_df(target.spark, SCHEMA, reversed(ROWS))) == (
            "unchanged",
            4,
        )
    assert load_and_verify(create_df(target.spark, SCHEMA, [*ROWS, ROWS[3]])) == (
        "replaced",
        5,
    )
    other_duplicate_df = create_df(target.spark, SCHEMA, [*ROWS, ROWS[2]])
    assert load_and_verify(other_duplicate_df) == ("replaced", 5)
    assert load_and_verify(other_duplicate_df.drop("id")) == ("replaced", 5)


def test_failed_write_raises_and_preserves_existing_rows(target):
    load_if_changed(target, target.spark.range(2))
    failing_df = target.spark.range(9).select((1 / (F.col("id") - 8)).alias("id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        target.replace(failing_df)
    assert rows_of(target.read()) == [(0,), (1,)]


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    staging_tables = []

    def duplicate_first_write(writer, url, table, properties):
        original_jdbc(writer, url, table, properties=properties)
        if not staging_tables:
            original_jdbc(writer, url, table, "append", properties)
        staging_tables.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    options = build_embedded_jdbc_options(spark)
    DatabaseTable(spark, options).replace(spark.range(2))
    assert rows_of(DatabaseTable(spark, options).read()) == [(0,), (1,)]
    assert len(staging_tables) == 2
    assert not DatabaseTable(spark, options, *staging_tables[0].split(".")).exists()


def test_postgresql_row_count_check_and_table_swap_share_one_transaction(
    spark, monkeypatch
):
    # The connection is mocked and the URL is a placeholder; no database is involved.
    connection, staging_tables = Mock(), []
    metadata = connection.getMetaData()
    statement = connection.createStatement()
    metadata.getDatabaseProductName.return_value = "PostgreSQL"
    metadata.storesUpperCaseIdentifiers.return_value = False
    metadata.getSearchStringEscape.return_value = "\\"
    metadata.getTables.side_effect = lambda _, __, name, ___: Mock(
        next=lambda: name == "features"
    )
    statement.executeQuery().getLong.return_value = 2
    connection.reset_mock()
    monkeypatch.setattr(DatabaseTable, "connect", lambda _: connection)
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, url, name, **__: staging_tables.append(name)
    )

    DatabaseTable(spark, {"url": "jdbc:postgresql://db.example/lab"}).replace(
        spark.range(2)
    )

    tracked_methods = ("executeQuery", "executeUpdate", "commit", "rollback")
    operations = [
        (*args, name)[0]
        for name, args, _ in connection.mock_calls
        if name.endswith(tracked_methods)
    ]
    assert operations == [
        "commit",
        f"SELECT COUNT(*) FROM {staging_tables[0]}",
        "DROP TABLE sandbox.features",
        f"ALTER TABLE {staging_tables[0]} RENAME TO features",
        "commit",
        "commit",
    ]


def test_connection_failure_raises(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.labtally.jdbc.url",
        build_embedded_jdbc_options(spark)["url"].split(";")[0],
    )
    with pytest.raises(Exception, match="not found"):
        load_if_changed(
            DatabaseTable(session, get_jdbc_options(session)), session.range(1)
        )


def test_unsupported_types_are_cast_to_string(spark):
    df = spark.sql(
        "SELECT 1L a, 2 `b.c`, DATE '2024-01-02' d, 1.50 e, array(1) f, NULL g"
    )
    conformed_df = conform_types(df)
    assert conformed_df.columns == df.columns
    assert rows_of(conformed_df) == [(1, "2", "2024-01-02", "1.50", "[1]", None)]
    assert_tables_equal(conform_types(conformed_df), conformed_df)


def test_exported_records_follow_json_conventions(target, tmp_path):
    folder = str(tmp_path / "export")
    with pytest.raises(MissingTableError):
        export_json(target, folder)
    target.replace(create_df(target.spark, SCHEMA, ROWS))

    exported = rows_of(
        read_json_records(target.spark, folder, export_json(target, folder))
    )

    for record, *values in exported:
        assert list(json.loads(record).items()) == list(
            zip(target.read().columns, values)
        )
    assert {row[1:] for row in exported} == {
        (*ROWS[0][:2], 1710037800000, 0.3333333333, True),
        (*ROWS[1][:2], -86_400_000, 1e-5, False),
        *ROWS[2:],
    }
    with pytest.raises(AnalysisException, match="already exists"):
        export_json(target, folder)
