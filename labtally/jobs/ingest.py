"""Ingest delivered files into a table, either as a full overwrite or as an upsert by id."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.concurrency import together
from labtally.operators.joins import sparse_join
from labtally.operators.versions import current_experiments, get_latest_per_key
from labtally.scratch import materialize, scratch_scope
from labtally.sinks.stored_table import KeyedTable, StoredTable
from labtally.sinks.warehouse import Warehouse
from labtally.sources.feeds import (
    COMPOUND_FEED,
    DELIVERY_ORDER,
    EXPERIMENT_FEED,
    REJECTS_KEY,
    USER_FEED,
    Delivery,
    Feed,
    read_feed,
    restore_feed,
)
from labtally.sources.tables import read_experiments


def ingest_files(
    folder: str, feed: Feed, table: StoredTable, rejects: StoredTable
) -> None:
    """Overwrite `table` with all accepted records in `folder`, each with its source file name."""
    with scratch_scope(table.spark):
        delivery = read_feed(table.spark, folder, feed)
        together(
            table.spark,
            lambda: rejects.replace(delivery.rejects),
            lambda: table.replace(delivery.records.select("file_name", *feed.columns)),
        )


def _ingest_archive(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    feed: Feed,
    name: str,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(name)
    ingest_files(
        restore_feed(spark, data_dir, feed),
        feed,
        table,
        warehouse.table(f"{name}_rejects"),
    )
    return table.read()


def ingest_experiment_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest archived experiment files into a cleaned, typed table, quarantining invalid input."""
    return _ingest_archive(
        spark, data_dir, warehouse, EXPERIMENT_FEED, "landed_experiments"
    )


def ingest_user_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest archived user files into a cleaned table, quarantining invalid input."""
    return _ingest_archive(spark, data_dir, warehouse, USER_FEED, "landed_users")


def ingest_compound_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest archived compound files into a cleaned table, quarantining invalid input."""
    return _ingest_archive(
        spark, data_dir, warehouse, COMPOUND_FEED, "landed_compounds"
    )


class MergePlan(NamedTuple):
    """A planned merge: the latest incoming record per id, and the `stored` rows for those ids.

    A record's `action` is `inserted`, `updated`, or `unchanged` if it equals its only stored row.
    """

    records: DataFrame
    stored: DataFrame

    @property
    def changes(self) -> DataFrame:
        return self.records.filter(F.col("action") != "unchanged").drop("action")


def plan_merge(delivery: Delivery, table: KeyedTable) -> MergePlan:
    """Build a merge plan by comparing a delivery with `table`, which is read only once."""
    (key,) = table.key
    columns = delivery.values.columns
    latest = materialize(
        get_latest_per_key(delivery.records, key, DELIVERY_ORDER).select(*columns)
    )
    stored = materialize(table.rows_like(latest))
    stored_by_key = stored.groupBy(key).agg(
        F.count("*").alias("stored_rows"), F.min(F.struct(*columns)).alias("stored_row")
    )
    is_unchanged = (F.col("stored_rows") == 1) & F.col("stored_row").eqNullSafe(
        F.struct(*columns)
    )
    action = F.when(F.col("stored_rows").isNull(), "inserted").when(
        is_unchanged, "unchanged"
    )
    joined = sparse_join(latest, stored_by_key, key, "left", DataFrame.join)
    joined = joined.withColumn("action", action.otherwise("updated"))
    return MergePlan(materialize(joined.select(*columns, "action")), stored)


def merge_files(
    folder: str, feed: Feed, table: KeyedTable, rejects: KeyedTable
) -> DataFrame:
    """Upsert a folder's files into `table` by id, and return the `action` for each incoming id.

    Only new and changed records are written, and nothing is deleted.
    """
    delivery = read_feed(table.spark, folder, feed, require_id=True)
    plan, _ = together(
        table.spark,
        lambda: plan_merge(delivery, table),
        lambda: rejects.upsert(delivery.rejects),
    )
    table.upsert(plan.changes)
    return plan.records.select(feed.key, "action")


def latest_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent and corrected rows, keeping the latest version of each experiment."""
    return current_experiments(read_experiments(spark, data_dir))


def upsert_experiments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the archived experiment files into the stored table of current experiments.

    Returns the merged table with each row's `action`, which is `kept` for ids not in the delivery.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = EXPERIMENT_FEED
    table = warehouse.keyed("current_experiments", [feed.key], unique=True)
    if not table.exists():
        table.replace(latest_experiments(spark, data_dir).select(*feed.columns))
    rejects = warehouse.keyed("current_experiments_rejects", REJECTS_KEY)
    actions = merge_files(restore_feed(spark, data_dir, feed), feed, table, rejects)
    merged = sparse_join(table.read(), actions, feed.key, "left", DataFrame.join)
    return merged.fillna({"action": "kept"})
