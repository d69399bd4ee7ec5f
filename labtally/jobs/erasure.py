"""Propagate account deletions to the stored inputs and the feature table."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labtally.concurrency import map_concurrently
from labtally.functions.conversions import to_integer
from labtally.jobs.incremental import MergedFeatures
from labtally.jobs.user_edits import compute_net_changes
from labtally.operators.joins import lookup_join
from labtally.scratch import materialize, scratch_scope
from labtally.sinks.stored_table import StoredTable
from labtally.sinks.warehouse import Warehouse
from labtally.sources.feeds import EXPERIMENT_FEED, USER_FEED, clean_cell, split_fields
from labtally.sources.tables import read_inputs, read_table

log = logging.getLogger(__name__)


class ErasureReport(NamedTuple):
    """Counts of erased rows. The erasure is complete once `old_copies` is empty.

    `old_copies` lists stale directories written by earlier applications. They may still contain
    erased rows and must be deleted by the warehouse owner, as a job only removes files it wrote.
    """

    user_rows: int
    experiment_rows: int
    old_copies: list[str]


def erase_accounts(merged: MergedFeatures, edits: DataFrame) -> ErasureReport:
    """Erase accounts whose latest PUT or DELETE request is a DELETE, matching on normalized id.

    Deletes their user rows, experiments, compound picks and rejected lines. Each table is fully
    rewritten, because a tombstone would leave the rows in the data files. Other users' metrics are
    unaffected, so no features are recomputed. Safe to rerun after an interruption.
    """
    tables = [merged.users, merged.experiments, merged.activity, merged.rejects]
    user_id_columns = [F.col("user_id")] * 3 + [_extract_user_id_from_line()]
    with scratch_scope(merged.spark):
        deletions = compute_net_changes(edits).filter(F.col("verb") == "DELETE")
        accounts = materialize(
            deletions.select(_normalize_user_id(F.col("user_id"))).distinct()
        )
        delete_rows = partial(_delete_account_rows, accounts)
        user_count, experiment_count, *_ = map_concurrently(
            merged.spark, delete_rows, tables, user_id_columns
        )
        merged.load_features()
    stale_dirs = [
        path for table in (*tables, merged.features) for path in table.purge()
    ]
    report = ErasureReport(user_count, experiment_count, stale_dirs)
    log.log(logging.WARNING if stale_dirs else logging.INFO, "%s", report)
    return report


def _normalize_user_id(user_id: Column) -> Column:
    """Return a canonical join key for ids that the feature table stores as the same integer."""
    return F.coalesce(to_integer(user_id).cast("string"), user_id).alias("account")


def _extract_user_id_from_line() -> Column:
    index_by_feed = {
        feed.name: feed.columns.index("user_id")
        for feed in (USER_FEED, EXPERIMENT_FEED)
    }
    field_index = F.coalesce(
        *[F.when(F.col("feed") == name, index) for name, index in index_by_feed.items()]
    )
    return clean_cell(F.get(split_fields("line"), field_index))


def _delete_account_rows(
    accounts: DataFrame, table: StoredTable, user_id: Column
) -> int:
    if not table.exists():
        return 0
    df, observation = table.read(), Observation()
    erased_accounts = accounts.withColumn("erased", F.lit(True))
    flagged_df = lookup_join(
        df.select("*", _normalize_user_id(user_id)), erased_accounts, "account", "left"
    )
    observed_df = flagged_df.observe(observation, F.count("erased").alias("rows"))
    table.replace(observed_df.filter(F.col("erased").isNull()).select(*df.columns))
    return observation.get["rows"]


def erase_deleted_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase the deleted accounts from the stored tables, and return the corrected features."""
    merged = MergedFeatures(warehouse or Warehouse.scratch(spark))
    merged.start_from(read_inputs(spark, data_dir))
    erase_accounts(merged, read_table(spark, data_dir, "user_edits"))
    return merged.features.read()
