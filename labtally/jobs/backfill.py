"""Backfill the monthly history of user features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.times import truncate_to_month
from labtally.plans.history import compute_month_end_features
from labtally.reporting import reports_to_df
from labtally.sinks.stored_table import KeyedTable
from labtally.sinks.warehouse import Warehouse
from labtally.sources.tables import read_experiments


def get_history_table(warehouse: Warehouse) -> KeyedTable:
    """Return the feature history table, partitioned by `month` to allow partition pruning."""
    return warehouse.keyed("monthly_features", key=["month"], partition_by=["month"])


def backfill(
    experiments: DataFrame, table: KeyedTable, months: Sequence[date] = ()
) -> None:
    """Rebuild the full history, or only the given months, leaving other partitions unchanged."""
    if not months:
        table.replace(
            compute_month_end_features(experiments).hint("rebalance", "month")
        )
        return
    months = [month.replace(day=1) for month in months]
    history = compute_month_end_features(
        experiments.filter(truncate_to_month("started_at") <= max(months))
    )
    table.upsert(
        history.filter(F.col("month").isin(months)).hint("rebalance", "month"),
        deleted=reports_to_df(
            table.spark, [{"month": month} for month in months], "month date"
        ),
    )


def backfill_monthly_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each user's features as of the end of every month in which they were active."""
    table = get_history_table(warehouse or Warehouse.scratch(spark))
    backfill(read_experiments(spark, data_dir), table)
    return table.read()
