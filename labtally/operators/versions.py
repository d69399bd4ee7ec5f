"""Deduplicate repeated and corrected records, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keep the latest `received_at`; the other columns break ties, so input order never matters.
EXPERIMENT_VERSION_ORDER = (
    "received_at",
    "experiment_run_time",
    "experiment_compound_ids",
    "user_id",
    "started_at",
)


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each non-null key's latest row by `order_by` (nulls lowest), with its `row_count`.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(F.struct(*order_by, *other_cols)).alias("last"),
            F.count("*").alias("row_count"),
        )
        .select(key, "last.*", "row_count")
        .select(*df.columns, "row_count")
    )


def current_experiments(experiments: DataFrame) -> DataFrame:
    """Return the latest version of each experiment, with the number of rows received for it."""
    return get_latest_per_key(experiments, "experiment_id", EXPERIMENT_VERSION_ORDER)
