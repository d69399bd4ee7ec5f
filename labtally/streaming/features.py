"""Streaming per-user and per-compound metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtally.functions.run_times import (
    mean_run_time,
    merge_totals,
    aggregate_run_totals,
)
from labtally.functions.times import truncate_to_day
from labtally.jobs.incremental import IncrementalFeatures
from labtally.operators.features import PickPolicy, user_figures, drop_null_users
from labtally.operators.joins import sparse_join
from labtally.operators.usage import explode_compound_uses, with_compound_name
from labtally.operators.versions import EXPERIMENT_VERSION_ORDER, current_experiments
from labtally.scratch import materialize
from labtally.sinks.stored_table import Batch, KeyedTable
from labtally.sinks.warehouse import FEATURES, Warehouse
from labtally.sources.tables import read_compounds, read_users
from labtally.streaming.runner import replay, start_foreach_batch


def start_user_features(
    experiments: DataFrame,
    users: DataFrame,
    compounds: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    policy: PickPolicy = PickPolicy.COMPATIBLE,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of experiments into the feature table."""
    features_job = IncrementalFeatures(warehouse, users, compounds, policy)
    return start_foreach_batch(
        experiments, warehouse, FEATURES, features_job.apply, every
    )


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the experiments as a stream and return the resulting feature table."""
    warehouse = Warehouse.scratch(spark)
    experiments = replay(spark, data_dir)
    dimension_tables = read_users(spark, data_dir), read_compounds(spark, data_dir)
    start_user_features(experiments, *dimension_tables, warehouse).awaitTermination()
    return warehouse.features().read()


class CorrectedStats:
    """Per-user experiment count and mean run time over the latest version of each experiment.

    Streaming aggregations cannot retract rows, so the latest versions are kept in a state table.
    Each micro-batch adds the new latest versions to the totals and retracts those they supersede.
    """

    def __init__(self, warehouse: Warehouse):
        def get_state_table(name: str, key: str) -> KeyedTable:
            return warehouse.keyed(name, [key], unique=True, bucket_by=key)

        self.versions = get_state_table("experiment_versions", "experiment_id")
        self.totals = get_state_table("corrected_user_totals", "user_id")

    def read(self) -> DataFrame:
        return user_figures(self.totals.read())

    def apply(self, experiments: DataFrame, batch: Batch) -> None:
        version = F.struct(*EXPERIMENT_VERSION_ORDER).alias("version")
        incoming_df = materialize(
            current_experiments(experiments).select("experiment_id", version)
        )
        existing_df = materialize(
            self.versions.rows_like(incoming_df).toDF("experiment_id", "stored")
        )
        # Most experiments are new, so they skip the version comparison and this materialization.
        matched_df = materialize(
            sparse_join(incoming_df, existing_df, "experiment_id", join=DataFrame.join)
        )
        is_newer = F.col("version") > F.col("stored")
        stale_ids = matched_df.filter(~is_newer).select("experiment_id")
        upserts = sparse_join(
            incoming_df, stale_ids, "experiment_id", "anti", DataFrame.join
        )
        changelog_df = upserts.select("version.*", F.lit(1).alias("sign")).union(
            matched_df.filter(is_newer).select("stored.*", F.lit(-1))
        )
        deltas = materialize(
            drop_null_users(changelog_df)
            .groupBy("user_id")
            .agg(*aggregate_run_totals(F.col("sign")))
        )
        totals = (
            deltas.union(self.totals.rows_like(deltas))
            .groupBy("user_id")
            .agg(*merge_totals())
        )
        has_zero_count = F.col("experiment_count") == 0
        # Upsert the totals first: their deltas can only be computed from the previous versions.
        self.totals.upsert(
            totals.filter(~has_zero_count),
            deleted=totals.filter(has_zero_count),
            batch=batch,
        )
        self.versions.upsert(upserts, batch=batch)


def start_corrected_stats(
    experiments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `CorrectedStats`, handling out-of-order versions."""
    process_batch = CorrectedStats(warehouse).apply
    return start_foreach_batch(
        experiments, warehouse, "corrected_user_totals", process_batch, every
    )


def stream_corrected_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the experiments and return per-user stats, with corrections replacing originals."""
    warehouse = Warehouse.scratch(spark)
    experiments = replay(spark, data_dir)
    start_corrected_stats(experiments, warehouse).awaitTermination()
    return CorrectedStats(warehouse).read()


def get_daily_usage_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed("daily_compound_usage", ["day", "compound_id"], unique=True)


def start_daily_usage(
    experiments: DataFrame,
    compounds: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts daily compound usage. Late rows update their `started_at` day."""
    day = truncate_to_day("started_at").alias("day")
    usage_df = (
        explode_compound_uses(
            experiments.dropna(subset="started_at"), day, "experiment_run_time"
        )
        .groupBy("day", "compound_id")
        .agg(*aggregate_run_totals())
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        enriched_df = with_compound_name(batch_df, compounds).select(
            "day",
            "compound_id",
            "compound_name",
            "experiment_count",
            mean_run_time().alias("avg_experiment_run_time"),
        )
        get_daily_usage_table(warehouse).upsert(enriched_df, batch=batch)

    return start_foreach_batch(
        usage_df,
        warehouse,
        "daily_compound_usage",
        upsert_batch,
        every,
        aggregated=True,
    )


def stream_daily_compound_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the experiments and return daily usage and mean run time per compound."""
    warehouse = Warehouse.scratch(spark)
    experiments = replay(spark, data_dir)
    start_daily_usage(
        experiments, read_compounds(spark, data_dir), warehouse
    ).awaitTermination()
    return get_daily_usage_table(warehouse).read()
