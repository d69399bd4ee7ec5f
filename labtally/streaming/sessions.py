"""Sessionize each user's experiments by the inactivity gap between their start times.

`session_window` needs a watermark, which would drop late rows, or else rewrites every session in
every batch. This module instead merges each batch into the stored sessions of its users.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtally.functions.times import epoch_seconds, seconds_between
from labtally.operators.usage import filter_dated_experiments
from labtally.scratch import materialize
from labtally.sinks.stored_table import Batch
from labtally.sinks.warehouse import Warehouse
from labtally.streaming.runner import replay, start_foreach_batch

GAP_SECONDS = 30 * 60


class SessionStore:
    """Persisted sessions for all users. A gap longer than `gap_seconds` ends a session."""

    def __init__(self, warehouse: Warehouse, gap_seconds: int = GAP_SECONDS):
        key_columns = ["user_id", "session_start"]
        self.table = warehouse.keyed(
            "user_sessions", key_columns, unique=True, bucket_by="user_id"
        )
        self.gap_seconds = gap_seconds

    def read(self) -> DataFrame:
        total_run_time = F.col("total_run_time").try_cast("bigint")
        return self.table.read().withColumn("total_run_time", total_run_time)

    def apply(self, experiments: DataFrame, batch: Batch) -> None:
        """Upsert the sessions that the batch creates or changes, and delete those merged into them."""
        incoming_df = materialize(self._stretches(experiments))
        stored_df = self.table.rows_like(incoming_df, on=["user_id"])
        is_new = F.col("is_new")
        intervals_df = incoming_df.withColumn("is_new", F.lit(True)).union(
            stored_df.withColumn("is_new", F.lit(False))
        )
        session_key = ["user_id", "session_no"]
        affected_df = materialize(
            self._numbered(intervals_df)
            .withColumn(
                "changing", F.max(is_new).over(Window.partitionBy(*session_key))
            )
            .filter("changing")
        )
        merged_df = affected_df.groupBy(*session_key).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("experiment_count").alias("experiment_count"),
            F.sum("total_run_time").alias("total_run_time"),
        )
        self.table.upsert(
            merged_df.drop("session_no"),
            deleted=affected_df.filter(~is_new),
            batch=batch,
        )

    def _stretches(self, experiments: DataFrame) -> DataFrame:
        """Pre-aggregate rows into time buckets of `gap_seconds`, which cannot span two sessions.

        This limits the downstream window to one row per user and bucket, even for skewed users.
        """
        time_bucket = F.floor(epoch_seconds(F.col("started_at")) / self.gap_seconds)
        run_time = F.zeroifnull("experiment_run_time").cast("decimal(38,0)")
        return (
            filter_dated_experiments(experiments)
            .groupBy("user_id", time_bucket.alias("slot"))
            .agg(
                F.min("started_at").alias("session_start"),
                F.max("started_at").alias("session_end"),
                F.count("*").alias("experiment_count"),
                F.sum(run_time).alias("total_run_time"),
            )
            .drop("slot")
        )

    def _numbered(self, intervals_df: DataFrame) -> DataFrame:
        """Assign one `session_no` to a user's intervals that overlap or are within `gap_seconds`."""
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = seconds_between(max_previous_end, F.col("session_start"))
        return intervals_df.withColumn(
            "after_pause", gap > self.gap_seconds
        ).withColumn("session_no", F.count_if("after_pause").over(user_window))


def start_sessions(
    experiments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_seconds: int = GAP_SECONDS,
) -> StreamingQuery:
    """Update the `SessionStore` on each batch. A late row can extend a session or merge two."""
    update_sessions = SessionStore(warehouse, gap_seconds).apply
    return start_foreach_batch(
        experiments, warehouse, "user_sessions", update_sessions, every
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the experiments and sessionize them, splitting on gaps longer than 30 minutes."""
    warehouse = Warehouse.scratch(spark)
    experiments = replay(spark, data_dir)
    start_sessions(experiments, warehouse).awaitTermination()
    return SessionStore(warehouse).read()
