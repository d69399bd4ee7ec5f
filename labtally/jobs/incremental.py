"""Incrementally update the feature table by recomputing only the users affected by new input.

Both jobs store each user's aggregates and picked compounds in an activity table. Feature rows are
built by joining it to the dimension tables, all of which are far smaller than the experiments.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.concurrency import map_concurrently, together
from labtally.filesystem import Location
from labtally.functions.run_times import merge_totals
from labtally.functions.times import received_before
from labtally.jobs.etl import union_rejects
from labtally.jobs.ingest import MergePlan, plan_merge
from labtally.operators.features import (
    PickPolicy,
    build_activity_from_experiments,
    join_dimensions,
    convert_features,
    count_compound_occurrences,
    build_user_activity,
    compute_user_totals,
    drop_null_users,
)
from labtally.operators.joins import lookup_join, sparse_join
from labtally.scratch import materialize, scratch_scope
from labtally.sinks.loading import LoadReport, load_if_changed
from labtally.sinks.stored_table import Batch, KeyedTable
from labtally.sinks.warehouse import OWNER, Warehouse
from labtally.sources.feeds import (
    FEEDS,
    REJECTS_KEY,
    FeedFolders,
    read_feeds,
    restore_feeds,
)
from labtally.sources.tables import INPUT_TABLES, Inputs, read_inputs

MONTHLY_CUTOFFS = ("2025-10-01", "2025-11-01", "2025-12-01")


def _get_activity_table(
    warehouse: Warehouse, job: str, policy: PickPolicy, **table_options
) -> KeyedTable:
    """Return the job's activity table, raising if one exists for a different policy.

    Unaffected users keep their stored picks, so the policy cannot change between runs.
    """
    tables = {
        p: warehouse.keyed(f"{job}_activity_{p.value}", ["user_id"], **table_options)
        for p in PickPolicy
    }
    for table_policy, table in tables.items():
        if table_policy is not policy and table.exists():
            raise ValueError(
                f"{warehouse.folder.path} holds picks of the {table_policy.value} policy"
            )
    return tables[policy]


class IncrementalFeatures:
    """Maintain features from append-only experiment batches, where every row adds to the totals.

    Each batch appends partial aggregates per user and per (user, compound). Raw experiments are
    never stored or reread. Each table tracks its committed batches, so an interrupted batch can be
    safely retried. With `track_batches`, the feature table gets a `last_batch` column.

    A batch reads only the buckets of its users and their picks, and writes only the affected
    feature rows. The first batch after startup or a failure buckets the dimension tables and
    overwrites the feature table, which also picks up any dimension changes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        users: DataFrame,
        compounds: DataFrame,
        policy: PickPolicy = PickPolicy.COMPATIBLE,
        track_batches: bool = False,
    ):
        self.spark = warehouse.spark
        self.users, self.compounds = users, compounds
        self.policy = policy
        self.track_batches = track_batches
        self.totals = warehouse.table("running_totals", bucket_by="user_id")
        self.counts = warehouse.table("running_compound_counts", bucket_by="user_id")
        self.activity = _get_activity_table(
            warehouse, "running", policy, bucket_by="user_id"
        )
        self.pickers = warehouse.table("running_pickers", bucket_by="compound_id")
        self.filed_users = warehouse.table("running_users", bucket_by="user_id")
        self.filed_compounds = warehouse.table(
            "running_compounds", bucket_by="compound_id"
        )
        self.features = warehouse.features()
        self._in_step = False

    def apply(self, experiments: DataFrame, batch: Batch) -> None:
        if self.features.includes(batch):
            return
        write_features = self._revise if self._in_step else self._rebuild
        self._in_step = False
        with scratch_scope(self.spark):
            new_totals = compute_user_totals(experiments).withColumn(
                "last_batch", F.lit(batch.number)
            )
            affected_users, *_ = together(
                self.spark,
                lambda: materialize(new_totals.select("user_id")),
                lambda: self.totals.append(new_totals, batch),
                lambda: self.counts.append(
                    count_compound_occurrences(experiments), batch
                ),
            )
            totals = _sum_user_totals(self.totals.read(matching=affected_users))
            counts = _sum_use_counts(self.counts.read(matching=affected_users))
            write_features(
                materialize(build_user_activity(totals, counts, self.policy)), batch
            )
            self.totals.compact(_sum_user_totals)
            self.counts.compact(_sum_use_counts)
            self.pickers.compact(_sum_pick_counts)
        self._in_step = True

    def _rebuild(self, activity: DataFrame, batch: Batch) -> None:
        self.activity.upsert(activity, batch=batch)
        all_activity = materialize(self.activity.read())
        features = join_dimensions(all_activity, self.users, self.compounds)
        together(
            self.spark,
            lambda: self.pickers.replace(
                _sum_pick_counts(_build_pick_deltas(all_activity, sign=1))
            ),
            lambda: self.filed_users.replace(drop_null_users(self.users)),
            lambda: self.filed_compounds.replace(
                self.compounds.dropna(subset="compound_id")
            ),
            lambda: self.features.replace(self._stored_form(features), batch),
        )

    def _revise(self, activity: DataFrame, batch: Batch) -> None:
        """Upsert features for the batch's users and for compounds whose pick count changed."""
        affected_users = activity.select("user_id").distinct()
        retractions = _build_pick_deltas(
            self.activity.read(matching=affected_users), sign=-1
        )
        pick_deltas = materialize(
            _sum_pick_counts(retractions.union(_build_pick_deltas(activity, sign=1)))
        )
        changed_compounds = pick_deltas.select("compound_id")
        referenced_compounds = changed_compounds.union(
            activity.select("compound_id")
        ).distinct()
        users, compounds, *_ = together(
            self.spark,
            lambda: materialize(self.filed_users.read(matching=affected_users)),
            lambda: materialize(
                self.filed_compounds.read(matching=referenced_compounds)
            ),
            lambda: self.pickers.append(pick_deltas),
            lambda: self.activity.upsert(activity, batch=batch),
        )
        pick_counts = _sum_pick_counts(self.pickers.read(matching=changed_compounds))
        unpicked = changed_compounds.join(pick_counts, "compound_id", "anti")
        features = drop_null_users(
            join_dimensions(activity, users, compounds)
        ).unionByName(
            lookup_join(compounds, unpicked, "compound_id", "semi"),
            allowMissingColumns=True,
        )
        stale_keys = changed_compounds.select(_owner(F.lit(None)))
        self.features.upsert(self._stored_form(features), stale_keys, batch)

    def _stored_form(self, df: DataFrame) -> DataFrame:
        df = convert_features(df.select("*", _owner(F.col("user_id"))))
        return df if self.track_batches else df.drop("last_batch")


def _owner(user_id: Column) -> Column:
    """Build a feature row's upsert key from its user id, or its compound id if it has no user."""
    compound_key = F.concat(F.lit("compound "), "compound_id")
    return F.coalesce(F.concat(F.lit("user "), user_id), compound_key).alias(OWNER)


def _build_pick_deltas(activity: DataFrame, sign: int) -> DataFrame:
    return activity.select("compound_id", F.lit(sign).alias("pickers")).dropna()


def _sum_pick_counts(pickers: DataFrame) -> DataFrame:
    pick_counts = pickers.groupBy("compound_id").agg(F.sum("pickers").alias("pickers"))
    return pick_counts.filter(F.col("pickers") != 0)


def _sum_user_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("user_id").agg(
        *merge_totals(), F.max("last_batch").alias("last_batch")
    )


def _sum_use_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "compound_id").agg(
        F.sum("use_count").alias("use_count")
    )


def split_by_arrival(experiments: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Split rows by arrival time into `len(cutoffs) + 1` batches; each cutoff starts a new one."""
    bounds = [F.lit(False), *map(received_before, cutoffs), F.lit(True)]
    return [
        experiments.filter(~before_start & before_end)
        for before_start, before_end in pairwise(bounds)
    ]


def refresh_features_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[str] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Refresh the feature table in monthly batches by arrival time, and return it.

    `last_batch` is the latest batch that contained an experiment for the row's user.
    """
    users, compounds, experiments = read_inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    job = IncrementalFeatures(warehouse, users, compounds, track_batches=True)
    for batch_number, batch_df in enumerate(split_by_arrival(experiments, cutoffs)):
        job.apply(batch_df, Batch("monthly_refresh", batch_number))
    return job.features.read()


class MergedFeatures:
    """Maintain features by upserting deliveries, including corrections, into stored inputs."""

    def __init__(
        self, warehouse: Warehouse, policy: PickPolicy = PickPolicy.COMPATIBLE
    ):
        self.spark = warehouse.spark
        self.policy = policy
        self.inputs = [
            warehouse.keyed(name, [feed.key]) for name, feed in zip(INPUT_TABLES, FEEDS)
        ]
        self.users, self.compounds, self.experiments = self.inputs
        self.activity = _get_activity_table(warehouse, "merged", policy)
        self.rejects = warehouse.keyed("merge_rejects", REJECTS_KEY)
        self.features = warehouse.features()

    def start_from(self, inputs: Inputs) -> None:
        """Run the initial load of inputs and features, skipping tables that already exist."""

        def create_if_missing(table: KeyedTable, df: DataFrame) -> None:
            if not table.exists():
                table.replace(df)

        initial_dfs = [df.select(*feed.columns) for df, feed in zip(inputs, FEEDS)]
        initial_dfs.append(
            build_activity_from_experiments(inputs.experiments, self.policy)
        )
        map_concurrently(
            self.spark, create_if_missing, [*self.inputs, self.activity], initial_dfs
        )
        if not self.features.exists():
            with scratch_scope(self.spark):
                self.load_features()

    def apply(self, folders: FeedFolders) -> LoadReport:
        """Merge a delivery, replacing all stored rows for each id with its latest record.

        A feed may have no new data, but its folder must exist.
        """
        if missing := [
            folder for folder in folders if not Location(self.spark, folder).exists()
        ]:
            raise FileNotFoundError(", ".join(missing))
        with scratch_scope(self.spark):
            deliveries = read_feeds(self.spark, folders, require_id=True)
            plans, _ = together(
                self.spark,
                lambda: map_concurrently(
                    self.spark, plan_merge, deliveries, self.inputs
                ),
                lambda: self.rejects.upsert(union_rejects(deliveries)),
            )
            # Update the activity first: once the experiments are merged, a rerun could no longer
            # tell which users the corrected experiments previously belonged to.
            self._update_activity(plans[-1])
            changes = [plan.changes for plan in plans]
            map_concurrently(self.spark, KeyedTable.upsert, self.inputs, changes)
            return self.load_features()

    def _update_activity(self, plan: MergePlan) -> None:
        changes = plan.changes
        changed_ids = changes.select("experiment_id")
        replaced = lookup_join(plan.stored, changed_ids, "experiment_id", "semi")
        affected_users = materialize(
            drop_null_users(replaced.union(changes)).select("user_id").distinct()
        )
        existing = (
            self.experiments.read(matching=affected_users)
            if self.experiments.exists()
            else replaced
        )
        unchanged = sparse_join(
            materialize(existing), changed_ids, "experiment_id", "anti"
        )
        activity = build_activity_from_experiments(
            unchanged.unionByName(changes), self.policy
        )
        self.activity.upsert(activity, deleted=affected_users)

    def load_features(self) -> LoadReport:
        """Build features from the activity and dimension tables, and load them if they changed."""
        dfs = [table.read() for table in (self.activity, self.users, self.compounds)]
        features = join_dimensions(*map_concurrently(self.spark, materialize, dfs))
        return load_if_changed(self.features, convert_features(features))


def run_etl_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the archived files of all three feeds into the loaded tables; return the features."""
    job = MergedFeatures(warehouse or Warehouse.scratch(spark))
    job.start_from(read_inputs(spark, data_dir))
    job.apply(restore_feeds(spark, data_dir))
    return job.features.read()
