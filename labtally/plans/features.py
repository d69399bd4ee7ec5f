"""The user feature table under both pick policies, its curated version, and diffs between runs."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labtally.concurrency import map_concurrently
from labtally.functions.conversions import to_integer
from labtally.functions.lists import tokens
from labtally.functions.run_times import positive_run_time
from labtally.operators.diff import row_differences
from labtally.operators.features import (
    PickPolicy,
    build_activity_from_experiments,
    join_dimensions,
    convert_features,
    derive_features,
    unconvertible_values,
    user_figures,
    compute_user_totals,
    drop_null_users,
)
from labtally.operators.joins import full_join
from labtally.operators.ordering import top_n_per_group
from labtally.operators.usage import with_compound_name
from labtally.operators.versions import current_experiments
from labtally.scratch import is_scratch, materialize
from labtally.sinks.warehouse import Warehouse
from labtally.sources.tables import Inputs, read_experiments, read_inputs, read_users

log = logging.getLogger(__name__)


def report_unconvertible(warehouse: Warehouse, *tables: DataFrame) -> None:
    """Write ids and dates that fail conversion to `unconvertible_values` and warn if any exist."""
    table = warehouse.table("unconvertible_values")
    observation = Observation()
    example = F.max(F.concat_ws(" ", "column_name", F.left("value", F.lit(40))))
    invalid = unconvertible_values(*tables)
    table.replace(
        invalid.observe(
            observation, F.count("*").alias("values"), example.alias("example")
        )
    )
    if observation.get["values"]:
        log.warning(
            "%d distinct ids and dates do not convert, such as %r; %s",
            *observation.get.values(),
            (
                "give a warehouse to keep them"
                if is_scratch(table.folder)
                else table.folder.path
            ),
        )


def user_features(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    policy: PickPolicy = PickPolicy.COMPATIBLE,
) -> DataFrame:
    """Return each user's experiment count, mean run time and picked compounds, with dimensions.

    Inactive users and unpicked compounds each keep a row. Ids and dates that fail conversion
    become null and are recorded in the warehouse's `unconvertible_values` table.
    """
    users, compounds, experiments = read_inputs(spark, data_dir)
    activity = materialize(build_activity_from_experiments(experiments, policy))
    report_unconvertible(
        warehouse or Warehouse.scratch(spark), activity, users, compounds
    )
    return convert_features(join_dimensions(activity, users, compounds))


def user_features_most_frequent(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the feature table, picking each user's most frequently used compounds."""
    return user_features(spark, data_dir, warehouse, PickPolicy.MOST_FREQUENT)


def table_diff(
    spark: SparkSession, data_dir: str, stored_as_of: str = "2025-10-01"
) -> DataFrame:
    """Return the feature rows a full run would add or remove versus a run at `stored_as_of`."""
    inputs = read_inputs(spark, data_dir)
    stored, new = map_concurrently(
        spark, derive_features, [inputs.as_of(stored_as_of), inputs]
    )
    return row_differences(stored, new)


def join_user_stats(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Full outer join users with their experiment statistics, keeping unregistered users."""
    return full_join(
        users, materialize(user_figures(compute_user_totals(experiments))), "user_id"
    )


def user_experiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with their experiment count and mean run time, both null if inactive."""
    return join_user_stats(
        read_users(spark, data_dir), read_experiments(spark, data_dir)
    )


def build_curated_features(inputs: Inputs) -> DataFrame:
    """Build one row per numeric user id, unaffected by duplicate rows or id formatting.

    Uses only current experiment versions and positive run times. Picks each user's most frequent
    compound, breaking ties by the smallest numeric id. Non-integer ids are dropped.
    """

    def cast_key_to_integer(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(key, to_integer(F.col(key)))

    current = cast_key_to_integer(
        current_experiments(inputs.experiments), "user_id"
    ).select(
        "user_id",
        F.array_compact(F.transform(tokens(), to_integer)).alias("compound_ids"),
        positive_run_time().alias("experiment_run_time"),
    )
    current = drop_null_users(materialize(current))
    counts = (
        current.select("user_id", F.explode("compound_ids").alias("compound_id"))
        .groupBy("user_id", "compound_id")
        .count()
    )
    picks = top_n_per_group(counts, ["user_id"], [F.desc("count"), "compound_id"], 1)
    named_picks = with_compound_name(
        picks, cast_key_to_integer(inputs.compounds, "compound_id")
    )
    registered = (
        drop_null_users(cast_key_to_integer(inputs.users, "user_id"))
        .select("user_id")
        .distinct()
    )
    return (
        registered.withColumn("registered", F.lit(True))
        .join(
            user_figures(compute_user_totals(current)).join(
                named_picks, "user_id", "left"
            ),
            "user_id",
            "full",
        )
        .fillna({"registered": False, "experiment_count": 0})
        .select(
            "user_id",
            "registered",
            "experiment_count",
            "avg_experiment_run_time",
            "compound_id",
            "compound_name",
        )
    )


def curated_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one clean feature row per user, for consumers that need `user_id` as a unique key."""
    return build_curated_features(read_inputs(spark, data_dir))
