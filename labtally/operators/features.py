"""The three user features: experiment count, mean run time and most commonly used compound.

Ids are compared as exact strings throughout. They are cast to integers only in the final step,
`convert_features`, because casting earlier would change which rows join and which id is smallest.
"""

from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.functions.conversions import (
    is_malformed_date,
    is_malformed_integer,
    to_integer,
    to_midnight,
)
from labtally.functions.lists import tokens
from labtally.functions.run_times import (
    TOTAL_COLUMNS,
    mean_run_time,
    aggregate_run_totals,
)
from labtally.operators.joins import (
    HotKeys,
    full_join,
    lookup_join,
    sparse_join,
    materialize_unless_small,
    anti_join,
)
from labtally.scratch import materialize
from labtally.sources.tables import Inputs

FEATURE_COLUMNS = (
    "user_id",
    "name",
    "email",
    "signup_date",
    "experiment_count",
    "avg_experiment_run_time",
    "compound_id",
    "compound_name",
    "compound_structure",
)

_CONVERSIONS = {
    "user_id": to_integer,
    "compound_id": to_integer,
    "signup_date": to_midnight,
}


class PickPolicy(Enum):
    """Policy for selecting a user's most commonly used compounds.

    `COMPATIBLE` preserves the legacy behaviour for consumers of the feature table: all of a user's
    compounds if none repeats, otherwise the lexicographically smallest id regardless of its count.
    `MOST_FREQUENT` selects the compounds with the highest use count, including ties.
    """

    COMPATIBLE = "compatible"
    MOST_FREQUENT = "most_frequent"


def drop_null_users(experiments: DataFrame) -> DataFrame:
    """Drop experiments with a null `user_id`, which Spark would otherwise count as one group."""
    return experiments.filter(F.col("user_id").isNotNull())


def compute_user_totals(experiments: DataFrame) -> DataFrame:
    """Aggregate the additive per-user totals used for experiment count and mean run time."""
    scale = getattr(experiments.schema["experiment_run_time"].dataType, "scale", 0)
    return (
        drop_null_users(experiments)
        .groupBy("user_id")
        .agg(*aggregate_run_totals(scale=scale))
    )


def user_figures(totals: DataFrame) -> DataFrame:
    """Turn additive totals into `experiment_count` and `avg_experiment_run_time`."""
    return totals.withColumn("avg_experiment_run_time", mean_run_time()).drop(
        *TOTAL_COLUMNS[1:]
    )


def count_compound_occurrences(experiments: DataFrame) -> DataFrame:
    """Count occurrences of each `compound_id` per user, including duplicates within a list."""
    return (
        drop_null_users(experiments)
        .select("user_id", F.explode(tokens()).alias("compound_id"))
        .groupBy("user_id", "compound_id")
        .agg(F.count("*").alias("use_count"))
    )


def pick_compounds(
    counts: DataFrame, policy: PickPolicy, *extra_cols: str
) -> DataFrame:
    """Select each user's compounds from their occurrence counts, without collecting lists."""
    counts = materialize_unless_small(counts)
    return _apply_pick_rules(counts, _build_pick_rules(counts, policy)).select(
        "user_id", "compound_id", *extra_cols
    )


def build_user_activity(
    totals: DataFrame, counts: DataFrame, policy: PickPolicy
) -> DataFrame:
    """Return one row per active user and selected `compound_id` (null if the user has no lists)."""
    user_metrics = user_figures(totals)
    source = counts
    counts = materialize_unless_small(counts)
    rules = user_metrics.join(_build_pick_rules(counts, policy), "user_id", "left")
    rules = materialize_unless_small(rules, source)
    # `sole_pick` already holds the compound id. Only selections by top count need to join back.
    by_count = F.col("top_count").isNotNull() & F.col("sole_pick").isNull()
    resolved = rules.filter(~by_count).select(*user_metrics.columns, "sole_pick")
    top_counts = rules.filter(by_count).withColumnRenamed("top_count", "use_count")
    top_compounds = sparse_join(counts, top_counts, ["user_id", "use_count"])
    return top_compounds.select(*user_metrics.columns, "compound_id").union(resolved)


def _build_pick_rules(counts: DataFrame, policy: PickPolicy) -> DataFrame:
    """Build each user's selection rule: the `top_count` to match, or an overriding `sole_pick`."""
    top_count = F.max("use_count")
    use_min_id = F.lit(policy is PickPolicy.COMPATIBLE) & (top_count > 1)
    return counts.groupBy("user_id").agg(
        top_count.alias("top_count"),
        F.when(use_min_id, F.min("compound_id")).alias("sole_pick"),
    )


def _apply_pick_rules(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter counts by each user's rule, keeping them distributed because they may all tie."""
    is_selected = F.coalesce(
        F.col("compound_id") == F.col("sole_pick"),
        F.col("use_count") == F.col("top_count"),
    )
    return (
        lookup_join(counts, rules, "user_id")
        .filter(is_selected)
        .drop("top_count", "sole_pick")
    )


def join_dimensions(
    activity: DataFrame, users: DataFrame, compounds: DataFrame
) -> DataFrame:
    """Join user activity to both dimension tables, keeping unmatched rows from all three.

    Equivalent to two full outer joins. Those can be neither broadcast nor salted, so a compound
    selected for many users would skew a single task; one-sided joins support both. `activity`
    is read several times and should be a stored or materialized table.
    """
    with_users = full_join(activity, users, "user_id")
    # Users without experiments make null a hot key too.
    join_keys = activity.select("compound_id").union(users.select(F.lit(None)))
    hot_compounds = HotKeys(join_keys, "compound_id")
    extra_cols = [name for name in activity.columns if name not in FEATURE_COLUMNS]
    return (
        lookup_join(with_users, compounds, "compound_id", "left", hot_compounds)
        .unionByName(
            anti_join(compounds, activity, "compound_id"), allowMissingColumns=True
        )
        .select(*FEATURE_COLUMNS, *extra_cols)
    )


def build_activity_from_experiments(
    experiments: DataFrame, policy: PickPolicy
) -> DataFrame:
    """Aggregate experiment rows and pass the results to `build_user_activity`."""
    return build_user_activity(
        compute_user_totals(experiments),
        count_compound_occurrences(experiments),
        policy,
    )


def build_raw_features(
    inputs: Inputs, policy: PickPolicy = PickPolicy.COMPATIBLE
) -> DataFrame:
    """Build the feature rows, leaving ids and signup dates as strings."""
    activity = materialize(build_activity_from_experiments(inputs.experiments, policy))
    return join_dimensions(activity, inputs.users, inputs.compounds)


def convert_features(df: DataFrame) -> DataFrame:
    """Cast raw feature columns to their output types. Invalid values become null."""
    return df.withColumns(
        {name: convert(F.col(name)) for name, convert in _CONVERSIONS.items()}
    )


def unconvertible_values(*tables: DataFrame) -> DataFrame:
    """Return the distinct values that `convert_features` casts to null, each with a reason.

    Accepts raw feature rows or the inputs to `join_dimensions`. That function drops no rows, so
    its inputs yield the same values without running the joins.
    """

    def unpivot_values(df: DataFrame) -> DataFrame:
        cast_cols = [name for name in df.columns if name in _CONVERSIONS]
        return df.unpivot([], cast_cols, "column_name", "value")

    is_date = F.col("column_name") == "signup_date"
    value = F.col("value")
    return (
        reduce(DataFrame.union, map(unpivot_values, tables))
        .filter(
            F.when(is_date, is_malformed_date(value)).otherwise(
                is_malformed_integer(value)
            )
        )
        .distinct()
        .withColumn("reason", F.when(is_date, "not_a_date").otherwise("not_an_integer"))
    )


def derive_features(
    inputs: Inputs, policy: PickPolicy = PickPolicy.COMPATIBLE
) -> DataFrame:
    """Build the feature table: one row per user record, selected compound and compound record."""
    return convert_features(build_raw_features(inputs, policy))
