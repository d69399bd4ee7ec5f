"""Intermediate tables of the feature job, for tracing the lineage of a stored value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.conversions import to_midnight
from labtally.functions.times import epoch_millis
from labtally.operators.features import (
    PickPolicy,
    build_activity_from_experiments,
    pick_compounds,
    build_raw_features,
    count_compound_occurrences,
    unconvertible_values,
)
from labtally.operators.joins import full_join
from labtally.scratch import materialize
from labtally.sources.tables import (
    read_compounds,
    read_experiments,
    read_inputs,
    read_users,
)


def compound_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per user and compound, the input to compound selection."""
    return count_compound_occurrences(read_experiments(spark, data_dir))


def top_compound_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick all of a user's compounds if none repeats, else the lexicographically smallest ID."""
    return pick_compounds(compound_counts(spark, data_dir), PickPolicy.COMPATIBLE)


def top_compound_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick each user's most frequent compounds, including ties."""
    return pick_compounds(compound_counts(spark, data_dir), PickPolicy.MOST_FREQUENT)


def join_pick_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join picks to compounds, keeping unregistered picks and unpicked compounds."""
    picks = materialize(top_compound_compat(spark, data_dir))
    return full_join(picks, read_compounds(spark, data_dir), "compound_id")


def join_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows with raw IDs and signup dates, before type conversion."""
    return build_raw_features(read_inputs(spark, data_dir))


def unconvertible_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs and dates that convert to null in the feature table, each with the reason."""
    users, compounds, experiments = read_inputs(spark, data_dir)
    return unconvertible_values(
        build_activity_from_experiments(experiments, PickPolicy.COMPATIBLE),
        users,
        compounds,
    )


def parse_signup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's signup date in its raw, stored and exported formats."""
    signup_ts = to_midnight(F.col("signup_date"))
    return read_users(spark, data_dir).select(
        "user_id",
        "signup_date",
        signup_ts.alias("stored"),
        epoch_millis(signup_ts).alias("exported"),
    )
