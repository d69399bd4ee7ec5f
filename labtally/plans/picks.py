"""Per-user compound counts and top-compound selection.

Except in `top_compounds_per_user`, lists are tokenized as in the feature table: tokens are not
trimmed, empty tokens are kept, and duplicates within a list are counted separately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.lists import concat_sorted, tokens
from labtally.operators.features import (
    PickPolicy,
    pick_compounds,
    count_compound_occurrences,
    drop_null_users,
)
from labtally.operators.ordering import add_row_number, top_n_per_group
from labtally.operators.usage import count_user_compound_uses, with_compound_name
from labtally.sources.tables import read_compounds, read_experiments


def explode_lists(experiments: DataFrame) -> DataFrame:
    """Return one row per token with its 1-based `position`. A null list yields one null token."""
    exploded_tokens = F.posexplode_outer(tokens()).alias("position", "compound_id")
    exploded = experiments.select(
        "experiment_id", "user_id", exploded_tokens, "experiment_run_time"
    )
    return exploded.withColumn("position", F.col("position") + 1)


def explode_compound_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each experiment's compound list into one row per listed compound."""
    return explode_lists(read_experiments(spark, data_dir))


def sort_compound_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses per user and compound, and number the rows globally by descending count."""
    counts = count_compound_occurrences(read_experiments(spark, data_dir))
    return add_row_number(
        counts, [F.desc("use_count"), "user_id", "compound_id"], "position"
    )


def collect_compound_lists(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_compound_occurrences` into one row per user.

    A list holds each compound once, so it grows with the number of compounds, not experiments.
    """
    return counts.groupBy("user_id").agg(
        concat_sorted("compound_id").alias("compound_ids"),
        F.count("*").alias("compound_count"),
        F.max("use_count").alias("max_use_count"),
    )


def collect_user_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct compounds as a sorted list, with their highest use count."""
    return collect_compound_lists(
        count_compound_occurrences(read_experiments(spark, data_dir))
    )


def compute_compound_modes(counts: DataFrame) -> DataFrame:
    """Return each user's smallest mode and tie count from `count_compound_occurrences` output."""
    return (
        counts.groupBy("user_id", "use_count")
        .agg(
            F.min("compound_id").alias("compound_id"),
            F.count("*").alias("tied_compounds"),
        )
        .groupBy("user_id")
        .agg(F.max(F.struct("use_count", "compound_id", "tied_compounds")).alias("top"))
        .select("user_id", "top.compound_id", "top.use_count", "top.tied_compounds")
    )


def first_mode_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most used compound, breaking ties by the lexicographically smallest id."""
    return compute_compound_modes(
        count_compound_occurrences(read_experiments(spark, data_dir))
    )


def compare_pick_policies(counts: DataFrame) -> DataFrame:
    """Compare both policies on `count_compound_occurrences` output for users who reuse a compound.

    For all other users the policies agree. The verdict is `same` if the compatible pick is the only
    most used compound, `partial` if it is tied with others, and `different` otherwise.
    """
    compatible = counts.groupBy("user_id").agg(
        F.min("compound_id").alias("coded_pick"),
        F.min_by("use_count", "compound_id").alias("coded_count"),
    )
    most_frequent = (
        pick_compounds(
            counts.filter(F.col("use_count") > 1), PickPolicy.MOST_FREQUENT, "use_count"
        )
        .groupBy("user_id")
        .agg(
            concat_sorted("compound_id").alias("top_compounds"),
            F.max("use_count").alias("top_count"),
            F.count("*").alias("tied"),
        )
    )
    verdict = (
        F.when(F.col("coded_count") < F.col("top_count"), "different")
        .when(F.col("tied") > 1, "partial")
        .otherwise("same")
    )
    return (
        compatible.join(most_frequent, "user_id")
        .withColumn("verdict", verdict)
        .drop("tied")
    )


def pick_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feature table's picks match users' most frequently used compounds."""
    return compare_pick_policies(
        count_compound_occurrences(read_experiments(spark, data_dir))
    )


def get_top_compounds(
    experiments: DataFrame, compounds: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each user's `top_n` compounds by experiment count, breaking ties by id."""
    order_by = [F.desc("experiment_count"), "compound_id"]
    top_compounds = top_n_per_group(
        count_user_compound_uses(experiments), ["user_id"], order_by, top_n
    )
    user_totals = (
        drop_null_users(experiments)
        .groupBy("user_id")
        .agg(F.count("*").alias("user_rows"))
    )
    share = (F.col("experiment_count") / F.col("user_rows")).alias("share")
    return (
        with_compound_name(top_compounds, compounds)
        .join(user_totals, "user_id")
        .select(
            "user_id", "rank", "compound_id", "compound_name", "experiment_count", share
        )
    )


def top_compounds_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three compounds, with names and share of the user's experiments."""
    return get_top_compounds(
        read_experiments(spark, data_dir), read_compounds(spark, data_dir)
    )
