"""Duplicate account detection and user similarity based on compound usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.emails import address
from labtally.operators.components import connected_components
from labtally.operators.features import drop_null_users
from labtally.operators.joins import lookup_join
from labtally.operators.similarity import find_similar_sets
from labtally.operators.usage import count_user_compound_uses
from labtally.sources.tables import read_experiments, read_users


def group_linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts linked by shared emails; label each with its group's smallest id and size."""
    addresses = users.select(
        "user_id", address(F.col("email")).alias("address")
    ).dropna()
    # Star edges to one account per address connect them all without generating every pair.
    hubs = addresses.groupBy("address").agg(F.min("user_id").alias("first_holder"))
    edges = lookup_join(addresses, hubs, "address").select("user_id", "first_holder")
    accounts = drop_null_users(users).select("user_id").distinct()
    return connected_components(accounts, edges).toDF(
        "user_id", "group_id", "group_size"
    )


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids that belong to one person, linked transitively by shared email addresses."""
    return group_linked_accounts(read_users(spark, data_dir))


def find_similar_user_pairs(
    experiments: DataFrame, threshold: float, min_compounds: int = 5
) -> DataFrame:
    """Find all user pairs whose compound sets have a Jaccard similarity of at least `threshold`."""
    user_compounds = count_user_compound_uses(experiments).select(
        "user_id", "compound_id"
    )
    pairs = find_similar_sets(user_compounds, threshold, min_compounds)
    return pairs.toDF("user_a", "user_b", "shared", "similarity")


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose compound sets have a Jaccard similarity of at least 0.75."""
    return find_similar_user_pairs(read_experiments(spark, data_dir), threshold=0.75)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potential collaborators: user pairs with a Jaccard similarity of at least 0.5.

    Missing a few pairs would be acceptable, but the exact join is safer. With MinHash, users whose
    signatures come from common reagents share a bucket, whose pair count grows quadratically.
    """
    return find_similar_user_pairs(
        read_experiments(spark, data_dir), threshold=0.5
    ).drop("shared")
