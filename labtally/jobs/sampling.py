"""Sample users with all their experiments and compounds to get a small, consistent test dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.lists import tokens
from labtally.operators.features import count_compound_occurrences
from labtally.operators.joins import lookup_join
from labtally.sinks.warehouse import Warehouse
from labtally.sources.tables import INPUT_TABLES, Inputs, read_inputs


def is_sampled(fraction: float, seed: int = 0) -> Column:
    """Return whether the row's user is in the sample.

    Sampling hashes only the user id and seed, so it is consistent across tables and runs, and a
    larger fraction yields a superset of a smaller one.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64("user_id", F.lit(seed)), 11) / 2.0**53
    )
    return F.col("user_id").isNotNull() & (normalized_hash < fraction)


def write_sample(
    inputs: Inputs, warehouse: Warehouse, fraction: float = 0.1, seed: int = 0
) -> Inputs:
    """Write the sample to three tables named `sample_<table>`, and return them."""
    users, compounds, experiments = (
        warehouse.table(f"sample_{name}") for name in INPUT_TABLES
    )
    users.replace(inputs.users.filter(is_sampled(fraction, seed)))
    experiments.replace(inputs.experiments.filter(is_sampled(fraction, seed)))
    compound_ids = (
        experiments.read().select(F.explode(tokens()).alias("compound_id")).distinct()
    )
    compounds.replace(
        lookup_join(inputs.compounds, compound_ids, "compound_id", "semi")
    )
    return Inputs(users.read(), compounds.read(), experiments.read())


def count_rows_per_user(inputs: Inputs) -> DataFrame:
    """Count the user rows, experiment rows and referenced compound rows for each user."""

    def count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(count_column))

    compound_counts = count_by_key(inputs.compounds, "compound_id", "copies")
    compound_rows = (
        lookup_join(
            count_compound_occurrences(inputs.experiments),
            compound_counts,
            "compound_id",
        )
        .groupBy("user_id")
        .agg(F.sum("copies").alias("compound_rows"))
    )
    return (
        count_by_key(inputs.users, "user_id", "user_rows")
        .join(
            count_by_key(inputs.experiments, "user_id", "experiment_rows"),
            "user_id",
            "full",
        )
        .join(compound_rows, "user_id", "left")
        .fillna(0)
    )


def sample_user_histories(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of users, and return its row counts per user."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return count_rows_per_user(write_sample(read_inputs(spark, data_dir), warehouse))
