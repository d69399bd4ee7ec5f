"""Compound usage transformations shared by the reports.

Each distinct, non-empty token in an experiment's compound list counts as one use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions.lists import parse_compound_set
from labtally.operators.features import drop_null_users
from labtally.operators.joins import HotKeys, lookup_join, sources_fit_broadcast
from labtally.scratch import materialize

# Aggregated user-compound pairs take several times the memory of the stored lists.
TASKS_PER_SCAN = 4


def filter_dated_experiments(experiments: DataFrame) -> DataFrame:
    """Return the experiments that have both a user and a start time."""
    return experiments.filter(
        F.col("user_id").isNotNull() & F.col("started_at").isNotNull()
    )


def explode_compound_uses(
    experiments: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Explode each experiment row into one row per `compound_id` used, keeping `extra_cols`."""
    return experiments.select(
        *extra_cols, F.explode(parse_compound_set()).alias("compound_id")
    )


def count_user_compound_uses(experiments: DataFrame) -> DataFrame:
    """Count experiment rows per `user_id` and `compound_id` as `experiment_count`."""
    return (
        explode_compound_uses(drop_null_users(experiments), "user_id")
        .groupBy("user_id", "compound_id")
        .agg(F.count("*").alias("experiment_count"))
    )


def count_uses_repartitioned(experiments: DataFrame) -> DataFrame:
    """Run `count_user_compound_uses` after repartitioning by user.

    Map-side aggregation becomes less effective as the number of users grows, until every list
    element is shuffled as a separate row. Repartitioning first shuffles whole lists instead. Hot
    users skip this step and stay distributed across all tasks. `experiments` should be a scan.
    """
    if sources_fit_broadcast(experiments):
        return count_user_compound_uses(experiments)
    is_hot = F.xxhash64("user_id").isin(HotKeys(experiments, "user_id").hashes)
    num_partitions = TASKS_PER_SCAN * max(experiments.rdd.getNumPartitions(), 1)
    non_hot_counts = count_user_compound_uses(
        experiments.filter(~is_hot).repartition(num_partitions, "user_id")
    )
    return non_hot_counts.union(count_user_compound_uses(experiments.filter(is_hot)))


def deduplicate_baskets(
    experiments: DataFrame,
    per: Sequence[str] = (),
    items: Column | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate rows with the same compound set and `per` columns into one `basket`.

    Each basket has its `items`, item count (`size`), row count (`weight`), and any additional
    aggregate `measures`. Downstream work then scales only with the number of distinct sets.
    """
    items = parse_compound_set() if items is None else items
    # Materialize to keep basket ids stable, since recomputation could assign different ones.
    return materialize(
        experiments.groupBy(*per, F.sort_array(items).alias("items"))
        .agg(F.count("*").alias("weight"), *measures)
        .withColumn("size", F.zeroifnull(F.array_size("items")))
        .withColumn("basket", F.monotonically_increasing_id())
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per `item`, keeping its other columns."""
    return baskets.withColumn("item", F.explode("items")).drop("items")


def build_basket_members(
    experiments: DataFrame, per: Sequence[str] = (), items: Column | None = None
) -> DataFrame:
    """Return one row per deduplicated `basket` and `item`, with the basket `weight` and `size`."""
    return explode_baskets(deduplicate_baskets(experiments, per, items))


def get_compound_names(compounds: DataFrame) -> DataFrame:
    """Return one row per non-null `compound_id`, with its smallest non-null name."""
    return (
        compounds.filter(F.col("compound_id").isNotNull())
        .groupBy("compound_id")
        .agg(F.min("compound_name").alias("compound_name"))
    )


def with_compound_name(df: DataFrame, compounds: DataFrame) -> DataFrame:
    """Add `compound_name`. Duplicate ids in `compounds` never cause join fan-out."""
    return lookup_join(df, get_compound_names(compounds), "compound_id", "left")
