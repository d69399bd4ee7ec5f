"""Tests comparing the generic operators with built-in Spark or brute-force Python results."""

import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labtally.operators.centrality import basket_pagerank
from labtally.operators.components import connected_components
from labtally.operators.joins import full_join, lookup_join
from labtally.operators.ordering import add_prefix_sums, add_group_row_number
from labtally.operators.quantiles import compute_quartiles
from labtally.operators.similarity import find_similar_sets
from labtally.operators.usage import deduplicate_baskets
from tests.comparison import assert_tables_equal, rows_of
from tests.made_up import make_experiment, create_df


@pytest.fixture(scope="module")
def skewed(spark_as_if_large):
    """Build a skewed DataFrame of 2,000 distinct rows, well over half with the key `hot`."""
    rng = random.Random(0)
    keys = ["hot"] * 30 + list("abcdefgmnopqrstuvwxyz")
    rows = [
        (rng.choice(keys), sort_key, rng.randint(-5, 5))
        for sort_key in rng.sample(range(9999), 2000)
    ]
    return create_df(spark_as_if_large, "key string, at bigint, amount bigint", rows)


def create_compound_lists_df(spark, baskets):
    rows = [make_experiment(compounds=";".join(map(str, items))) for items in baskets]
    return create_df(
        spark, "user_experiments", [*rows, make_experiment(compounds=None)]
    )


def generate_random_lists(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    items = "aaaabbbccdefghijklmnopqrst"
    baskets = [rng.choices(items, k=rng.choice([1, 3, 4, 25])) for _ in range(50)]
    return baskets + rng.choices(baskets, k=15)


def count_subsets(baskets, size: int) -> Counter:
    return Counter(
        subset for items in baskets for subset in combinations(sorted(set(items)), size)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti", "full"])
def test_salted_join_matches_builtin_join(skewed, how):
    df = skewed.replace("a", None, "key")
    labels = [("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(df.sparkSession, "key string, label bigint", labels)
    join = full_join if how == "full" else partial(lookup_join, how=how)
    assert_tables_equal(join(df, lookup_df, "key"), df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "layout", ["many partitions", "one partition", "shuffled into one"]
)
def test_salting_distributes_hot_key_across_partitions(spark_as_if_large, layout):
    df = spark_as_if_large.range(0, 6400, 1, 64 if layout == "many partitions" else 1)
    df = df.withColumn("key", F.least("id", F.lit(1)))
    df = df.repartition("key") if layout == "shuffled into one" else df.drop("id")
    joined_df = lookup_join(df, spark_as_if_large.range(2).toDF("key"), "key")
    rows_per_partition = dict(
        joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == 6400
    assert max(rows_per_partition.values()) < 4000


def test_group_row_number_matches_window_function(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.withColumn("group_size", F.count("*").over(window)).withColumn(
        "rank",
        F.row_number().over(window.orderBy(F.desc("amount"), "at")).cast("bigint"),
    )
    assert_tables_equal(
        add_group_row_number(skewed, ["key"], [F.desc("amount"), "at"], "rank"),
        expected_df,
    )


def test_prefix_sums_match_window_function(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.withColumn(
        "prior_amount", F.sum("amount").over(window.orderBy("at")) - F.col("amount")
    ).withColumn("group_amount", F.sum("amount").over(window))
    assert_tables_equal(add_prefix_sums(skewed, ["key"], "at", ["amount"]), expected_df)


def test_quartiles_match_exact_percentiles(skewed):
    expected_df = skewed.groupBy("key").agg(
        F.count("*"), F.percentile("at", 0.25), F.percentile("at", 0.75)
    )
    assert rows_of(compute_quartiles(skewed, "key", "at")) == rows_of(expected_df)


def test_quartiles_are_exact_at_bigint_limits(spark):
    df = create_df(
        spark, "key string, value bigint", [("k", -(2**63)), ("k", 2**63 - 1), ("k",)]
    )
    ((_, count, q1, q3),) = compute_quartiles(df, "key", "value").collect()
    step = Fraction(2**64 - 1, 4)
    assert (count, Fraction(q1), Fraction(q3)) == (2, step - 2**63, 3 * step - 2**63)


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*pairwise(chain), *[(450, leaf) for leaf in range(400, 500)], (7, 7)]
    nodes_df = create_df(
        spark, "node bigint", [(node,) for node in [*chain, *range(400, 500), 999]]
    )
    components_df = connected_components(
        nodes_df, create_df(spark, "a bigint, b bigint", edges * 2)
    )
    sizes_df = components_df.groupBy("component", "size").count()
    assert rows_of(sizes_df) == [(0, 300, 300), (400, 100, 100), (999, 1, 1)]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    sets = dict(enumerate(map(set, generate_random_lists(1))))
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 2
    ]
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    actual_df = find_similar_sets(
        create_df(spark, "who bigint, what string", rows), threshold, min_size=2
    )
    assert rows_of(actual_df) == [pair for pair in expected if pair[3] >= threshold]


def test_pagerank_is_within_one_percent_of_exact_solution(spark):
    star = [["hub", f"leaf{index}"] for index in range(200)]
    path = [[f"step{index}", f"step{index + 1}"] for index in range(20)]
    baskets = [*generate_random_lists(2), *star, *path, *[["x", "y"]] * 500, ["loner"]]
    pair_counts = count_subsets(baskets, 2)
    items = sorted({item for pair in pair_counts for item in pair})
    weights = np.array(
        [[pair_counts[a, b] + pair_counts[b, a] for b in items] for a in items]
    )
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = dict(
        zip(items, np.linalg.solve(coefficients, np.full(len(items), 0.15)))
    )
    scores_df = basket_pagerank(
        deduplicate_baskets(create_compound_lists_df(spark, baskets))
    )
    assert dict(scores_df.collect()) == pytest.approx(exact_scores, rel=0.01)
