"""Compound co-occurrence: pair lift, frequent itemsets, shared mixtures, families and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.evaluation import prevent_pushdown
from labtally.functions.lists import SEPARATOR, parse_compound_set
from labtally.functions.run_times import mean_run_time, aggregate_run_totals
from labtally.operators.centrality import basket_pagerank
from labtally.operators.components import connected_components
from labtally.operators.features import drop_null_users
from labtally.operators.itemsets import frequent_pairs, frequent_sets, item_supports
from labtally.operators.joins import lookup_join
from labtally.operators.usage import build_basket_members, deduplicate_baskets
from labtally.scratch import materialize
from labtally.sources.tables import read_experiments


def compute_pair_lift(experiments: DataFrame, min_support: int = 3) -> DataFrame:
    """Compute lift for compound pairs in at least `min_support` rows; 1 means independence."""
    basket_members = build_basket_members(experiments)
    nonempty_count = experiments.agg(
        F.count_if(F.size(parse_compound_set()) > 0)
    ).scalar()
    pairs = frequent_pairs(basket_members, min_support)
    pairs = pairs.toDF("compound_a", "compound_b", "together", "count_a", "count_b")
    support_product = F.col("count_a").cast("double") * F.col("count_b")
    return pairs.withColumn(
        "lift", F.col("together").cast("double") * nonempty_count / support_product
    )


def compound_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring compound pairs with their lift."""
    return compute_pair_lift(read_experiments(spark, data_dir))


def find_frequent_itemsets(
    experiments: DataFrame, min_support: int = 20, max_size: int = 4
) -> DataFrame:
    """Find sets of two to `max_size` compounds that occur in at least `min_support` rows."""
    return frequent_sets(
        build_basket_members(experiments), min_support, max_size
    ).select(
        F.array_join("items", SEPARATOR).alias("compound_ids"),
        F.size("items").alias("set_size"),
        "support",
    )


def frequent_compound_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two to four compounds that occur in at least 20 experiments."""
    return find_frequent_itemsets(read_experiments(spark, data_dir))


def find_shared_mixtures(experiments: DataFrame) -> DataFrame:
    """Aggregate usage and run times for each set of two or more compounds run by multiple users."""
    run_time = F.col("experiment_run_time")
    return (
        drop_null_users(experiments)
        .withColumn("compounds", prevent_pushdown(parse_compound_set()))
        .filter(F.size("compounds") > 1)
        .groupBy(F.array_join(F.sort_array("compounds"), SEPARATOR).alias("mixture"))
        .agg(
            *aggregate_run_totals(),
            F.count_distinct("user_id").alias("user_count"),
            F.min(run_time).alias("min_run_time"),
            F.max(run_time).alias("max_run_time"),
        )
        .filter(F.col("user_count") > 1)
        .select(
            "mixture",
            "experiment_count",
            "user_count",
            "min_run_time",
            "max_run_time",
            mean_run_time().alias("avg_run_time"),
        )
    )


def repeated_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mixtures run by multiple users, to spot duplicated work and compare run times."""
    return find_shared_mixtures(read_experiments(spark, data_dir))


def build_family_edges(
    basket_members: DataFrame, min_support: int, share_denominator: int
) -> DataFrame:
    """Build enough edges from the output of `build_basket_members` to connect every family.

    Items for which a basket's weight alone meets both thresholds form a clique. Star edges connect
    them to the smallest such item, which avoids generating all their pairs.
    """
    weight = F.col("weight")
    in_clique = (weight >= min_support) & (
        weight * share_denominator >= F.col("support")
    )
    flagged = materialize(
        lookup_join(basket_members, item_supports(basket_members), "item")
        .withColumn("settled", in_clique)
        .drop("support")
    )
    hubs = flagged.filter("settled").groupBy("basket").agg(F.min("item").alias("hub"))
    star_edges = lookup_join(flagged.filter("settled"), hubs, "basket").filter(
        "item != hub"
    )
    meets_min_share = F.col("support") * share_denominator >= F.greatest(
        "support_a", "support_b"
    )
    pair_edges = frequent_pairs(flagged, min_support).filter(meets_min_share)
    return pair_edges.select("item_a", "item_b").union(star_edges.select("item", "hub"))


def find_compound_families(
    experiments: DataFrame, min_support: int = 3, share_denominator: int = 10
) -> DataFrame:
    """Label each used compound with the smallest id and size of its family (connected component).

    Two compounds are linked if they share at least `min_support` rows and `1 / share_denominator`
    of each one's rows. The second condition keeps common reagents from merging all families.
    """
    basket_members = build_basket_members(experiments)
    edges = build_family_edges(basket_members, min_support, share_denominator)
    components = connected_components(basket_members.select("item").distinct(), edges)
    return components.toDF("compound_id", "family_id", "family_size")


def compound_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group compounds into families connected by frequent co-occurrence."""
    return find_compound_families(read_experiments(spark, data_dir))


def compound_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank on the compound co-occurrence graph, scaled to a mean of 1."""
    baskets = deduplicate_baskets(read_experiments(spark, data_dir))
    return basket_pagerank(baskets).toDF("compound_id", "score")
