"""Research team detection from repeated compound usage, and team-based compound recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.times import received_before
from labtally.operators.communities import Communities, detect_bipartite_communities
from labtally.operators.joins import lookup_join
from labtally.operators.ordering import add_group_row_number, top_n_per_group
from labtally.operators.usage import count_uses_repartitioned
from labtally.scratch import materialize
from labtally.sources.tables import read_experiments

POSITIONS_PER_ROW = 10_000


def _detect_communities(usage_counts: DataFrame) -> Communities:
    # Log-scale the edge weights to reward repeated use without letting one routine dominate.
    weight = F.round(100 * F.log1p("experiment_count")).cast("bigint").alias("weight")
    return detect_bipartite_communities(
        usage_counts.select("user_id", "compound_id", weight)
    )


def find_teams(experiments: DataFrame) -> DataFrame:
    """Return one row per user and per compound (`kind`, `id`) with its assigned community.

    `community_id` is the community's smallest user id. `affinity` is the fraction of the member's
    edge weight within its community; it is low for common reagents and robots shared across teams.
    """
    users, compounds, _ = _detect_communities(count_uses_repartitioned(experiments))
    members = users.select(F.lit("user").alias("kind"), "*").union(
        compounds.select(F.lit("compound"), "*")
    )
    members = members.withColumnRenamed("user_id", "id")
    is_user = F.col("kind") == "user"
    communities = members.groupBy("community").agg(
        F.min(F.when(is_user, F.col("id"))).alias("community_id"),
        F.count_if(is_user).alias("user_count"),
        F.count_if(~is_user).alias("compound_count"),
    )
    affinity = (F.col("inside") / F.col("degree")).alias("affinity")
    return lookup_join(members, communities, "community").select(
        "kind", "id", "community_id", affinity, "user_count", "compound_count"
    )


def research_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect research teams as communities of users and the compounds they use repeatedly."""
    return find_teams(read_experiments(spark, data_dir))


def suggest_compounds(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each user's `top_k` previously unused compounds, ranked by `score`.

    The score is the compound's adoption rate within the user's team or across all users, whichever
    is higher. A user who has used n compounds needs only the first n + `top_k` entries of each
    ranking, which avoids scoring every user-compound pair.
    """
    usage_counts = materialize(count_uses_repartitioned(history))
    teams = _detect_communities(usage_counts).left
    peer_groups = F.array(F.lit("everyone"), F.concat(F.lit("team "), "community"))
    memberships = materialize(
        usage_counts.groupBy("user_id")
        .agg(F.count("*").alias("tried"))
        .join(teams, "user_id")
        .select("user_id", "tried", F.explode(peer_groups).alias("circle"))
    )
    adoption = (
        lookup_join(usage_counts, memberships, "user_id")
        .groupBy("circle", "compound_id")
        .agg(F.count("*").alias("adopters"))
    )
    group_sizes = memberships.groupBy("circle").agg(F.count("*").alias("members"))
    rankings = add_group_row_number(
        adoption, ["circle"], [F.desc("adopters"), "compound_id"], "position"
    )
    score = (F.col("adopters") / (F.col("members") + 1)).alias("score")
    rankings = lookup_join(rankings, group_sizes, "circle").select(
        "circle", "position", "compound_id", score
    )

    candidates = (
        lookup_join(
            _generate_candidate_positions(memberships, top_k),
            rankings,
            ["circle", "position"],
        )
        .groupBy("user_id", "compound_id")
        .agg(F.max("score").alias("score"))
        .join(usage_counts, ["user_id", "compound_id"], "anti")
    )
    recommendations = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "compound_id"], top_k
    )
    return recommendations.select("user_id", "rank", "compound_id", "score")


def _generate_candidate_positions(memberships: DataFrame, top_k: int) -> DataFrame:
    """Generate positions 1 to `tried` + `top_k` per user and peer group, partitioned in chunks."""
    end = F.col("tried") + top_k
    start = F.col("start")
    chunk = F.sequence(start, F.least(start + POSITIONS_PER_ROW - 1, end))
    return (
        memberships.withColumn(
            "start", F.explode(F.sequence(F.lit(1), end, F.lit(POSITIONS_PER_ROW)))
        )
        .repartition("user_id", "start")
        .select("user_id", "circle", F.explode(chunk).alias("position"))
    )


def recommend_compounds(
    spark: SparkSession, data_dir: str, as_of: str = "2025-07-01"
) -> DataFrame:
    """Recommend five new compounds per user, based on rows received before `as_of`."""
    return suggest_compounds(
        read_experiments(spark, data_dir).filter(received_before(as_of))
    )
