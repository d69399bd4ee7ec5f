"""K-means user segmentation by experiment count, mean run time and distinct compound count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.run_times import positive_run_time
from labtally.operators.features import drop_null_users
from labtally.operators.usage import count_user_compound_uses
from labtally.scratch import materialize_with_metrics
from labtally.sources.tables import read_experiments

PROFILE_COLUMNS = ("experiment_count", "avg_run_time", "compound_count")
NUM_INITIALIZATIONS = 10


def build_usage_profiles(experiments: DataFrame) -> DataFrame:
    """Compute each user's experiment count, mean positive run time and distinct compound count."""
    compound_counts = count_user_compound_uses(experiments).groupBy("user_id").count()
    return (
        drop_null_users(experiments)
        .groupBy("user_id")
        .agg(F.count("*"), F.avg(positive_run_time()))
        .join(compound_counts, "user_id", "left")
        .toDF("user_id", *PROFILE_COLUMNS)
        .fillna(0)
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add a zero-based `segment` by clustering the standardised logs of `PROFILE_COLUMNS`.

    The log transform prevents a few very heavy users from dominating the clustering.
    """
    log_features = [F.log1p(name) for name in PROFILE_COLUMNS]
    profiles, metrics = materialize_with_metrics(
        profiles,
        users=F.count("*"),
        means=F.array(*map(F.avg, log_features)),
        spreads=F.array(*map(F.stddev_pop, log_features)),
    )
    if not metrics["users"]:
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for value, mean, stddev in zip(
            log_features, metrics["means"], metrics["spreads"]
        )
    ]
    with_features = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    # Initialization can leave a cluster empty when few users differ; retry with more init steps.
    for attempt in range(NUM_INITIALIZATIONS):
        model = KMeans(
            k=num_segments,
            predictionCol="segment",
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=50,
            tol=0.01,
        ).fit(with_features)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == profiles.select(*PROFILE_COLUMNS).distinct().count()
        ):
            break
    return model.transform(with_features).drop("features")


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by experiment count, mean run time and compound count."""
    return assign_segments(build_usage_profiles(read_experiments(spark, data_dir)))
