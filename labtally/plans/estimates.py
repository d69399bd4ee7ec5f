"""Approximate dashboard metrics from fixed-size sketches, built per task before the shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.times import truncate_to_day
from labtally.operators.features import drop_null_users
from labtally.operators.usage import explode_compound_uses, filter_dated_experiments
from labtally.sources.tables import read_experiments

# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
HLL_BUCKET_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.3% and stores 64-bit values losslessly.
QUANTILE_SKETCH_SIZE = 1000


def _user_sketch() -> Column:
    # Hash the id first: the sketch ignores empty strings, which are valid user ids.
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_BUCKET_BITS)


def estimate_users_per_compound(experiments: DataFrame) -> DataFrame:
    """Return each compound's exact row count and estimated distinct users, ignoring null users."""
    return (
        explode_compound_uses(drop_null_users(experiments), "user_id")
        .groupBy("compound_id")
        .agg(
            F.count("*").alias("experiment_count"),
            F.hll_sketch_estimate(_user_sketch()).alias("approx_users"),
        )
    )


def approx_users_per_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users of each compound."""
    return estimate_users_per_compound(read_experiments(spark, data_dir))


def active_users(
    experiments: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate `users_<n>d`, the distinct users in the n-day window ending on each active day.

    The input is scanned once to build daily sketches, which are merged for longer windows.
    """
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("users"))))
        for n in window_days
    ]
    return (
        filter_dated_experiments(experiments)
        .groupBy(truncate_to_day("started_at").alias("day"))
        .agg(_user_sketch().alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.min(age).alias("days_idle"),
            *[
                estimate.alias(f"users_{n}d")
                for estimate, n in zip(estimates, window_days)
            ],
        )
        .filter(F.col("days_idle") == 0)
        .drop("days_idle")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day with activity."""
    return active_users(read_experiments(spark, data_dir))


def estimate_run_time_quantiles(experiments: DataFrame) -> DataFrame:
    """Return each compound's `run_count` and estimated run time `QUANTILES` (not interpolated)."""
    run_time = F.col("experiment_run_time")
    uses = explode_compound_uses(experiments.filter(run_time.isNotNull()), run_time)
    sketches = uses.groupBy("compound_id").agg(
        F.count("*").alias("run_count"),
        F.kll_sketch_agg_bigint(run_time, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) for q in QUANTILES.values()
    ]
    return sketches.withColumns(dict(zip(QUANTILES, estimates))).drop("sketch")


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 run time of each compound."""
    return estimate_run_time_quantiles(read_experiments(spark, data_dir))


def find_heavy_hitters(
    experiments: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the compounds that account for at least `1 / share_denominator` of all uses.

    The counts are exact. They take one pass and shuffle one number per task and compound, whereas
    `freqItems` merges every task's summary in a single task and needs a second pass to count.
    """
    counts = (
        explode_compound_uses(experiments)
        .groupBy("compound_id")
        .agg(F.count("*").alias("approx_count"))
    )
    total_uses = counts.agg(F.sum("approx_count")).scalar()
    return counts.filter(F.col("approx_count") * share_denominator >= total_uses)


def approx_heavy_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter compounds with their experiment row counts."""
    return find_heavy_hitters(read_experiments(spark, data_dir))
