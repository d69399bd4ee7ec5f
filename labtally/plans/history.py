"""Point-in-time user features and activity over time.

No window function here runs over a user's raw rows. Rows are either pre-aggregated by day or month,
which bounds the window partition size, or split into slices by `add_prefix_sums`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.functions.conversions import parse_iso_date
from labtally.functions.emails import domain
from labtally.functions.lists import hash_list
from labtally.functions.run_times import (
    TOTAL_COLUMNS,
    mean_run_time,
    aggregate_run_totals,
)
from labtally.functions.times import truncate_to_day, truncate_to_month
from labtally.operators.features import user_figures, drop_null_users
from labtally.operators.joins import HotKeys, lookup_join, sparse_join
from labtally.operators.ordering import add_prefix_sums
from labtally.operators.usage import explode_compound_uses, filter_dated_experiments
from labtally.scratch import materialize
from labtally.sources.tables import read_experiments, read_users


def compute_month_end_features(experiments: DataFrame) -> DataFrame:
    """Compute each user's cumulative features as of the end of every month they were active."""
    dated = filter_dated_experiments(experiments).withColumn(
        "month", truncate_to_month("started_at")
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    cumulative_uses = F.sum("count").over(
        Window.partitionBy("user_id", "compound_id").orderBy("month")
    )
    # Cumulative counts never decrease, so the top compound at month end is the one with the highest
    # count seen so far, and a compound only needs rows for the months in which it was used.
    monthly_top = (
        explode_compound_uses(dated, "user_id", "month")
        .groupBy("user_id", "compound_id", "month")
        .count()
        .withColumn("negated_uses", -cumulative_uses)
        .groupBy("user_id", "month")
        .agg(F.min(F.struct("negated_uses", "compound_id")).alias("best"))
    )
    return (
        dated.groupBy("user_id", "month")
        .agg(*aggregate_run_totals())
        .join(monthly_top, ["user_id", "month"], "left")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in TOTAL_COLUMNS}
        )
        .withColumn("best", F.min("best").over(cumulative_window))
        .transform(user_figures)
        .withColumn("compound_id", F.col("best.compound_id"))
        .withColumn("use_count", F.zeroifnull(-F.col("best.negated_uses")))
        .drop("best")
    )


def compute_rolling_features(
    experiments: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute each user's metrics over the `window_days` days ending on each day they were active.

    Metrics are running sums of deltas: a value is added on its date and subtracted `window_days`
    later. A compound reused before it expires stays in the window and is counted once.
    """
    dated = filter_dated_experiments(experiments).withColumn(
        "day", truncate_to_day("started_at")
    )
    sign = F.col("sign")
    delta_day = (
        F.when(sign > 0, F.col("day"))
        .otherwise(F.date_add("day", window_days))
        .alias("day")
    )
    exploded_signs = F.explode(F.lit([1, -1]))

    total_deltas = (
        dated.groupBy("user_id", "day")
        .agg(*aggregate_run_totals())
        .withColumn("sign", exploded_signs)
        .select(
            "user_id",
            delta_day,
            (sign > 0).alias("active"),
            *[(F.col(name) * sign).alias(name) for name in TOTAL_COLUMNS],
        )
    )
    compound_window = Window.partitionBy("user_id", "compound_id").orderBy("day")
    adjacent_use = F.when(sign > 0, F.col("previous_use")).otherwise(F.col("next_use"))
    compound_deltas = (
        explode_compound_uses(dated, "user_id", "day")
        .distinct()
        .withColumn("previous_use", F.lag("day").over(compound_window))
        .withColumn("next_use", F.lead("day").over(compound_window))
        .withColumn("sign", exploded_signs)
        .filter(
            adjacent_use.isNull()
            | (F.abs(F.datediff(adjacent_use, "day")) > window_days)
        )
        .select("user_id", delta_day, sign.alias("compound_count"))
    )

    metric_cols = (*TOTAL_COLUMNS, "compound_count")
    cumulative_window = Window.partitionBy("user_id").orderBy("day")
    return (
        total_deltas.unionByName(compound_deltas, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.max("active").alias("active"),
            *[F.sum(name).alias(name) for name in metric_cols],
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in metric_cols}
        )
        .filter("active")
        .select(
            "user_id",
            "day",
            "experiment_count",
            mean_run_time().alias("avg_experiment_run_time"),
            F.zeroifnull("compound_count").alias("compound_count"),
        )
    )


def rolling_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rolling 30-day experiment count, mean run time and distinct compounds."""
    return compute_rolling_features(read_experiments(spark, data_dir))


def compute_point_in_time_features(experiments: DataFrame) -> DataFrame:
    """Return each dated experiment with its user's metrics over all strictly earlier experiments.

    `new_compounds` counts the row's compounds that the user had not used before.
    """
    time_key = ["user_id", "started_at"]
    dated = filter_dated_experiments(experiments).withColumn("list", hash_list())

    first_uses = materialize(
        explode_compound_uses(dated, *time_key)
        .groupBy("user_id", "compound_id")
        .agg(F.min("started_at").alias("started_at"))
    )
    snapshots = (
        dated.groupBy(*time_key)
        .agg(*aggregate_run_totals())
        .join(
            first_uses.groupBy(*time_key).agg(F.count("*").alias("compounds")),
            time_key,
            "left",
        )
        .fillna({"compounds": 0})
    )
    snapshots = materialize(
        add_prefix_sums(
            snapshots, ["user_id"], "started_at", [*TOTAL_COLUMNS, "compounds"]
        ).select(
            *time_key,
            F.col("prior_experiment_count").alias("prior_count"),
            mean_run_time("prior_").alias("prior_avg_run_time"),
            "prior_compounds",
            "compounds",
            ((F.col("experiment_count") > 1) & (F.col("compounds") > 0)).alias(
                "shared"
            ),
        )
    )

    # A row with a unique user and start time accounts for all compounds first used at that time.
    # Per-list counts are only needed when several rows share that key.
    shared_keys = materialize(snapshots.filter("shared").select(*time_key))
    tied_experiments = sparse_join(dated, shared_keys, time_key, "semi")
    tied_uses = materialize(
        explode_compound_uses(tied_experiments, *time_key, "list").distinct()
    )
    new_counts_by_list = materialize(
        sparse_join(first_uses, tied_uses, first_uses.columns, join=DataFrame.join)
        .groupBy(*time_key, "list")
        .agg(F.count("*").alias("own_compounds"))
    )
    new_compounds = F.when(F.col("shared"), F.zeroifnull("own_compounds"))
    with_new_counts = sparse_join(
        dated.select("experiment_id", *time_key, "list"),
        new_counts_by_list,
        [*time_key, "list"],
        "left",
    )
    return lookup_join(
        with_new_counts, snapshots, time_key, hot=HotKeys(dated, *time_key)
    ).select(
        "experiment_id",
        *time_key,
        "prior_count",
        "prior_avg_run_time",
        "prior_compounds",
        new_compounds.otherwise(F.col("compounds")).alias("new_compounds"),
    )


def running_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment with its user's features as of just before it started."""
    return compute_point_in_time_features(read_experiments(spark, data_dir))


def compute_cohort_activity(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count active users per signup cohort and number of months since signup.

    A user's cohort is the month of their earliest valid signup date.
    """
    cohorts = materialize(
        drop_null_users(users)
        .groupBy("user_id")
        .agg(
            F.trunc(F.min(parse_iso_date(F.col("signup_date"))), "month").alias(
                "cohort"
            )
        )
        .dropna(subset="cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return (
        filter_dated_experiments(experiments)
        .groupBy("user_id", truncate_to_month("started_at").alias("month"))
        .count()
        .join(cohorts, "user_id")
        .withColumn("month_offset", F.months_between("month", "cohort").cast("int"))
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort", "month_offset")
        .agg(
            F.count("*").alias("active_users"), F.sum("count").alias("experiment_count")
        )
        .join(cohort_sizes, "cohort")
        .select(
            "cohort", "month_offset", "cohort_size", "active_users", "experiment_count"
        )
        .withColumn("active_share", F.col("active_users") / F.col("cohort_size"))
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active users for each signup cohort."""
    return compute_cohort_activity(
        read_users(spark, data_dir), read_experiments(spark, data_dir)
    )


def aggregate_usage_by_institute(users: DataFrame, experiments: DataFrame) -> DataFrame:
    """Aggregate usage by institute and month received; `all` marks subtotals and the grand total.

    A user's institute is their lexicographically smallest email domain, or `unknown` if none.
    """
    institutes = users.groupBy("user_id").agg(
        F.min(domain(F.col("email"))).alias("institute")
    )
    grouping_levels = F.lit(["institute_month", "institute", "month", "total"])
    return (
        experiments.groupBy("user_id", truncate_to_month("received_at").alias("month"))
        .agg(*aggregate_run_totals())
        .withColumn("month", F.date_format("month", "yyyy-MM"))
        .join(institutes, "user_id", "left")
        .fillna({"institute": "unknown"})
        .cube("institute", "month")
        .agg(
            grouping_levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("experiment_count").alias("experiment_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("run_time_sum").try_cast("bigint").alias("total_run_time"),
        )
        .fillna("all", subset=["institute", "month"])
        .select(
            "level",
            "institute",
            "month",
            "experiment_count",
            "user_count",
            "total_run_time",
        )
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up experiments, users and run time by institute and month, with subtotals and total."""
    return aggregate_usage_by_institute(
        read_users(spark, data_dir), read_experiments(spark, data_dir)
    )
