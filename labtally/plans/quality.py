"""Data quality checks that diagnose missing, null or duplicated feature rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.conversions import (
    is_malformed_date,
    is_malformed_integer,
    to_integer,
)
from labtally.functions.evaluation import prevent_pushdown
from labtally.functions.lists import parse_compound_set, concat_sorted, tokens
from labtally.functions.times import truncate_to_day, seconds_between
from labtally.operators.features import (
    PickPolicy,
    build_activity_from_experiments,
    drop_null_users,
)
from labtally.operators.joins import lookup_join, anti_join
from labtally.operators.quantiles import compute_quartiles
from labtally.operators.task_size import small_tasks
from labtally.scratch import materialize
from labtally.sources.tables import INPUT_TABLES, Inputs, read_experiments, read_inputs

SECONDS_PER_DAY = 86_400


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _drop_arrival_timestamps(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the input tables by name, without the timestamp columns added at ingestion."""
    return {
        name: df.drop("started_at", "received_at")
        for name, df in zip(INPUT_TABLES, inputs)
    }


def find_orphan_keys(
    inputs: Inputs, policy: PickPolicy = PickPolicy.COMPATIBLE
) -> DataFrame:
    """Return one row per feature row that would have a missing key, with the reason.

    The reason is `unpicked_compound`, `idle_user`, or `no_compound_list` (none of the user's
    experiments has a compound list).
    """
    users, compounds, experiments = inputs
    activity = materialize(
        build_activity_from_experiments(experiments, policy).select(
            "user_id", "compound_id"
        )
    )
    pick_counts = activity.groupBy("user_id").agg(F.count("compound_id").alias("picks"))
    all_users = _union_by_name(
        [
            lookup_join(
                users.select("user_id", "name"), pick_counts, "user_id", "left"
            ),
            anti_join(pick_counts, users, "user_id"),
        ]
    )
    reason = F.when(F.col("picks").isNull(), "idle_user").otherwise("no_compound_list")
    orphan_users = all_users.filter(F.zeroifnull("picks") == 0).withColumn(
        "reason", reason
    )
    orphan_compounds = anti_join(compounds, activity, "compound_id").withColumns(
        {"reason": F.lit("unpicked_compound"), "name": F.col("compound_name")}
    )
    return _union_by_name([orphan_users, orphan_compounds]).select(
        "reason", "user_id", "compound_id", "name"
    )


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users and compounds whose feature rows have a missing key and fail a strict run."""
    return find_orphan_keys(read_inputs(spark, data_dir))


def _extract_id_occurrences(inputs: Inputs) -> DataFrame:
    """Return every occurrence of a user or compound ID as (kind, source, value)."""
    users, compounds, experiments = inputs
    id_sources = [
        ("user", "lab_users.user_id", users, F.col("user_id")),
        ("user", "user_experiments.user_id", experiments, F.col("user_id")),
        ("compound", "compounds.compound_id", compounds, F.col("compound_id")),
        (
            "compound",
            "user_experiments.experiment_compound_ids",
            experiments,
            F.explode(tokens()),
        ),
    ]
    return _union_by_name(
        df.select(
            F.lit(kind).alias("kind"),
            F.lit(source).alias("source"),
            value.alias("value"),
        )
        for kind, source, df, value in id_sources
    )


def count_malformed_values(inputs: Inputs) -> DataFrame:
    """Count the `occurrences` of each malformed value per source column."""
    value = F.col("value")
    malformed_ids = _extract_id_occurrences(inputs).filter(is_malformed_integer(value))
    signup_dates = inputs.users.select(
        F.lit("lab_users.signup_date").alias("source"),
        F.col("signup_date").alias("value"),
    )
    return (
        _union_by_name([malformed_ids, signup_dates.filter(is_malformed_date(value))])
        .groupBy("source", "value")
        .agg(F.count("*").alias("occurrences"))
    )


def check_malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input IDs and signup dates that would fail the final type conversions."""
    return count_malformed_values(read_inputs(spark, data_dir))


def find_id_format_collisions(inputs: Inputs) -> DataFrame:
    """Find numeric IDs with multiple string representations, pipe-delimited in `spellings`."""
    return (
        _extract_id_occurrences(inputs)
        .groupBy("kind", "value")
        .count()
        .withColumn("id", prevent_pushdown(to_integer(F.col("value"))))
        .dropna(subset="id")
        .groupBy("kind", "id")
        .agg(
            F.count("*").alias("spelling_count"),
            concat_sorted("value", "|").alias("spellings"),
            F.sum("count").alias("occurrences"),
        )
        .filter(F.col("spelling_count") > 1)
    )


def key_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs like `7` and `007` that differ as join keys but are stored as the same number."""
    return find_id_format_collisions(read_inputs(spark, data_dir))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute one row of exact statistics per column in a single pass over each table."""

    def unpivot(df: DataFrame) -> DataFrame:
        string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
        # Add a zero-weight row per column so that empty tables still appear in the profile.
        column_names = F.explode(F.lit(df.columns)).alias("column_name")
        return _union_by_name(
            [
                string_df.unpivot([], None, "column_name", "value").withColumn(
                    "weight", F.lit(1)
                ),
                df.sparkSession.range(0, 1, 1, 1).select(
                    column_names, F.lit(0).alias("weight")
                ),
            ]
        )

    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("negated"), value))
    )
    profile = (
        _union_by_name(
            unpivot(df).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("weight").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["negated"]).alias("top_count"),
        )
    )
    with small_tasks(*tables.values()):
        return materialize(profile)


def profile_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, empty and distinct counts, maximum length and top value per input column."""
    return profile_columns(_drop_arrival_timestamps(read_inputs(spark, data_dir)))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate non-null keys. A `version_count` of 1 means the rows are exact duplicates."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, which fan out feature rows or inflate counts, and any conflicts."""
    return _union_by_name(
        find_duplicate_keys(df, df.columns[0]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in _drop_arrival_timestamps(read_inputs(spark, data_dir)).items()
    )


def find_unregistered_ids(inputs: Inputs) -> DataFrame:
    """Return the experiment count and first and last arrival times per unregistered ID."""

    def find_unmatched(
        kind: str, df: DataFrame, id_col: Column, dimension: DataFrame
    ) -> DataFrame:
        references = (
            df.select(id_col.alias("id"), "received_at")
            .groupBy("id")
            .agg(
                F.count("*").alias("experiment_count"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        known_ids = dimension.select(F.col(f"{kind}_id").alias("id")).distinct()
        return references.join(known_ids, "id", "anti").select(
            F.lit(kind).alias("kind"), "*"
        )

    users, compounds, experiments = inputs
    return find_unmatched(
        "user", drop_null_users(experiments), F.col("user_id"), users
    ).union(
        find_unmatched(
            "compound", experiments, F.explode(parse_compound_set()), compounds
        )
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs referenced by experiments but missing from the users or compounds table."""
    return find_unregistered_ids(read_inputs(spark, data_dir))


def summarize_arrival_delays(experiments: DataFrame) -> DataFrame:
    """Count rows that arrived early, over a day late and over a week late, per start day."""
    delay_seconds = F.floor(
        seconds_between(F.col("started_at"), F.col("received_at"))
    ).cast("bigint")
    delay = F.col("delay")
    return (
        experiments.dropna(subset="started_at")
        .select(
            truncate_to_day("started_at").alias("day"), delay_seconds.alias("delay")
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay < 0).alias("early_rows"),
            F.count_if(delay > SECONDS_PER_DAY).alias("late_1d"),
            F.count_if(delay > 7 * SECONDS_PER_DAY).alias("late_7d"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily experiment arrival delays, which show when a day's features are complete."""
    return summarize_arrival_delays(read_experiments(spark, data_dir))


def find_run_time_outliers(
    experiments: DataFrame, min_runs: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Find run times more than `iqr_multiplier` IQRs outside their user's exact quartiles."""
    run_time = F.col("experiment_run_time")
    runs = experiments.select("experiment_id", "user_id", run_time)
    runs = runs.dropna(subset=["user_id", "experiment_run_time"])
    user_quartiles = compute_quartiles(runs, "user_id", "experiment_run_time")
    q1, q3 = F.col("q1"), F.col("q3")
    bounds = user_quartiles.filter(F.col("value_count") >= min_runs).select(
        "user_id",
        q1.cast("double"),
        q3.cast("double"),
        # A bound that overflows bigint becomes null, which is safe as no run time can cross it.
        F.ceil(q1 - (q3 - q1) * iqr_multiplier).try_cast("bigint").alias("lowest"),
        F.floor(q3 + (q3 - q1) * iqr_multiplier).try_cast("bigint").alias("highest"),
    )
    return (
        lookup_join(runs, materialize(bounds), "user_id")
        .filter((run_time < F.col("lowest")) | (run_time > F.col("highest")))
        .select(*runs.columns, "q1", "q3")
    )


def run_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier run times that distort a user's mean, based on per-user quartiles."""
    return find_run_time_outliers(read_experiments(spark, data_dir))
