"""Predict which users will lapse (churn), i.e. run no experiment in the next period.

Training labels come from the history itself: features are computed one period before its end, and
users inactive after that cutoff are labelled as lapsed. A logistic regression is then fitted on
recency and frequency features.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.conversions import parse_iso_date
from labtally.functions.times import truncate_to_day, received_before
from labtally.functions.vectors import dot
from labtally.operators.features import drop_null_users
from labtally.scratch import materialize, materialize_with_metrics
from labtally.sources.tables import read_experiments, read_users

MONTH_DAYS = 30
QUARTER_DAYS = 92


def _build_user_profiles(
    active_days: DataFrame, signups: DataFrame, as_of: date
) -> DataFrame:
    """Compute point-in-time `experiment_count` and `features` for users active before `as_of`."""
    days_ago = F.datediff(F.lit(as_of), "day")
    daily_count = F.col("count")
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    frequency = F.count("*")
    # Expected number of active days since the user's last activity, at their historical rate.
    expected_days = frequency * recency / (tenure - recency + MONTH_DAYS)
    recent_counts = [
        F.sum(F.when(days_ago <= lookback, daily_count).otherwise(0))
        for lookback in (MONTH_DAYS, QUARTER_DAYS)
    ]
    activity_features = F.array(
        *map(
            F.log1p,
            (
                F.sum(daily_count),
                frequency,
                recency,
                tenure,
                expected_days,
                *recent_counts,
            ),
        )
    )
    account_age = F.greatest(F.datediff(F.lit(as_of), "signed_up"), F.lit(0))
    account_features = F.array(
        F.log1p(account_age), F.col("signed_up").isNull().cast("double")
    )
    return (
        active_days.filter(days_ago > 0)
        .groupBy("user_id")
        .agg(
            F.sum(daily_count).alias("experiment_count"),
            activity_features.alias("activity"),
        )
        .join(signups, "user_id", "left")
        .select(
            "user_id",
            "experiment_count",
            array_to_vector(F.concat("activity", account_features)).alias("features"),
        )
    )


def predict_lapse_probabilities(
    experiments: DataFrame, users: DataFrame, as_of: date, until: date
) -> DataFrame:
    """Predict each previously active user's probability of no activity from `as_of` to `until`.

    Only rows received before `as_of` are read.
    """
    history = drop_null_users(experiments).filter(received_before(as_of.isoformat()))
    day = truncate_to_day("received_at").alias("day")
    active_days = materialize(history.groupBy("user_id", day).count())
    signups = users.groupBy("user_id").agg(
        F.min(parse_iso_date(F.col("signup_date"))).alias("signed_up")
    )

    training_cutoff = as_of - (until - as_of)
    labels = active_days.groupBy("user_id").agg(
        (F.max("day") < F.lit(training_cutoff)).cast("double").alias("label")
    )
    training_data, metrics = materialize_with_metrics(
        _build_user_profiles(active_days, signups, training_cutoff).join(
            labels, "user_id"
        ),
        users=F.count("*"),
        lapsed=F.count_if(F.col("label") == 1),
    )

    profiles = _build_user_profiles(active_days, signups, as_of)
    if 0 < metrics["lapsed"] < metrics["users"]:
        # Send only the weights to tasks; the model would include its training summary and session.
        model = LogisticRegression(regParam=1e-3, maxIter=30).fit(training_data)
        weights = F.lit(model.coefficients.toArray().tolist())
        margin = dot(vector_to_array(F.col("features")), weights) + model.intercept
        probability = 1 / (1 + F.exp(-margin))
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((metrics["lapsed"] + 1) / (metrics["users"] + 2))
    # Round to six decimals to hide floating-point noise from nondeterministic summation order.
    probability = F.round(probability, 6).alias("lapse_probability")
    return profiles.select("user_id", "experiment_count", probability)


def predict_user_lapse(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-10-01",
    until: str = "2026-01-01",
) -> DataFrame:
    """Return each user's predicted lapse probability for a quarter, with the actual outcome."""
    experiments = read_experiments(spark, data_dir)
    period = date.fromisoformat(as_of), date.fromisoformat(until)
    predictions = predict_lapse_probabilities(
        experiments, read_users(spark, data_dir), *period
    )
    active_users = (
        experiments.filter(~received_before(as_of) & received_before(until))
        .select("user_id", F.lit(False).alias("lapsed"))
        .distinct()
    )
    return (
        predictions.join(active_users, "user_id", "left")
        .fillna({"lapsed": True})
        .select("user_id", "experiment_count", "lapsed", "lapse_probability")
    )
