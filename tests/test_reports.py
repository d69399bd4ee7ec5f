"""Boundary tests for the reports, with manually calculated expected results."""

from string import ascii_lowercase, ascii_uppercase

from labtally.plans.compounds import build_element_profiles
from labtally.plans.history import (
    compute_point_in_time_features,
    compute_rolling_features,
    aggregate_usage_by_institute,
)
from labtally.plans.quality import summarize_arrival_delays, find_run_time_outliers
from tests.comparison import rows_of
from tests.made_up import make_experiment, create_df

MINUTES_PER_DAY = 24 * 60


def experiments(spark, *rows):
    return create_df(spark, "user_experiments", rows)


def test_point_in_time_features_exclude_rows_with_same_start_time(spark):
    df = experiments(
        spark,
        make_experiment("u", "1;2", 10, "first", started=0),
        *[make_experiment("u", "2;3;4", 20, "tied twice", started=1)] * 2,
        make_experiment("u", "4;5;5;6;", None, "tied", started=1),
        make_experiment("u", None, 30, "tied without list", started=1),
        make_experiment("u", "1;7", 99, "last", started=2),
    )
    assert rows_of(
        compute_point_in_time_features(df).drop("user_id", "started_at")
    ) == [
        ("first", 0, None, 0, 2),
        ("last", 5, 20.0, 6, 1),
        ("tied", 1, 10.0, 2, 3),
        *[("tied twice", 1, 10.0, 2, 2)] * 2,
        ("tied without list", 1, 10.0, 2, 0),
    ]


def test_rolling_window_spans_thirty_days(spark):
    compounds_by_day = {0: "a;b", 29: "c", 30: "a", 61: "a"}
    rows = [
        make_experiment(compounds=ids, started=day * MINUTES_PER_DAY)
        for day, ids in compounds_by_day.items()
    ]
    actual = rows_of(compute_rolling_features(experiments(spark, *rows)))
    assert [(row[2], row[4]) for row in actual] == [(1, 2), (2, 3), (2, 2), (1, 1)]


def test_delay_of_exactly_one_day_is_not_late(spark):
    rows = [
        make_experiment(received=delay)
        for delay in (
            -1,
            0,
            MINUTES_PER_DAY,
            MINUTES_PER_DAY + 1,
            7 * MINUTES_PER_DAY + 1,
        )
    ]
    assert rows_of(summarize_arrival_delays(experiments(spark, *rows)).drop("day")) == [
        (5, 1, 2, 1, 604_860)
    ]


def test_only_run_times_strictly_outside_iqr_bounds_are_outliers(spark):
    run_times = [-(2**63), -21, -20, *[10] * 10, *[20] * 10, 50, 51, 2**63 - 1]
    outliers_df = find_run_time_outliers(
        experiments(spark, *(make_experiment(run_time=t) for t in run_times))
    )
    assert [row[2] for row in rows_of(outliers_df)] == [-(2**63), -21, 51, 2**63 - 1]


def test_bigint_overflow_nulls_only_the_affected_total(spark):
    df = experiments(
        spark,
        *[make_experiment(run_time=2**63 - 1)] * 2,
        make_experiment(received=40 * MINUTES_PER_DAY),
    )
    monthly_df = aggregate_usage_by_institute(
        create_df(spark, "lab_users", []), df
    ).filter("level = 'month'")
    assert rows_of(monthly_df.select("month", "total_run_time")) == [
        ("2025-03", None),
        ("2025-04", 10),
    ]


def test_every_possible_element_symbol_is_profiled_separately(spark):
    symbols = [
        first + second for first in ascii_uppercase for second in ("", *ascii_lowercase)
    ]
    compounds_df = create_df(
        spark, "compounds", [(n, None, "".join(symbols[:: int(n)])) for n in "13"]
    )
    experiments_df = experiments(
        spark, make_experiment(compounds="1;3"), make_experiment(compounds="3")
    )
    expected = [(s, *((2, 2, 3) if s in symbols[::3] else (1, 1, 1))) for s in symbols]
    assert (
        rows_of(build_element_profiles(experiments_df, compounds_df).drop("user_id"))
        == expected
    )
