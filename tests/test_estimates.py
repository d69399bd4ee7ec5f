"""Test approximate aggregates against exact values computed in Python, and test user sampling."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from labtally.jobs.sampling import is_sampled, sample_user_histories
from labtally.plans import estimates
from labtally.sources.tables import read_experiments, read_inputs
from tests.comparison import get_compound_ids, rows_of
from tests.made_up import (
    make_experiment,
    create_df,
    generate_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def data_dir(request, medium_data, tmp_path_factory):
    if request.param == "ordinary":
        return medium_data
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return read_experiments(spark, data_dir).collect()


def assert_close_counts(count_pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - exact), exact) for estimate, exact in count_pairs]
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_users_per_compound(spark, data_dir, rows):
    users_by_compound = defaultdict(list)
    for row in rows:
        for compound in get_compound_ids(row) if row.user_id is not None else ():
            users_by_compound[compound].append(row.user_id)
    actual = rows_of(estimates.approx_users_per_compound(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (c, len(ids)) for c, ids in users_by_compound.items()
    )
    assert_close_counts(
        [(estimate, len(set(users_by_compound[c]))) for c, _, estimate in actual]
    )


def test_sketches_count_empty_id_and_are_accurate_at_high_cardinality(spark):
    experiments = [
        make_experiment("", "rare"),
        *(make_experiment(str(user), "common") for user in range(60_000)),
    ]
    actual = rows_of(
        estimates.estimate_users_per_compound(
            create_df(spark, "user_experiments", experiments)
        )
    )
    assert actual == [
        ("common", 60_000, pytest.approx(60_000, rel=0.04)),
        ("rare", 1, 1),
    ]


def test_active_users(spark, data_dir, rows):
    users_by_day = defaultdict(set)
    for row in rows:
        if row.user_id is not None and row.started_at is not None:
            users_by_day[row.started_at.date()].add(row.user_id)
    actual = estimates.approx_active_users(spark, data_dir).collect()
    assert sorted(row.day for row in actual) == sorted(users_by_day)
    for window_days in (1, 7, 30):
        expected_users = [
            set().union(
                *(users_by_day[r.day - timedelta(n)] for n in range(window_days))
            )
            for r in actual
        ]
        assert_close_counts(
            [
                (row[f"users_{window_days}d"], len(ids))
                for row, ids in zip(actual, expected_users)
            ]
        )


def test_run_time_quantiles(spark, data_dir, rows):
    run_times = defaultdict(list)
    for row in rows:
        for compound in (
            get_compound_ids(row) if row.experiment_run_time is not None else ()
        ):
            run_times[compound].append(row.experiment_run_time)
    actual = rows_of(estimates.approx_run_time_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (c, len(values)) for c, values in run_times.items()
    )
    for compound, count, *quantiles in actual:
        sorted_times = sorted(run_times[compound])
        tolerance = 0.01 * count + 1
        assert quantiles == sorted(quantiles)
        for value, q in zip(quantiles, estimates.QUANTILES.values()):
            min_rank = bisect_left(sorted_times, value) + 1
            max_rank = bisect_right(sorted_times, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_quantiles_preserve_precision_of_large_run_times(spark):
    experiments_df = create_df(
        spark,
        "user_experiments",
        [make_experiment(run_time=2**62 + n) for n in range(1, 101)],
    )
    expected = [("1", 100, 2**62 + 50, 2**62 + 90, 2**62 + 99)]
    assert rows_of(estimates.estimate_run_time_quantiles(experiments_df)) == expected


def test_quantiles_of_many_large_run_times_are_input_values_within_tolerance(spark):
    experiments_df = spark.range(200_000).selectExpr(
        "'1' experiment_compound_ids",
        f"{2**62} + id * 7919 % 200000 * 3 experiment_run_time",
    )
    [(_, _, *quantiles)] = estimates.estimate_run_time_quantiles(
        experiments_df
    ).collect()
    for value, q in zip(quantiles, estimates.QUANTILES.values()):
        assert divmod(value - 2**62, 3) == (pytest.approx(q * 200_000, abs=2000), 0)


def test_sample_contains_full_histories_for_ten_percent_of_users(
    spark, data_dir, rows, warehouse
):
    users, compounds, _ = (df.collect() for df in read_inputs(spark, data_dir))
    user_counts, experiment_counts = (
        Counter(row.user_id for row in t) for t in (users, rows)
    )
    compound_counts = Counter(row.compound_id for row in compounds)
    compounds_by_user = defaultdict(set)
    for row in rows:
        if row.experiment_compound_ids is not None:
            compounds_by_user[row.user_id].update(
                row.experiment_compound_ids.split(";")
            )

    actual = rows_of(sample_user_histories(spark, data_dir, warehouse))

    population = (user_counts | experiment_counts).keys() - {None}
    user_ids_df = create_df(spark, "user_id string", [(user,) for user in population])
    sampled_users = [user for (user,) in rows_of(user_ids_df.filter(is_sampled(0.1)))]
    assert (
        abs(len(sampled_users) - 0.1 * len(population))
        <= 1.5 * math.sqrt(len(population)) + 1
    )
    assert actual == [
        (
            user,
            user_counts[user],
            experiment_counts[user],
            sum(compound_counts[c] for c in compounds_by_user[user]),
        )
        for user in sampled_users
    ]
    referenced_compounds = set().union(
        *(compounds_by_user[user] for user in sampled_users)
    )
    assert warehouse.table("sample_compounds").read().count() == sum(
        compound_counts[c] for c in referenced_compounds
    )
