"""Rows with only known user and compound IDs are validated without being shuffled."""

from collections import Counter

from labtally.streaming.intake import validate_experiments
from tests.made_up import make_experiment, create_df


def test_only_distinct_ids_and_invalid_rows_are_shuffled(busy_lab, shuffled_by):
    users, compounds, experiments = busy_lab
    invalid_rows = [
        make_experiment("x"),
        make_experiment(None),
        make_experiment("1", None),
        make_experiment("1", "x;;x;1"),
    ]
    experiments, results = (
        experiments.union(
            create_df(experiments.sparkSession, "user_experiments", invalid_rows)
        ),
        [],
    )
    metrics = shuffled_by(
        lambda: results.extend(
            validate_experiments(experiments, users, compounds).collect()
        )
    )
    assert Counter(row[4:] for row in results) == {
        (0, "accepted"): 6000,
        (0, "unknown_user"): 1,
        (0, "missing_user"): 1,
        (0, "missing_list"): 1,
        (2, "unknown_compound"): 1,
    }
    assert metrics.rows < 3000
