"""Each backfitting iteration shuffles effects rather than experiments."""

from labtally.models.run_time import fit_run_time_model


def test_fitting_shuffles_experiments_once(busy_lab, shuffled_by):
    _, compounds, experiments = busy_lab
    assert shuffled_by(lambda: fit_run_time_model(experiments, compounds)).rows < 18_000
