"""Task count scales with the number of compound lists, keeping task size bounded."""

from labtally.plans.compounds import group_isomers


def test_isomer_join_has_bounded_task_size(busy_lab, shuffled_by, monkeypatch):
    monkeypatch.setattr("labtally.operators.task_size.TASK_BYTES", 32 << 10)
    (_, compounds, experiments), results = busy_lab, []
    metrics = shuffled_by(
        lambda: results.extend(group_isomers(experiments, compounds).collect())
    )
    assert [row.compound_count for row in results] == [2] * 30
    assert metrics.most_rows_in_a_task < 4000
