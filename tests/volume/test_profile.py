"""Task count scales with column cardinality, keeping task size bounded."""

from labtally.plans.quality import profile_columns


def test_column_profiling_has_bounded_task_size(busy_lab, shuffled_by, monkeypatch):
    monkeypatch.setattr("labtally.operators.task_size.TASK_BYTES", 32 << 10)
    ids_df = busy_lab.experiments.select("experiment_id")
    original_conf = ids_df.sparkSession.conf.getAll
    results = []
    metrics = shuffled_by(
        lambda: results.extend(profile_columns({"runs": ids_df}).collect())
    )
    assert [row.distinct_count for row in results] == [6000]
    assert metrics.most_rows_in_a_task < 750
    assert ids_df.sparkSession.conf.getAll == original_conf
