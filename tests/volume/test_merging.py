"""An upsert returns unmatched target rows without shuffling them."""

from collections import Counter

from labtally.jobs.ingest import upsert_experiments
from labtally.sources.feeds import EXPERIMENT_FEED
from tests.made_up import START, make_experiment, write_tables


def test_unmatched_rows_are_marked_kept_without_shuffle(
    spark_as_if_large, shuffled_by, tmp_path
):
    lines = [
        ",\t".join(EXPERIMENT_FEED.columns),
        "0\t1\t1\t10",
        "1\t1\t1\t11",
        "new\t1\t1\t10",
    ]
    tables = {
        "user_experiments": [
            make_experiment(experiment_id=str(n)) for n in range(3000)
        ],
        "experiment_lines": [
            ("a.csv", n, line, START) for n, line in enumerate(lines, start=1)
        ],
    }
    merged_df = upsert_experiments(spark_as_if_large, write_tables(tmp_path, tables))
    results = []
    assert shuffled_by(lambda: results.extend(merged_df.collect())).rows < 100
    action_counts = Counter(row.action for row in results)
    assert action_counts == {"kept": 2998, "unchanged": 1, "updated": 1, "inserted": 1}
