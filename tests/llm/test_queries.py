"""Tests for the corpus queries' physical plans and command-line interface."""

import re

import pytest

from labtally.llm import queries
from labtally.llm.__main__ import main
from tests.events import recorded_events

BUILT_IN_FUNCTIONS_ONLY = [
    queries.quality_verdicts,
    queries.license_findings,
    queries.url_verdicts,
    queries.mixing_rates,
    queries.shard_assignments,
]


@pytest.mark.parametrize("query", BUILT_IN_FUNCTIONS_ONLY)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark_as_if_large, small_data, tmp_path, query
):
    with recorded_events(spark_as_if_large, tmp_path) as events:
        query(spark_as_if_large, small_data).write.parquet(str(tmp_path / "result"))
    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    assert "Scan parquet" in plans
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


def test_cli_writes_query_result(spark, small_data, tmp_path):
    main(
        [
            "language_predictions",
            f"--data={small_data}",
            f"--output={tmp_path / 'result'}",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 200
