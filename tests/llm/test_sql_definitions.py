"""Check that the corpus queries match their brute-force SQL under repeated worker failures."""

import pytest

from labtally.llm import queries
from tests.comparison import assert_tables_equal, run_sql
from tests.faults import losing_workers

# The last two SQL statements return only the columns that do not depend on templates or mined rules.
QUERIES_WITH_SQL = {
    "quality_verdicts": queries.quality_verdicts,
    "nearest_vectors": queries.nearest_vectors,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "license_names": queries.license_findings,
    "curated_url_rules": queries.url_verdicts,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_under_worker_failures(spark, medium_data, name):
    expected = run_sql(queries.load_corpus_sql(name), medium_data)
    with losing_workers(spark):
        actual = (
            QUERIES_WITH_SQL[name](spark, medium_data)
            .select(*expected.column_names)
            .toArrow()
        )
    assert_tables_equal(actual, expected)
