"""Edge cases for all operators: empty tables, nulls, duplicate rows and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from labtally.llm import queries
from labtally.llm.jaccard_join import jaccard_groups
from labtally.llm.language import identify_languages, train_language_model
from labtally.llm.licenses import scan_licenses
from labtally.llm.mixing import mix_to_targets
from labtally.llm.quality import apply_quality_rules
from labtally.llm.token_counts import count_tokens
from labtally.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_edge_case_documents,
    write_corpus,
)

ANNOTATORS = {
    "n_words": apply_quality_rules,
    "n_tokens": lambda docs: count_tokens(
        docs, get_tokenizer_path(queries.COUNTING_TOKENIZER)
    ),
    "licenses": scan_licenses,
    "rate": lambda docs: mix_to_targets(
        docs, docs.withColumn("domain", F.col("lang")), {"en": 1}
    ),
    "component_id": jaccard_groups,
    "score": lambda docs: identify_languages(docs, train_language_model(docs)),
}
PER_DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.document_token_counts,
    queries.license_findings,
    queries.mixing_rates,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.shard_assignments,
    queries.language_predictions,
]


@pytest.mark.parametrize("result", ANNOTATORS)
def test_overwrites_result_column_and_preserves_other_columns(spark, result):
    base_docs = create_edge_case_documents(spark)
    docs = base_docs.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMN_NAMES, result.upper()]}
    )
    annotated_df = ANNOTATORS[result](docs)
    assert annotated_df.select(*CONFLICTING_COLUMN_NAMES).distinct().collect() == [
        ("own",) * len(CONFLICTING_COLUMN_NAMES)
    ]
    actual, expected = (
        sorted(map(repr, map(tuple, df.select("doc_id", result).collect())))
        for df in (annotated_df, ANNOTATORS[result](base_docs))
    )
    assert actual == expected and len(actual) == base_docs.count()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    docs = create_edge_case_documents(spark).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES}
    )
    null_docs = docs.filter("doc_id IS NULL AND text IS NULL")
    tables = {"odd": docs, "nulls": null_docs, "empty": docs.limit(0)}
    return [
        (write_corpus(df, tmp_path_factory.mktemp(name)), df.count())
        for name, df in tables.items()
    ]


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_preserves_row_count(spark, folders, query):
    for data_dir, expected_count in folders:
        assert len(query(spark, data_dir).collect()) == expected_count
