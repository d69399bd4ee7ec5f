from collections import Counter

from labtally.llm.quality import METRIC_COLUMNS, QualityThresholds, apply_quality_rules
from labtally.llm.queries import quality_verdicts
from labtally.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    long_text = generate_text(1, 60_000) + " " + generate_text(1, 20_000)
    texts = [*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", "a b c d e x a b c d e y"]
    texts += ["x\n\n\nx\nx ", "next\x85line", long_text]
    for row in apply_quality_rules(documents(spark, texts)).collect():
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row.text
        )


def test_query_matches_brute_force(spark, medium_data):
    texts = dict(
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    rows = quality_verdicts(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_base_rules_at_threshold_boundaries(spark):
    template = "a b c d e {} a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(2, 10),
        template.format(generate_text(3, 40)),
        template.format(generate_text(4, 39)),
    ]
    rows = apply_quality_rules(documents(spark, texts)).sort("doc_id").collect()
    assert [row.kept for row in rows] == [False, True, True, False]


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark_as_if_large,
):
    footer = "Page {} of the  SHOP " + generate_text("footer", 30)
    rows = [
        (n, f"{generate_text(n, 40)}\n{footer.format(n)}\n", "en", "shop", 0)
        for n in range(3)
    ]
    rows += [
        (3, f"{footer.format(77).lower()}\t\n{generate_text(3, 12)}", "en", "shop", 0),
        (4, f"{generate_text(4, 40)}\n{footer.format(4)}", "en", "blog", 0),
        (5, f"{generate_text(5, 40)}\n{footer.format(5)}", "en", None, 0),
    ]
    actual = (
        apply_quality_rules(table(spark_as_if_large, rows, DOCUMENTS_SCHEMA))
        .sort("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in actual] == [[1], [1], [1], [0], [], []]
    assert [row.kept for row in actual] == [True, True, True, False, True, True]
    assert (actual[0].clean_text, actual[0].n_removed_words) == (
        generate_text(0, 40) + "\n",
        35,
    )
    assert actual[4].clean_text == actual[4].text


def test_line_is_removed_only_when_both_thresholds_are_exceeded(spark):
    docs = documents(
        spark,
        [generate_text(n, 20) + "\nshared" * (n < 4) for n in range(10)],
        source=None,
    )

    def count_modified_docs(**thresholds):
        verdicts_df = apply_quality_rules(docs, limits=QualityThresholds(**thresholds))
        return verdicts_df.filter("n_removed_words > 0").count()

    assert count_modified_docs(max_line_documents=3, max_line_share=0.39) == 4
    assert count_modified_docs(max_line_documents=4, max_line_share=0.39) == 0
    assert count_modified_docs(max_line_documents=3, max_line_share=0.4) == 0


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    verdicts = apply_quality_rules(
        documents(spark, [generate_text(1, 30)] * 20)
    ).collect()
    assert [(row.kept, row.removed_lines) for row in verdicts] == [(True, [])] * 20
