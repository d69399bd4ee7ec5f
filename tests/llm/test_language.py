import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labtally.llm.language import identify_languages, train_language_model
from labtally.llm.queries import language_predictions
from labtally.sources.tables import read_table, table_path
from tests.comparison import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    get_executed_plan,
    generate_text,
    table,
)


def ngrams(text):
    padded = "  " + "".join(c.lower() if c.isalpha() else " " for c in text) + "  "
    grams = (
        padded[start : start + n] for n in (1, 2, 3) for start in range(len(padded) - 2)
    )
    return [gram for gram in grams if gram.strip()]


def test_identifies_language_of_held_out_documents(spark, medium_data):
    true_labels = dict(
        read_table(spark, medium_data, "documents").select("doc_id", "lang").collect()
    )
    rows = language_predictions(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs_df = read_table(spark, small_data, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(table_path(tmp_path, "documents"))
    before_df, after_df = (
        language_predictions(spark, data_dir) for data_dir in (small_data, tmp_path)
    )
    assert rows_of(before_df) == rows_of(after_df)


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    examples = [("ab ba", "x"), ("Abc, cab", "y"), ("bb", "y")]
    rows = [
        (1, text, lang, None, None)
        for text, lang in [*examples, ("zz", None), ("12", "z")]
    ]
    model = train_language_model(
        table(spark, rows, DOCUMENTS_SCHEMA), bucket_bits=20, smoothing=1.0
    )
    counts_by_lang = {
        "x": Counter(ngrams("ab ba")),
        "y": Counter(ngrams("Abc, cab") + ngrams("bb")),
    }
    vocabulary = counts_by_lang["x"] + counts_by_lang["y"]
    for row in identify_languages(
        documents(spark, ["a", "bab", "c b!", "AZ"]), model
    ).collect():
        grams = [gram for gram in ngrams(row.text) if gram in vocabulary]
        odds = {"x": 1, "y": 2}
        for lang, counts in counts_by_lang.items():
            odds[lang] *= math.prod(
                (counts[g] + 1) / (counts.total() + len(vocabulary)) for g in grams
            )
        coverage = len(grams) / len(ngrams(row.text))
        assert row.lang_pred == max(odds, key=odds.get)
        assert row.score == pytest.approx(
            max(odds.values()) / sum(odds.values()) * coverage, 1e-5
        )


def test_handles_edge_cases_and_scores_full_text(spark):
    rows = [(1, generate_text(1, 500, lang), lang, None, None) for lang in SYLLABLES]
    model = train_language_model(table(spark, rows, DOCUMENTS_SCHEMA))
    mostly_german = (
        generate_text(2, 20_000, "fr") + " " + generate_text(3, 80_000, "de")
    )
    texts = [None, "", "12 + 34 ###", "漢字 かな", mostly_german]
    result_df = identify_languages(documents(spark, texts), model)
    predictions = [
        (row.lang_pred, round(row.score, 1))
        for row in result_df.sort("doc_id").collect()
    ]
    assert predictions == [("und", 0), ("und", 0), ("und", 0), ("de", 0), ("de", 1)]
    assert (
        get_executed_plan(result_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    result_df = identify_languages(documents(spark, ["words"]), model)
    assert rows_of(result_df.select("lang_pred", "score")) == [("und", 0.0)]
