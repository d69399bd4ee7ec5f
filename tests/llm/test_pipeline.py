from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import (
    DOCUMENT_COLUMNS,
    STAGES,
    build_training_set,
    main,
    remove_unknown_languages,
    run,
)
from labtally.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from labtally.llm.tokenizing import load_tokenizer, get_tokenizer_path
from labtally.scratch import materialize
from labtally.sources.tables import table_path
from tests.comparison import rows_of
from tests.faults import stopped_before_commit
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    create_edge_case_documents,
    generate_text,
    table,
    write_corpus,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    languages = ["en"] * 7 + ["de", "fr", "es"]
    texts = {n: generate_text(n, 120, languages[n % 10]) for n in range(300)}
    rows = [
        (n, f"{text}\nAll about us", languages[n % 10], "s", 0)
        for n, text in texts.items()
    ]
    rejects_by_stage = [
        {300: "too short", 301: "over and over again and " * 20, 302: None},
        {
            303: " ".join(map(str, range(50))),
            304: " ".join(map(chr, range(0x4E00, 0x4E40))),
        },
        {305: texts[0].upper(), 306: apply_random_edits(texts[7], 1, 1)},
    ]
    rows += [
        (n, text, None, "t", 0)
        for rejects in rejects_by_stage
        for n, text in rejects.items()
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    data_dir = write_corpus(docs, tmp_path)
    expected_ids = {row[0] for row in rows}
    for (_, stage), rejects in zip(STAGES, rejects_by_stage):
        docs, expected_ids = materialize(
            stage(spark, docs, data_dir)
        ), expected_ids - set(rejects)
        assert sorted(row.doc_id for row in docs.collect()) == sorted(expected_ids)
    cleaned = {(row.text, row.n_chars) for row in docs.collect()}
    assert cleaned == {(text, len(text)) for text in texts.values()}

    mixed_rows = STAGES[3][1](spark, docs, data_dir).collect()
    assert sum(row.lang != "en" for row in mixed_rows) >= 80
    assert sum(row.lang == "en" for row in mixed_rows) == pytest.approx(
        0.5 * 0.75 * 300, rel=0.2
    )
    packed_ids = [row.doc_id for row in run(spark, data_dir).collect()]
    assert sorted(packed_ids) == sorted({row.doc_id for row in mixed_rows})


@pytest.mark.parametrize("name, stage", STAGES)
@pytest.mark.parametrize("rows", [0, 100])
def test_stage_handles_edge_case_and_empty_tables(spark, tmp_path, name, stage, rows):
    extra_columns = {
        column: F.lit("own")
        for column in [*CONFLICTING_COLUMN_NAMES, "kept", "score", "copies", "start"]
    }
    docs = materialize(
        create_edge_case_documents(spark).withColumns(extra_columns).limit(rows)
    )
    result_df = stage(spark, docs, write_corpus(docs, tmp_path))
    assert bool(result_df.collect()) == bool(rows)
    assert (
        name == "packing" or result_df.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "123"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert [
        row.text for row in remove_unknown_languages(spark, docs, "").collect()
    ] == ["words"]


def test_language_filter_drops_mislabelled_unknown_languages(spark):
    # Synthetic sequences of Han and Cyrillic characters, mislabelled as English.
    han, cyrillic = (
        " ".join(map(chr, range(start, start + 32))) for start in (0x4E00, 0x430)
    )
    docs = documents(
        spark, [*(generate_text(seed, 120) for seed in range(20)), han, han, cyrillic]
    )
    actual = remove_unknown_languages(spark, docs, "").collect()
    assert sorted(row.doc_id for row in actual) == list(range(20))


def test_single_example_of_a_language_is_retained_and_used_for_prediction(spark):
    rows = [(doc_id, generate_text(doc_id, 120), "en", "s", 0) for doc_id in range(20)]
    rows += [
        (20, generate_text(1, 500, "de"), "de", "s", 0),
        (21, generate_text(2, 120, "de"), None, "s", 0),
    ]
    rows += [(22, "12 + 34", "fr", "s", 0), (23, None, "en", "s", 0)]
    actual = remove_unknown_languages(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), ""
    ).collect()
    assert sorted((row.doc_id, row.lang) for row in actual) == [
        *enumerate(["en"] * 20 + ["de"] * 2)
    ]


def test_interrupted_build_resumes_and_writes_expected_token_ids(
    spark, tmp_path, monkeypatch, capsys
):
    texts = [generate_text(seed, 300) for seed in range(30)]
    docs = documents(
        spark, [*texts, "too short", " ".join(map(str, range(50))), texts[0]]
    )
    data_dir = write_corpus(docs, tmp_path)
    output_dir = str(tmp_path / "output")
    with stopped_before_commit("language_id"):
        build_training_set(spark, data_dir, output_dir)
    monkeypatch.delattr("corpus_pipeline.apply_quality_rules")
    main([f"--data={data_dir}", f"--output={output_dir}"])
    sequences = spark.read.parquet(capsys.readouterr().out.split()[-1]).collect()

    tables = build_training_set(spark, data_dir, output_dir)
    tokenizer = load_tokenizer(
        Path(get_tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    expected = {
        row.doc_id: [
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        for row in tables.table("domain_mixing").read().collect()
    }
    assert expected and expected == {
        doc_id: row.input_ids[start:end]
        for row in sequences
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, row.n_tokens])
        )
    }
    step_counts_df = tables.table("attrition").read().groupBy("step").sum("documents")
    assert rows_of(step_counts_df) == list(enumerate([33, 32, 31, 30, len(expected)]))

    docs.write.mode("append").parquet(table_path(data_dir, "documents"))
    with pytest.raises(ValueError, match="other input files"):
        build_training_set(spark, data_dir, output_dir)
