import re

import pytest

from labtally.llm.licenses import NOTICE_TEMPLATES, LicenseTemplate, scan_licenses
from labtally.llm.queries import license_findings
from labtally.sources.tables import read_table, table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, generate_text

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def collect_license_spans(spark, texts, *args, **kwargs):
    rows = (
        scan_licenses(documents(spark, texts), *args, **kwargs).sort("doc_id").collect()
    )
    return [
        [(*span[:3], round(span.score, 2)) for span in row.licenses] for row in rows
    ]


def test_common_license_names_match_brute_force(spark, medium_data, tmp_path):
    # Synthetic license lines.
    license_edge_cases = [
        "CC-BY cc_by\ncc.by cc cc by by",
        "gnu general public gnu GENERAL public license",
        "gnu general public x general public license",
        "MIT licenses, submit license, mit\u00a0license, mİt license",
        f"{generate_text(1, 50_000)} Apache License",
    ]
    corpus_texts = [
        row.text for row in read_table(spark, medium_data, "documents").collect()
    ]
    texts = EDGE_CASE_TEXTS + license_edge_cases + corpus_texts
    documents(spark, texts).write.parquet(table_path(tmp_path, "documents"))
    rows = license_findings(spark, tmp_path).sort("doc_id").collect()
    assert [tuple(row[1:6]) for row in rows] == list(map(brute_force, texts))
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)


def test_merges_nearby_alignment_diagonals_into_one_verified_span(spark):
    words = [f"w{i}" for i in range(20)]
    word_lists = [
        ["x", *words],
        words[:10] + ["x", "y"] + words[10:],
        words[:8] + words[10:],
        words[:10] + ["x"] * 6 + words[10:],
        words[10:] + words[:10],
        words[:13],
        words + words,
    ]
    assert collect_license_spans(
        spark, list(map(" ".join, word_lists)), [LicenseTemplate("t", " ".join(words))]
    ) == [
        [(1, 20, "t", 1.0)],
        [(0, 21, "t", 0.91)],
        [(0, 17, "t", 0.9)],
        [],
        [],
        [],
        [(0, 19, "t", 1.0), (20, 39, "t", 1.0)],
    ]


def test_detects_reworded_notice(spark):
    notice = next(
        template.text for template in NOTICE_TEMPLATES if template.label == "mit-notice"
    )
    reworded = notice.replace("any person", "anybody").replace(" ", "\n * ").upper()
    [[(first_word, _, label, score)]] = collect_license_spans(
        spark, [f"{generate_text(1, 100)} {reworded}"]
    )
    assert (first_word, label) == (100, "mit-notice") and 0.9 < score < 1


def test_rejects_templates_without_words(spark):
    with pytest.raises(ValueError, match="need a word"):
        collect_license_spans(spark, ["a"], [LicenseTemplate("t", "...")])
