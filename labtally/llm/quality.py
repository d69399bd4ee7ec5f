"""Quality rules for repetition within a document and boilerplate lines across a host's documents.

Only built-in DataFrame functions are used. Lines are shuffled as hashes, so the full text is
shuffled at most once, and only if the cleaned text is selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.frames import (
    WORD_PATTERN,
    join_annotations,
    document_key,
    let,
    null_to_empty,
    word_count,
    extract_words,
)
from labtally.operators.joins import lookup_join
from labtally.scratch import keeps_only_result, materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents and
    in more than `max_line_share` of them. A document is rejected if removing boilerplate leaves
    fewer than `min_words` words, or less than `min_kept_percent` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 3
    max_line_share: float = 0.005
    min_kept_percent: int = 30


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, strip per-host boilerplate lines, and flag the documents to keep.

    Adds `METRIC_COLUMNS` for the original text, `base_failed` (too short or too repetitive),
    `removed_lines` (zero-based line numbers), `n_removed_words`, `clean_text` and `kept`.

    Identical texts and duplicate rows count as one document, so duplication alone never turns a
    text into boilerplate. Null hosts are grouped together. A null or empty text has no words, fails
    the base rules and passes through to `clean_text` unchanged. Empty input returns no rows.
    """
    removals = _find_boilerplate(docs, host, limits)
    metrics_df = docs.drop(*METRIC_COLUMNS).select(
        "*", F.inline(F.array(_compute_quality_metrics(null_to_empty("text"))))
    )
    n_words = F.col("n_words")
    n_removed = F.zeroifnull("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    n_kept = n_words - n_removed
    too_few_kept = (n_kept < limits.min_words) | (
        100 * n_kept < limits.min_kept_percent * n_words
    )
    return join_annotations(metrics_df, document_key(host), removals).withColumns(
        {
            "base_failed": base_failed,
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_removed_words": n_removed,
            "clean_text": _remove_lines(F.col("text"), F.col("removed_lines")),
            "kept": ~base_failed & ~too_few_kept,
        }
    )


def _compute_quality_metrics(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            F.when(
                F.size(words) > WINDOW_WORDS, _count_words_in_repeated_windows(words)
            ).otherwise(0),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            ]
        )

    return let(extract_words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting finds duplicates in near-linear time."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    ngram_hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *[words[start + offset] for offset in range(WINDOW_WORDS)]
        ),
    )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            adjacent_hashes = (
                F.get(ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return ngram["hash"].isin(*adjacent_hashes)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        span_lengths = F.transform(
            repeat_starts,
            lambda pos, i: F.least(
                F.get(repeat_starts, i + 1) - pos, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, pos: F.struct(h.alias("hash"), pos.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(ngrams), find_repeat_starts), count_covered_words
        )
        return F.when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)

    return let(ngram_hashes, count_repeated_words)


def normalize_line(line: Column) -> Column:
    """Lowercase, collapse whitespace, and replace numbers with 0 to ignore dates and counters."""
    masked_line = F.regexp_replace(F.lower(line), "[0-9]+", "0")
    return F.trim(F.regexp_replace(masked_line, r"\s{2,}|[\x09-\x0D]", " "))


@keeps_only_result
def _find_boilerplate(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return `key`, `removed_lines` and `n_removed_words` for each document with boilerplate."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = materialize(
        docs.select(
            document_key(host).alias("key"),
            F.xxhash64(host).alias("host"),
            numbered_lines,
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .select(
            "key",
            "host",
            "line_no",
            F.xxhash64(normalize_line(F.col("line"))).alias("line_hash"),
            word_count(F.col("line")).alias("words"),
        )
    )
    doc_count = F.count_distinct("key.text_hash")
    frequent_lines = materialize(
        lines.groupBy("host", "line_hash")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > limits.max_line_documents)
    )
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    boilerplate = materialize(
        lookup_join(frequent_lines, host_counts, "host")
        .filter(F.col("documents") > limits.max_line_share * F.col("host_documents"))
        .select("host", "line_hash")
    )
    n_removed_words = F.aggregate(
        "found.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        lookup_join(lines, boilerplate, ["host", "line_hash"], "semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("line_no", "words")).alias("found"))
        .select("key", F.sort_array("found.line_no"), n_removed_words)
        .toDF("key", "removed_lines", "n_removed_words")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(kept_indices, lambda index: lines[index]))

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_kept_lines)
    )
