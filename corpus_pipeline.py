"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the `documents` schema; extra input columns are ignored. Every stage returns an
empty DataFrame for empty input.

`run` returns the sequence layout. `build_training_set`, which the script entry point calls,
persists each stage's output, resumes interrupted runs and produces the token ids.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.jaccard_join import drop_near_duplicates
from labtally.llm.language import has_letter, identify_languages, train_language_model
from labtally.llm.mixing import mix_to_targets, repeat_by_copies
from labtally.llm.quality import apply_quality_rules
from labtally.llm.queries import (
    DOMAIN_WEIGHTS,
    sample_domain_examples,
    pack_for_training,
    training_sequences,
)
from labtally.llm.shingle_sets import Similarity
from labtally.llm.stage_tables import StageTables, attrition
from labtally.scratch import materialize, release
from labtally.session import build_session
from labtally.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65
# Mixing samples without replacement, so it must downsample the input to reach the target weights.
MIX_BUDGET_SHARE = 0.75


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    filtered_docs = apply_quality_rules(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    cleaned_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return filtered_docs.withColumns(cleaned_columns).select(*DOCUMENT_COLUMNS)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, and impute a null `lang`.

    A model has seen every n-gram of its training texts. To avoid leakage, labelled documents are
    split into two folds by text hash, which keeps duplicates together, and each fold is scored by a
    model trained on the other. Unlabelled documents are scored by a model trained on both folds.

    Texts with no letters are dropped. Others are kept if there is no training data to score them
    with: either no document has a `lang`, or their `lang` is missing from the other fold.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    labelled = docs.filter("lang IS NOT NULL")
    unlabelled = docs.filter("lang IS NULL")
    fold_a, fold_b = (
        labelled.filter(F.pmod(F.xxhash64("text"), 2) == fold) for fold in range(2)
    )
    filtered_docs = _filter_by_language(fold_a, fold_b).union(
        _filter_by_language(fold_b, fold_a)
    )
    return (
        filtered_docs
        if unlabelled.isEmpty()
        else filtered_docs.union(_filter_by_language(unlabelled, labelled))
    )


def _filter_by_language(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    model = train_language_model(training_docs)
    if not model.languages:
        return docs.filter(has_letter())
    is_unseen_language = ~F.col("lang").isin(model.languages) & has_letter()
    return (
        identify_languages(docs, model)
        .filter((F.col("score") >= MIN_LANGUAGE_SCORE) | is_unseen_language)
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster, and deduplicate identical rows.

    Texts with no words never match another document and are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), Similarity(5, percent=80)
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target domain weights.

    The classifier is trained on the documents rated in `labels`. Texts with no words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    examples = sample_domain_examples(docs, read_table(spark, sf_dir, "labels"))
    mixed = mix_to_targets(
        docs, examples, DOMAIN_WEIGHTS, MIX_BUDGET_SHARE, max_rate=1.0
    )
    return repeat_by_copies(mixed).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences. A null text yields only the end-of-document token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", remove_low_quality),
    ("language_id", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("domain_mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    source = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_input is not source:
            release(stage_input)
    return docs


def build_training_set(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> StageTables:
    """Write each stage's documents, training `sequences` and an `attrition` report to `output_dir`.

    A rerun computes only the missing tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    tables = StageTables(spark, output_dir, [docs, read_table(spark, sf_dir, "labels")])
    docs_by_stage = {"input": docs}
    for name, stage in STAGES[:-1]:
        docs = docs_by_stage[name] = tables.once(name, stage, spark, docs, sf_dir)
    tables.once("sequences", training_sequences, docs)
    tables.once("attrition", attrition, docs_by_stage)
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args(argv)
    spark = build_session("corpus-pipeline", local_cores=options.local)
    tables = build_training_set(spark, options.data, options.output)
    by_stage = tables.table("attrition").read().groupBy("step", "stage")
    by_stage.agg(*[F.sum(name).alias(name) for name in ("documents", "bytes")]).sort(
        "step"
    ).show()
    print(f"The sequences are in {tables.parquet_folder('sequences')}")


if __name__ == "__main__":
    main()
