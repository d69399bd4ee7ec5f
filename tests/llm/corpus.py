"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labtally.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th ing wh sh ea ly ou ble".split(),
    "de": "sch ung ä ß keit pf ö ein".split(),
    "fr": "eau é oi que ç è eux ai".split(),
    "es": "ción ñ os ar í rr ja do".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 + 34 ###",
    "Tab\tand\x0bvertical\x0cfeed\r\nno\u00a0break\u2003space\x1cseparator\x00nul",
    "İSTANBUL \u212a ΣΊΣΥΦΟΣ e\u0301 😀😀 漢字 かな",
    "a  <|endoftext|>  b<|endoftext|><|startoftext|> <|ENDOFTEXT|>\n\n x",
    "it's we'll I'M  'd   spaced   out  ",
    "a" * 3001,
    "same line\n" * 40,
]
# Column names the operators use internally, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "key key_ line host word size band row unit place copy prediction at tokens".split()
)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema)


def documents(
    spark: SparkSession, texts: list[str | None], source: str | None = "s"
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    rows = [(doc_id, text, "en", source, None) for doc_id, text in enumerate(texts)]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Return the text after `num_edits` random word substitutions, deletions or insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + num_deleted] = [
            generate_text((seed, edit_index), 1)
        ] * num_inserted
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts that exercise token boundaries: whitespace, marks and special tokens."""
    fragments = [*"    \n\t\r\x85\xa0\u2003\u3000aeéßΣя漢😀\u0301'1.,~"]
    fragments += ["'s", "'ll", "the", "<|endoftext|>"]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create edge-case documents with nulls in every column, duplicate rows and a conflicting id."""
    extra_rows = [
        (None,) * 5,
        (None, generate_text(1, 50), None, None, 0),
        (3, generate_text(2, 50), "en", "s", 0),
    ]
    extra_rows += [(-1, generate_text(3, 50) + " MIT License", "en", None, 0)] * 3
    return documents(spark, EDGE_CASE_TEXTS).union(
        table(spark, extra_rows, DOCUMENTS_SCHEMA)
    )


def write_corpus(docs_df: DataFrame, data_dir: Path) -> str:
    """Write the documents, all labelled high-quality and non-toxic, and return the data directory."""
    docs_df.write.parquet(table_path(data_dir, "documents"))
    labels_df = docs_df.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(table_path(data_dir, "labels"))
    return str(data_dir)
