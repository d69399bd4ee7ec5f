"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# In Java regexes, whitespace is only the ASCII space and the characters from TAB to CR.
WORD_PATTERN = r"\S+"


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return the words of `text` in order, or an empty array if it is null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.size(extract_words(text, pattern)).cast("long")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def document_key(*extra_columns: str) -> Column:
    """Build a compact, non-null join key from `doc_id` and hashes of `text` and `extra_columns`."""
    hashes = [
        F.xxhash64(name).alias(f"hash_{index}")
        for index, name in enumerate(extra_columns)
    ]
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *hashes)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    df: DataFrame, key: Column, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `annotations`, which must be unique on its `key` column.

    `annotations` should be materialized. Spark then knows whether it is small enough to broadcast,
    and otherwise can split partitions skewed by heavily duplicated rows.
    """
    key_column = get_unused_column_name(df, "key")
    annotations = annotations.withColumnRenamed("key", key_column)
    keyed_df = df.withColumn(key_column, key).drop(
        *set(annotations.columns) - {key_column}
    )
    return keyed_df.join(annotations, key_column, how).drop(key_column)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals that executors can read without a Python worker."""
    fields = StructType.fromDDL(schema).fields

    def to_struct(row: Sequence) -> Column:
        cells = zip(row, fields, strict=True)
        return F.struct(
            *[F.lit(value).cast(f.dataType).alias(f.name) for value, f in cells]
        )

    structs = [to_struct(row) for row in rows]
    base_df = spark.range(1 if structs else 0, numPartitions=1)
    return base_df.select(
        F.inline(F.array(*(structs or [to_struct([None] * len(fields))])))
    )
