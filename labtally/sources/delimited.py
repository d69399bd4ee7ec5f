"""Read any comma + TAB delimited file, taking column names from its header.

Intended for exploring new file types. It performs no validation and drops extra fields; the
jobs read through `feeds`, which accounts for every line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.conversions import is_decimal, to_integer
from labtally.sources.feeds import clean_cell, is_missing
from labtally.sources.files import DELIMITER


def read_delimited(
    spark: SparkSession, path: str, infer_types: bool = True
) -> DataFrame:
    """Read and clean a file, or a directory of files with the same header."""
    raw_df = spark.read.csv(
        path, sep=DELIMITER, quote="", header=True, enforceSchema=False
    )
    return clean_cells(
        clean_headers(with_inferred_types(raw_df) if infer_types else raw_df)
    )


def clean_headers(df: DataFrame) -> DataFrame:
    """Remove commas and TABs from the column names."""
    return df.toDF(
        *(name.replace(",", "").replace(DELIMITER, "") for name in df.columns)
    )


def clean_cells(df: DataFrame) -> DataFrame:
    """Convert missing values to null and remove commas and TABs in every string column."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: clean_cell(df[f"`{name}`"]) for name in string_columns}
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast raw columns to `bigint` if all integers, or to `double` if all numeric or missing.

    Uses the same rule as `infer_column_types`. A field that still ends in the delimiter's comma
    stays a string, so ids keep their formatting and only a file's last column can be numeric.
    """
    fields = {name: raw_df[f"`{name}`"] for name in raw_df.columns}
    if not fields:
        return raw_df
    inferred_types = raw_df.agg(
        *[
            F.when(F.every(to_integer(field).isNotNull()), "bigint").when(
                F.every(is_missing(field) | is_decimal(field)), "double"
            )
            for field in fields.values()
        ]
    ).first()
    return raw_df.withColumns(
        {
            name: F.when(~is_missing(field), field.cast(data_type))
            for (name, field), data_type in zip(fields.items(), inferred_types)
            if data_type
        }
    )
