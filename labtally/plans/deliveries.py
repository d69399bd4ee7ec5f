"""Data quality reports and schema inference for delivered files, before they are loaded."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.concurrency import map_concurrently
from labtally.functions.conversions import is_decimal, to_integer
from labtally.sinks.loading import SQL_TYPES
from labtally.sources.feeds import (
    FEEDS,
    Feed,
    has_expected_header,
    parse_header_names,
    is_missing,
    parse_feed,
    split_fields,
)
from labtally.sources.files import (
    FileLines,
    read_archived_files,
    is_blank,
    is_data_line,
)
from labtally.sources.tables import read_table


def _union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[FileLines, Feed], DataFrame],
) -> DataFrame:
    def build_feed_report(feed: Feed) -> DataFrame:
        delivered = read_archived_files(read_table(spark, data_dir, feed.name))
        return report_fn(delivered, feed).select(F.lit(feed.name).alias("feed"), "*")

    return reduce(DataFrame.union, map_concurrently(spark, build_feed_report, FEEDS))


def account_for_lines(delivered: FileLines, feed: Feed) -> DataFrame:
    """Validate each file's header and count its lines by category.

    A data line is a duplicate if the same text appears earlier in this file or an earlier delivery.
    """
    field_count = F.when(is_data_line(), F.size(split_fields("line")))
    expected_field_count = len(feed.columns)
    line_counts = (
        delivered.lines.select(
            "file_name", is_blank().alias("blank"), field_count.alias("width")
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if("blank").alias("blank_lines"),
            F.count_if(F.col("width") < expected_field_count).alias("short_lines"),
            F.count_if(F.col("width") == expected_field_count).alias("complete_lines"),
            F.count_if(F.col("width") > expected_field_count).alias("long_lines"),
            F.count("width").alias("data_lines"),
        )
    )
    # Duplicates are data lines minus first occurrences, which avoids ranking identical lines.
    first_occurrence_counts = (
        delivered.lines.filter(is_data_line())
        .groupBy("line")
        .agg(
            F.min(F.struct("delivered_at", "file_name"))["file_name"].alias("file_name")
        )
        .groupBy("file_name")
        .agg(F.count("*").alias("new_lines"))
    )
    return (
        delivered.files.select(
            "file_name", has_expected_header(feed).alias("header_ok")
        )
        .join(line_counts, "file_name", "left")
        .join(first_occurrence_counts, "file_name", "left")
        .fillna(0)
        .withColumn("repeated_lines", F.col("data_lines") - F.col("new_lines"))
        .drop("data_lines", "new_lines")
    )


def audit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and blank, short, long and duplicate lines per delivered file."""
    return _union_feed_reports(spark, data_dir, account_for_lines)


def preview_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files, lines and run times a run would reject, to send back to their source."""

    def get_rejects(delivered: FileLines, feed: Feed) -> DataFrame:
        return parse_feed(delivered, feed).rejects.drop("feed")

    return _union_feed_reports(spark, data_dir, get_rejects)


def column_types(delivered: FileLines) -> DataFrame:
    """Infer the narrowest type (`bigint`, `double` or `string`) for each column of each file.

    Inference uses raw values, so a number followed by the separator's comma is a string. An integer
    column with missing values is `double`. Lines with more fields than the header are ignored.
    """
    value = F.col("value")
    type_counts = (
        delivered.lines.filter(is_data_line())
        .filter(F.size(split_fields("line")) <= F.size(split_fields("header.line")))
        .select("file_name", F.posexplode(split_fields("line")).alias("index", "value"))
        .groupBy("file_name", "index")
        .agg(
            F.count("*").alias("values"),
            F.count(to_integer(value)).alias("integers"),
            F.count_if(~is_missing(value) & ~is_decimal(value)).alias("texts"),
        )
    )
    data_line_count = F.max("values").over(Window.partitionBy("file_name"))
    inferred_type = (
        F.when(data_line_count.isNull() | (F.col("texts") > 0), "string")
        .when(F.col("integers") == data_line_count, "bigint")
        .otherwise("double")
    )
    sql_types = {
        data_type.simpleString(): name for data_type, name in SQL_TYPES.items()
    }
    header_columns = F.posexplode(parse_header_names()).alias("index", "column_name")
    return (
        delivered.files.select("file_name", header_columns)
        .join(type_counts, ["file_name", "index"], "left")
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            "column_name",
            inferred_type.alias("inferred_type"),
        )
        .withColumn("sql_type", F.col("inferred_type"))
        .replace(sql_types, subset=["sql_type"])
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema and map its column types to database types."""
    return _union_feed_reports(
        spark, data_dir, lambda delivered, _: column_types(delivered)
    )
