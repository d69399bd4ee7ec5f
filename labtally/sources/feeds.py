"""Schemas and parsing rules for the three file feeds.

Fields are unquoted and delimited by a comma and a TAB. Lines are split on the TAB, and cleaning
then removes all commas, including those inside values. A `Dialect` supports other tools' exports.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from labtally.concurrency import map_concurrently
from labtally.functions.conversions import to_decimal, to_integer, normalize_dates
from labtally.operators.joins import lookup_join
from labtally.scratch import materialize, new_scratch_path
from labtally.sources.files import (
    DELIMITER,
    FIELDS,
    FileLines,
    read_files,
    read_folders,
    restore_files,
    with_fields,
)
from labtally.sources.tables import read_table

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")

# With this key, rejects accumulate across deliveries and redelivery is idempotent.
REJECTS_KEY = ("feed", "file_name")

HIDDEN_NAME = "hidden_name"
MISSING_HEADER = "missing_header"
WRONG_HEADER = "wrong_header"
MISSING_COLUMN = "missing_column"
EXTRA_FIELDS = "extra_fields"
NOT_AN_INTEGER = "not_an_integer"
NOT_A_NUMBER = "not_a_number"
MISSING_ID = "missing_id"
FILE_DEFECTS = (HIDDEN_NAME, MISSING_HEADER, WRONG_HEADER, MISSING_COLUMN)

# Match a field and its trailing TAB. Only a fully quoted field can contain TABs.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"(,?)'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^\t]*)\t"
# As above, but capture only the content of a field with no embedded quotes.
_PLAIN_FIELD_PATTERN = r'(?:"(?=[^"]*+"\t))?+((?<=")[^"]*+|[^\t]*+)"?\t'


@dataclass(frozen=True)
class Dialect:
    """Parsing options for files that deviate from the standard format. All are off by default.

    `quoted`: fields may be double-quoted, with embedded quotes doubled, and may then contain TABs.
    `by_name`: columns are resolved by name from each file's header; extra columns are ignored.
    `fractional`: run times may have a fractional part and are parsed as decimals.
    `date_formats`: fallback signup date formats, such as `MM/dd/yyyy`, to try after `yyyy-MM-dd`.
    """

    quoted: bool = False
    by_name: bool = False
    fractional: bool = False
    date_formats: tuple[str, ...] = ()


@dataclass(frozen=True)
class Feed:
    """A file feed, defined by the name of its raw-line archive table and its record schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


def _build_schema(*string_fields: str, **typed_fields) -> StructType:
    types = dict.fromkeys(string_fields, StringType()) | typed_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


USER_FEED = Feed("user_lines", _build_schema("user_id", "name", "email", "signup_date"))
COMPOUND_FEED = Feed(
    "compound_lines",
    _build_schema("compound_id", "compound_name", "compound_structure"),
)
EXPERIMENT_FEED = Feed(
    "experiment_lines",
    _build_schema(
        "experiment_id",
        "user_id",
        "experiment_compound_ids",
        experiment_run_time=LongType(),
    ),
)
FEEDS = (USER_FEED, COMPOUND_FEED, EXPERIMENT_FEED)


class FeedFolders(NamedTuple):
    """The landing directory of each feed, in `FEEDS` order."""

    users: str
    compounds: str
    experiments: str


class Delivery(NamedTuple):
    """The result of parsing a feed's files.

    `records` has the feed's columns and `DELIVERY_ORDER`. `rejects` has `feed`, `file_name`,
    `line_no`, `line` and `reason`: one row per rejected file (showing its header), per rejected
    line, and per line that was accepted with null in place of a malformed number.
    `accepted_files` has the `file_name` of every file not rejected, even if it has no records.
    """

    records: DataFrame
    rejects: DataFrame
    accepted_files: DataFrame

    @property
    def values(self) -> DataFrame:
        """The records without the delivery metadata columns."""
        return self.records.drop(*DELIVERY_ORDER)


def split_fields(line: Column | str, quoted: bool = False) -> Column:
    if not quoted:
        return F.split(line, DELIMITER)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1$2"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(
            field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(DELIMITER)), F.lit(_FIELD_PATTERN), 1
    )
    return F.transform(fields, unquote)


def with_split_fields(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Split `line` into a `fields` array, in a single regex pass unless it has embedded quotes."""
    if not quoted:
        return lines.withColumn("fields", split_fields("line"))
    plain_fields = F.regexp_extract_all(
        F.concat("line", F.lit(DELIMITER)), F.lit(_PLAIN_FIELD_PATTERN), 1
    )
    has_embedded_quotes = F.array_join("fields", "").contains('"')
    fields = F.when(has_embedded_quotes, split_fields("line", quoted)).otherwise(
        F.col("fields")
    )
    return lines.withColumn("fields", plain_fields).withColumn("fields", fields)


def remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(""))


def is_missing(field: Column) -> Column:
    return field.isNull() | field.isin(*NULL_TOKENS)


def clean_cell(field: Column) -> Column:
    """Return null for a missing value, otherwise the field with commas and TABs removed."""
    return F.when(
        ~is_missing(field), F.replace(remove_commas(field), F.lit(DELIMITER), F.lit(""))
    )


def parse_header_names(quoted: bool = False) -> Column:
    """Parse a file's header into an array of cleaned column names."""
    return split_fields(remove_commas(F.col("header.line")), quoted)


def has_expected_header(feed: Feed, dialect: Dialect = Dialect()) -> Column:
    actual = parse_header_names(dialect.quoted)
    expected = F.lit(feed.columns)
    return (
        F.array_intersect(expected, actual) if dialect.by_name else actual
    ).eqNullSafe(expected)


def find_rejected_files(
    files: DataFrame, feed: Feed, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return the file-level rows of `Delivery.rejects`."""
    reason = (
        F.when(F.col("hidden"), HIDDEN_NAME)
        .when(F.col("header").isNull(), MISSING_HEADER)
        .otherwise(MISSING_COLUMN if dialect.by_name else WRONG_HEADER)
    )
    return files.filter(~has_expected_header(feed, dialect)).select(
        F.lit(feed.name).alias("feed"), "file_name", "header.*", reason.alias("reason")
    )


def parse_feed(
    delivered: FileLines,
    feed: Feed,
    require_id: bool = False,
    dialect: Dialect = Dialect(),
) -> Delivery:
    """Validate, clean and cast the lines of a feed. Records are not deduplicated.

    A file is rejected if it is hidden or its header doesn't match the feed's columns. A line is
    rejected if it has too many fields or, with `require_id`, if its id is missing.
    """
    lines = _parse_data_lines(delivered, feed, dialect)
    lines = lines.withColumns({name: clean_cell(F.col(name)) for name in feed.columns})
    to_number = to_decimal if dialect.fractional else to_integer
    typed_columns = {
        f.name: F.col(f"typed_{f.name}")
        for f in feed.schema
        if f.dataType == LongType()
    }
    lines = lines.withColumns(
        {f"typed_{name}": to_number(F.col(name)) for name in typed_columns}
    )

    has_extra_fields = F.col("too_long")
    is_missing_id = F.lit(require_id) & F.col(feed.key).isNull()
    reason = F.when(has_extra_fields, EXTRA_FIELDS).when(is_missing_id, MISSING_ID)
    for name, typed_value in typed_columns.items():
        cast_failed = F.col(name).isNotNull() & typed_value.isNull()
        reason = reason.when(
            cast_failed, NOT_A_NUMBER if dialect.fractional else NOT_AN_INTEGER
        )

    if dialect.date_formats and "signup_date" in feed.columns:
        typed_columns["signup_date"] = normalize_dates(
            F.col("signup_date"), dialect.date_formats
        )
    parsed_df = lines.withColumn("reason", reason).select(
        *[typed_columns.get(name, F.col(name)).alias(name) for name in feed.columns],
        *DELIVERY_ORDER,
        (~has_extra_fields & ~is_missing_id).alias("is_record"),
        "line",
        "reason",
    )
    if dialect.quoted or dialect.by_name:
        # These dialects can't use the stored `FIELDS`; materialize to avoid reparsing on each read.
        invalid_line = F.when(F.col("reason").isNotNull(), F.col("line"))
        parsed_df = materialize(parsed_df.withColumn("line", invalid_line))
    validation_df = parsed_df.select(
        F.lit(feed.name), "file_name", "line_no", "line", "reason"
    )
    return Delivery(
        parsed_df.filter("is_record").select(*feed.columns, *DELIVERY_ORDER),
        find_rejected_files(delivered.files, feed, dialect).union(
            validation_df.dropna(subset="reason")
        ),
        delivered.files.filter(has_expected_header(feed, dialect)).select("file_name"),
    )


def _parse_data_lines(delivered: FileLines, feed: Feed, dialect: Dialect) -> DataFrame:
    """Split the data lines of accepted files into raw feed columns and add a `too_long` flag."""
    is_data = ~F.col("blank") & (F.col("line_no") > F.col("header.line_no"))
    lines = with_fields(delivered.lines).filter(is_data)
    has_valid_header = has_expected_header(feed, dialect)
    if not (dialect.quoted or dialect.by_name):
        has_extra_fields = F.col(FIELDS[len(feed.columns)]).isNotNull()
        raw_columns = dict(zip(feed.columns, map(F.col, FIELDS)))
        return lines.filter(has_valid_header).withColumns(
            {**raw_columns, "too_long": has_extra_fields}
        )

    header_names = parse_header_names(dialect.quoted).alias("names")
    headers = delivered.files.filter(has_valid_header).select("file_name", header_names)
    positions = {
        name: F.array_position("names", name).cast("int") for name in feed.columns
    }
    return (
        with_split_fields(lookup_join(lines, headers, "file_name"), dialect.quoted)
        .withColumns(
            {name: F.try_element_at("fields", pos) for name, pos in positions.items()}
        )
        .withColumn("too_long", F.size("fields") > F.size("names"))
    )


def read_feed(spark: SparkSession, folder: str, feed: Feed, **options) -> Delivery:
    """Read and parse all of a feed's files in a directory, passing `options` to `parse_feed`."""
    return parse_feed(read_files(spark, folder), feed, **options)


def read_feeds(spark: SparkSession, folders: FeedFolders, **options) -> list[Delivery]:
    """Read all `FEEDS` in one pass and parse them. A missing directory is treated as empty."""
    return map_concurrently(
        spark, partial(parse_feed, **options), read_folders(spark, folders), FEEDS
    )


def restore_feed(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Restore a feed's archived files to a scratch directory and return its path."""
    folder = new_scratch_path(spark, feed.name)
    restore_files(read_table(spark, data_dir, feed.name), folder)
    return folder


def restore_feeds(spark: SparkSession, data_dir: str) -> FeedFolders:
    return FeedFolders(
        *map_concurrently(spark, partial(restore_feed, spark, data_dir), FEEDS)
    )
