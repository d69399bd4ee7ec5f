"""Read delivered text files as numbered lines, and restore files from archived lines.

Spark's CSV reader cannot reject a single file for its header, provides no line numbers and ignores
an empty extra field. Files are therefore read as raw lines here and parsed in `feeds`.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from labtally.filesystem import Location, count_input_files, list_input_files
from labtally.functions.evaluation import prevent_pushdown
from labtally.functions.times import epoch_micros, from_epoch_micros
from labtally.operators.joins import lookup_join
from labtally.reporting import reports_to_df
from labtally.scratch import materialize, materialize_with_metrics

DELIMITER = "\t"
LINES_PER_CHUNK = 2_000_000
# A line's leading fields, followed by the unsplit remainder. Missing fields are null.
FIELDS = ("field_1", "field_2", "field_3", "field_4", "surplus")

# Spark skips any file or directory whose name starts with a dot, or with `_` unless it has a `=`.
_VISIBLE_NAMES_GLOB = "{[!_.]*,_*=*}"
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
# Hidden marker and metadata files that tools write alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(started|committed)_\d+|\..*\.crc|\.DS_Store"
)

# Restored files are partitioned as `piece=<delivery time>_<chunk number>_<file name hash>`.
# Each chunk starts with a title line: its directory name, a space and the URL-encoded file name.
_CHUNK_PATTERN = r"/(piece=(-?[0-9]+)_(-?[0-9]+)_[0-9a-f]{64})/[^/]+\z"
_SCANNED_SCHEMA = "folder int, path string, block bigint, modified bigint, line string"
_FILES_SCHEMA = (
    "file_name string, header struct<line_no: bigint, line: string>, hidden boolean"
)


class FileLines(NamedTuple):
    """Delivered files and their lines. A file's header is its first non-blank line.

    `files` has one row per file: `file_name`, `header` as (line_no, line) or null, and `hidden`.
    `lines` has one row per line: `file_name`, `header`, `delivered_at`, `line_no` and `line`.
    """

    files: DataFrame
    lines: DataFrame


def is_blank() -> Column:
    return F.trim("line") == ""


def is_data_line() -> Column:
    return ~is_blank() & (F.col("line_no") > F.col("header.line_no"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add `blank` and the `FIELDS` columns if absent. Lines read from files already have them."""
    if "blank" in lines.columns:
        return lines
    split_df = lines.withColumn(
        "split", prevent_pushdown(F.split("line", DELIMITER, len(FIELDS)))
    )
    fields = {name: F.get("split", index) for index, name in enumerate(FIELDS)}
    return split_df.withColumns({"blank": is_blank(), **fields}).drop("split")


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, folder_index: int = 0
) -> DataFrame:
    """Recursively scan a directory's lines for `number_lines`, in batch or streaming mode."""
    lines = (
        reader.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    )
    return lines.select(
        F.lit(folder_index).alias("folder"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("line"),
    )


def number_lines(
    scanned_df: DataFrame, folders: Sequence[str]
) -> list[tuple[FileLines, int]]:
    """Return the numbered lines and the count of non-empty paths for each `scan_lines` directory.

    A large file is read in blocks by many tasks. Each task splits and numbers its own lines, and a
    table of per-block offsets converts those to file line numbers, which avoids sorting the lines.
    """
    raw_df = _to_storage_format(scanned_df)
    file_window = Window.partitionBy("folder", "file")
    preceding_line_count = F.sum("length").over(
        file_window.orderBy("piece", "block")
    ) - F.col("length")
    header_candidate = F.struct(
        (F.col("opening.sequence") + F.col("shift")).alias("line_no"),
        F.col("opening.line"),
    )
    is_content = F.col("title").isNull()
    first_non_blank = F.min(
        F.when(is_content & ~F.col("blank"), F.struct("sequence", "line"))
    )
    header = F.min(F.when(F.col("opening").isNotNull(), header_candidate)).over(
        file_window
    )
    original_file_name = F.url_decode(F.max("title").over(file_window))
    blocks, path_counts = materialize_with_metrics(
        raw_df.groupBy("folder", "path", "block", "modified")
        .agg(
            # `collect_set` uses hash aggregation, whereas `max` would sort all lines.
            F.array_max(F.collect_set("title")).alias("title"),
            F.min(F.when(is_content, F.col("sequence"))).alias("first"),
            F.count_if(is_content).alias("length"),
            first_non_blank.alias("opening"),
        )
        .withColumns(_build_file_identity_columns(scanned_df.sparkSession, folders))
        .withColumn("shift", preceding_line_count - F.col("first") + 1)
        .select(
            "folder",
            "path",
            "block",
            "delivered_at",
            "shift",
            (F.col("first") + F.col("shift") == 1).alias("opens_file"),
            F.coalesce(original_file_name, "file").alias("file_name"),
            header.alias("header"),
        ),
        **{
            f"folder_{index}": F.count_if(
                (F.col("folder") == index) & (F.col("block") == 0)
            )
            for index in range(len(folders))
        },
    )

    def get_folder_lines(index: int) -> tuple[FileLines, int]:
        folder_lines, folder_blocks = (
            df.filter(F.col("folder") == index) for df in (raw_df, blocks)
        )
        line_no = (F.col("sequence") + F.col("shift")).alias("line_no")
        files = folder_blocks.filter("opens_file").select("file_name", "header")
        lines = lookup_join(
            folder_lines.filter(is_content), folder_blocks, ["path", "block"]
        ).select(
            "file_name", "header", "delivered_at", line_no, "line", "blank", *FIELDS
        )
        return (
            FileLines(files.withColumn("hidden", F.lit(False)), lines),
            path_counts[f"folder_{index}"],
        )

    return [get_folder_lines(index) for index in range(len(folders))]


def _to_storage_format(scanned_df: DataFrame) -> DataFrame:
    """Materialize lines as `FIELDS` columns, so downstream steps benefit from column pruning.

    Delivered lines may end in CRLF. Archived lines have no terminator, so a restored CR is data.
    """
    line, chunk = F.col("line"), F.col("piece")
    chunk_folder = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    is_title = line.startswith("piece=") & line.startswith(F.concat(chunk, F.lit(" ")))
    is_restored = F.col("path").contains("/piece=") & F.col("path").rlike(
        _CHUNK_PATTERN
    )
    has_crlf = line.endswith("\r") & ~is_restored
    annotated_df = scanned_df.withColumn("piece", chunk_folder).select(
        *scanned_df.drop("line").columns,
        F.monotonically_increasing_id().alias("sequence"),
        F.when(is_title, F.substring_index(line, " ", -1)).alias("title"),
        F.when(has_crlf, F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )
    materialized_df = materialize(with_fields(annotated_df).drop("line"))
    return materialized_df.withColumn("line", F.concat_ws(DELIMITER, *FIELDS))


def read_folders(spark: SparkSession, folders: Sequence[str]) -> list[FileLines]:
    """Read all directories in one pass, also listing their empty and hidden files.

    A missing directory is treated as empty. A file's delivery time is its modification time in UTC.
    """
    scans = [
        (
            scan_lines(spark.read, folder, index)
            if Location(spark, folder).exists()
            else reports_to_df(spark, [], _SCANNED_SCHEMA)
        )
        for index, folder in enumerate(folders)
    ]
    results = []
    numbered_by_folder = number_lines(reduce(DataFrame.union, scans), folders)
    for index, ((files, lines), non_empty_count) in enumerate(numbered_by_folder):
        # Zero-byte files produce no rows, so they appear only in Spark's file listing.
        if non_empty_count < count_input_files(scans[index]):
            input_files = list_input_files(scans[index]).filter(
                ~F.col("path").rlike(_CHUNK_PATTERN)
            )
            file_names = input_files.withColumn("folder", F.lit(index)).select(
                _build_file_identity_columns(spark, folders)["file"].alias("file_name"),
                F.lit(False).alias("hidden"),
            )
            files = files.unionByName(file_names.join(files, "file_name", "anti"), True)
        results.append(
            FileLines(files.union(list_hidden_files(spark, folders[index])), lines)
        )
    return results


def read_files(spark: SparkSession, folder: str) -> FileLines:
    """Read one directory with `read_folders`, raising `FileNotFoundError` if it is missing."""
    if not Location(spark, folder).exists():
        raise FileNotFoundError(folder)
    return read_folders(spark, [folder])[0]


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a `FileLines.files` row per file or subdirectory Spark skips, excluding markers."""
    root = Location(spark, folder)
    glob_prefix = ""
    rows = []
    while root.has_any(f"{glob_prefix}*"):
        for path in root.names(f"{glob_prefix}[_.]*"):
            name = path.rpartition("/")[2]
            if _HIDDEN_NAME_PATTERN.fullmatch(
                name
            ) and not _MARKER_FILE_PATTERN.fullmatch(name):
                rows.append({"file_name": path, "hidden": True})
        glob_prefix += f"{_VISIBLE_NAMES_GLOB}/"
    return reports_to_df(spark, rows, _FILES_SCHEMA)


def read_archived_files(archive_df: DataFrame) -> FileLines:
    """Build `FileLines` from an archive with `file_name`, `line_no`, `line` and `delivered_at`."""
    header = F.min(F.when(~is_blank(), F.struct("line_no", "line")))
    files = materialize(archive_df.groupBy("file_name").agg(header.alias("header")))
    lines = lookup_join(archive_df, files, "file_name")
    return FileLines(files.withColumn("hidden", F.lit(False)), lines)


def restore_files(
    archive_df: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Append the files of an archive table to a directory, so a delivery can be reprocessed.

    Each file is written in bounded chunks, so no single task has to write a whole large file.
    The readers in this module reassemble the chunks under the original name and delivery time.
    Lines round-trip exactly: since the title line comes first, even a byte-order mark is preserved.
    """
    chunk_index = F.floor(F.col("line_no") / lines_per_piece)
    delivered_micros = epoch_micros(F.col("delivered_at"))
    chunk_id = F.concat_ws("_", delivered_micros, chunk_index, F.sha2("file_name", 256))
    title = F.format_string("piece=%s %s", "piece", F.url_encode("file_name"))
    is_chunk_start = (
        F.row_number().over(Window.partitionBy("piece").orderBy("line_no")) == 1
    )
    output_lines = F.when(is_chunk_start, F.array(title, "line")).otherwise(
        F.array("line")
    )
    (
        archive_df.withColumn("piece", chunk_id)
        .withColumn("written", output_lines)
        .select("piece", "line_no", F.posexplode("written").alias("place", "line"))
        .sortWithinPartitions("piece", "line_no", "place")
        .select("piece", "line")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("piece")
        .text(folder, lineSep="\n")
    )


def _build_file_identity_columns(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, Column]:
    """Derive `file`, `piece` and `delivered_at` from the scanned `folder`, `path` and `modified`.

    `file` is the path relative to the directory or, for a restored chunk, its file name hash.
    """
    roots = (Location(spark, folder).qualified().path for folder in folders)
    depths = [len([part for part in root.split("/") if part]) for root in roots]
    prefix = F.lit([rf"\A([^/]+/+){{{depth}}}" for depth in depths])[F.col("folder")]
    encoded_path = F.regexp_replace("path", prefix, F.lit(""))
    relative_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    is_restored = F.col("path").rlike(_CHUNK_PATTERN)
    chunk_folder, delivered_micros, chunk_index = (
        F.regexp_extract("path", _CHUNK_PATTERN, n) for n in (1, 2, 3)
    )
    micros = F.when(is_restored, delivered_micros.cast("bigint")).otherwise(
        F.col("modified")
    )
    return {
        "file": F.when(is_restored, F.substring_index(chunk_folder, "_", -1)).otherwise(
            relative_path
        ),
        "piece": F.when(is_restored, chunk_index.cast("bigint")).otherwise(0),
        "delivered_at": from_epoch_micros(micros),
    }
