"""Checkpoint tables for the stages of a long-running pipeline, and per-stage attrition metrics."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.filesystem import Location
from labtally.scratch import scratch_scope
from labtally.sinks.stored_table import StoredTable


class StageTables:
    """A checkpoint directory with one atomically written table per completed stage.

    The directory records a fingerprint of the files behind its original `inputs` and rejects any
    others, so a resumed run cannot mix two corpora. Configuration changes are not detected; use a
    new directory when settings change.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[DataFrame]):
        self.spark = spark
        self.folder = Location(spark, folder)
        manifest = self.folder / "_inputs"
        fingerprint = " ".join(map(_fingerprint_files, inputs))
        if not manifest.exists():
            manifest.create_text(fingerprint)
        elif manifest.read_text() != fingerprint:
            raise ValueError(
                f"{folder} was begun from other input files; choose a new folder"
            )

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, (self.folder / name).path)

    def once(self, name: str, stage: Callable[..., DataFrame], *args) -> DataFrame:
        """Read the table `name`, first writing it from `stage(*args)` if it does not exist."""
        table = self.table(name)
        if not table.exists():
            with scratch_scope(self.spark):
                table.replace(stage(*args))
        return table.read()

    def parquet_folder(self, name: str) -> str:
        """Return the Parquet directory of a completed table, for use by external tools."""
        (part,) = self.table(name).version().parts
        return (self.folder / name / part).path


def _fingerprint_files(scan: DataFrame) -> str:
    """Hash the names, sizes and modification times of a table's files. No data columns are read."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    ]
    file_digests = scan.select(F.xxhash64(*metadata_cols).alias("digest")).distinct()
    return "{}:{}".format(*file_digests.agg(F.count("*"), F.bit_xor("digest")).first())


def attrition(kept: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `documents` and text `bytes` remaining after each `stage`, by `lang` and `source`.

    `step` is the zero-based stage index. A null language or source forms its own group, a null text
    counts as 0 bytes, and groups with no remaining documents are omitted.
    """
    total_bytes = F.zeroifnull(F.sum(F.octet_length("text")))
    stage_counts = (
        docs.groupBy(
            F.lit(step).alias("step"), F.lit(stage).alias("stage"), "lang", "source"
        ).agg(F.count("*").alias("documents"), total_bytes.alias("bytes"))
        for step, (stage, docs) in enumerate(kept.items())
    )
    return reduce(DataFrame.union, stage_counts)
