"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old data before the new data exists, and appending to
one duplicates rows when a job is retried. Here each write goes to a new subdirectory (a part) and
becomes visible only once a small version file lists it. A failed write leaves the table unchanged.

An application cleans up its own expired versions. It never deletes data written by another
application; `unused_folders` lists those leftover directories.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtally.filesystem import Location, OwnLocation
from labtally.operators.joins import HotKeys, lookup_join, sparse_join

MAX_PARTS = 12
# An in-progress read stays valid through this many subsequent commits.
RETAINED_PREVIOUS_VERSIONS = 2
BUCKETS_SETTING = "spark.labtally.buckets"
DEFAULT_BUCKETS = 16

# (application ID, table path) -> {written location: last version that referenced it}
_written: dict[tuple[str, str], dict[OwnLocation, int]] = defaultdict(dict)


class MissingTableError(LookupError):
    """Raised when reading a table that does not exist yet."""


class Batch(NamedTuple):
    """A sequentially numbered batch of a job. A table commits each batch only once."""

    job: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """Snapshot metadata: the schema, part directories and last committed batch of each job."""

    number: int
    schema: dict
    parts: list[str]
    batches: dict[str, int]
    buckets: int = 0

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    def next_batch(self, job: str) -> Batch:
        return Batch(job, self.batches.get(job, -1) + 1)

    def includes(self, batch: Batch | None) -> bool:
        if batch is None:
            return False
        expected = self.next_batch(batch.job).number
        if batch.number > expected:
            raise ValueError(
                f"{batch.job}: got batch {batch.number} before batch {expected}"
            )
        return batch.number < expected


class StoredTable:
    """A table that supports atomic overwrite and append, with one writer at a time.

    With `bucket_by`, rows are bucketed by a hash of that column, and lookups on it scan only the
    matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path).qualified()
        self.partition_by = list(partition_by)
        self.bucket_by = bucket_by
        self._own = _written[spark.sparkContext.applicationId, self.folder.path]

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if the table does not exist."""
        versions_dir = self.folder / "_versions"
        latest_file = versions_dir.last_name("*.json")
        if latest_file is None:
            return TableVersion(0, {}, [], {})
        return TableVersion(**json.loads((versions_dir / latest_file).read_text()))

    def exists(self) -> bool:
        return self.version().number > 0

    def includes(self, batch: Batch) -> bool:
        return self.version().includes(batch)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined to the distinct `matching` rows.

        The result stays readable and unchanged through `RETAINED_PREVIOUS_VERSIONS` later writes.
        """
        return self._rows(self._existing_version(), matching)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table's schema and data with `df`."""
        self._write(df, batch, kept_parts=0)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append `df`, creating the table if it does not exist."""
        self._write(df, batch, kept_parts=None)

    def compact(
        self,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = MAX_PARTS,
    ) -> None:
        """Merge the newer parts once there are over `max_parts`, applying `merge_fn` if given.

        To limit write amplification, a part larger than all later parts combined is left in place,
        so a row is rewritten roughly once each time the table doubles in size.
        """
        version = self.version()
        if len(version.parts) <= max_parts:
            return
        sizes = [(self.folder / part).size() for part in version.parts]
        kept_parts = 0
        while kept_parts < max_parts - 1 and sizes[kept_parts] > sum(
            sizes[kept_parts + 1 :]
        ):
            kept_parts += 1
        df = self._rows(
            replace(version, parts=version.parts[kept_parts:]),
            as_changes=kept_parts > 0,
        )
        self._write(merge_fn(df) if merge_fn else df, None, kept_parts)

    def purge(self) -> list[str]:
        """Delete this application's old versions now and return the remaining `unused_folders`."""
        self._remove_outdated(self.version(), versions_kept=0)
        return self.unused_folders()

    def unused_folders(self) -> list[str]:
        """List the part directories left over from previous versions and uncommitted writes."""
        active_parts = set(self.version().parts)
        part_names = self.folder.names("rows-*")
        return [
            (self.folder / name).path for name in part_names if name not in active_parts
        ]

    def commit(self, version: TableVersion) -> None:
        """Atomically publish `version` to readers. Fails if another writer committed first."""
        version_file = self.folder / "_versions" / f"{version.number:012d}.json"
        if self.version().number >= version.number:
            raise FileExistsError(version_file.path)
        self._own[version_file.create_text(json.dumps(asdict(version)))] = (
            version.number
        )

    def _write(
        self, df: DataFrame, batch: Batch | None, kept_parts: int | None
    ) -> None:
        """Commit a version with the first `kept_parts` parts (all if None), followed by `df`."""
        current = self.version()
        if current.includes(batch):
            return
        schema = StructType([field for field in df.schema if field.name != "_deleted"])
        base_parts = current.parts[:kept_parts]
        if base_parts and current.columns.simpleString() != schema.simpleString():
            raise ValueError(f"{schema.simpleString()} does not fit {self.folder.path}")
        configured_buckets = int(
            self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        num_buckets = (
            current.buckets
            if base_parts
            else configured_buckets if self.bucket_by else 0
        )
        partition_cols = self.partition_by
        if num_buckets:
            partition_cols = [*partition_cols, "_bucket"]
            df = df.withColumn("_bucket", self._bucket(num_buckets)).hint(
                "rebalance", *partition_cols
            )

        version_number = current.number + 1
        part = self.folder.unused_child(f"rows-{version_number:06d}")
        self._own[part] = version_number
        df.write.partitionBy(*partition_cols).parquet(part.path)
        batches = current.batches | ({batch.job: batch.number} if batch else {})
        version = TableVersion(
            version_number,
            schema.jsonValue(),
            [*base_parts, part.name],
            batches,
            num_buckets,
        )
        self.commit(version)
        self._remove_outdated(version, RETAINED_PREVIOUS_VERSIONS)

    def _remove_outdated(self, version: TableVersion, versions_kept: int) -> None:
        referenced_names = {*version.parts, f"{version.number:012d}.json"}
        for location, last_used_version in list(self._own.items()):
            if location.name in referenced_names:
                self._own[location] = version.number
            elif (
                not versions_kept or version.number - last_used_version > versions_kept
            ):
                location.remove()
                del self._own[location]

    def _existing_version(self) -> TableVersion:
        version = self.version()
        if not version.number:
            raise MissingTableError(f"No table has been stored at {self.folder.path}")
        return version

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(num_buckets)).cast("int")

    def _scans(
        self, version: TableVersion, schema: StructType, matching: DataFrame | None
    ) -> list[DataFrame]:
        """Return one scan per part, using `matching` for bucket pruning where possible."""
        read_schema, bucket_filter = StructType(list(schema)), F.lit(True)
        if (
            version.buckets
            and matching is not None
            and self.bucket_by in matching.columns
        ):
            # Safe to collect: at most one row per bucket.
            bucket_rows = (
                matching.select(self._bucket(version.buckets)).distinct().collect()
            )
            read_schema.add("_bucket", "integer")
            bucket_filter = F.col("_bucket").isin([bucket for (bucket,) in bucket_rows])
        paths = ((self.folder / part).path for part in version.parts)
        return [
            self.spark.read.schema(read_schema)
            .parquet(p)
            .filter(bucket_filter)
            .to(schema)
            for p in paths
        ]

    def _rows(
        self,
        version: TableVersion,
        matching: DataFrame | None = None,
        as_changes: bool = False,
    ) -> DataFrame:
        """Read a version's parts. With `as_changes`, return a delta to apply over earlier parts."""
        df = reduce(DataFrame.union, self._scans(version, version.columns, matching))
        return (
            df
            if matching is None
            else lookup_join(df, matching, matching.columns, "semi")
        )


class KeyedTable(StoredTable):
    """A merge-on-read table in which a write replaces all existing rows with the same keys.

    An upsert writes only the changed rows, so its cost scales with the change, not the table.
    Reads resolve each key to its latest write, and `compact` merges the changes. Declaring the
    keys `unique` skips hot key detection on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        unique: bool = False,
        **kwargs,
    ):
        super().__init__(spark, path, **kwargs)
        self.key = list(key)
        self.unique = unique

    def rows_like(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match the incoming `df` on the key, or on the `on` columns.

        The result is empty if the table does not exist yet.
        """
        if not self.exists():
            return df.filter(F.lit(False))
        return self.read(matching=df.select(*(on or self.key)).distinct())

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Delete the existing rows for every key in `df` or `deleted`, and insert `df`.

        Null keys never match: existing rows with a null key are kept, and new ones are appended.
        """
        changes = df.withColumn("_deleted", F.lit(None).cast("boolean"))
        if deleted is not None and self.exists():
            tombstones = deleted.select(*self.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(changes, batch)
        self.compact()

    def _rows(
        self,
        version: TableVersion,
        matching: DataFrame | None = None,
        as_changes: bool = False,
    ) -> DataFrame:
        scans = self._scans(
            version, version.columns.add("_deleted", "boolean"), matching
        )
        scans = [
            scan.withColumn("_part", F.lit(index)) for index, scan in enumerate(scans)
        ]
        df = reduce(DataFrame.union, scans)
        hot_keys = HotKeys(df, *self.key)

        def join(
            left: DataFrame, right: DataFrame, on: list[str], how: str
        ) -> DataFrame:
            if on != self.key:
                return lookup_join(left, right, on, how)
            if self.unique:
                return left.join(right, on, how)
            return lookup_join(left, right, on, how, hot_keys)

        if matching is not None:
            df = sparse_join(df, matching, matching.columns, "semi", join)
        if len(scans) > 1:
            changes = reduce(DataFrame.union, scans[1:])
            latest_part_by_key = changes.groupBy(*self.key).agg(
                F.max("_part").alias("_newest")
            )
            if matching is None:
                # Rows in the last part are never superseded, so they skip the join. Most earlier
                # rows are also unchanged, which suits a sparse join.
                earlier_df = reduce(DataFrame.union, scans[:-1])
                df = sparse_join(earlier_df, latest_part_by_key, self.key, "left", join)
                df = df.unionByName(scans[-1], allowMissingColumns=True)
            else:
                df = join(df, latest_part_by_key, self.key, "left")
            df = df.filter(F.col("_part") == F.coalesce("_newest", "_part"))
        columns = map(quoted, version.columns.names)
        if as_changes:
            return df.select(*columns, "_deleted")
        return df.filter(F.col("_deleted").isNull()).select(*columns)


def quoted(name: str) -> str:
    """Quote an identifier or path with backticks for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"
