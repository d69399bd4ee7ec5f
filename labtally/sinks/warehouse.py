"""A directory of stored tables, some of which are published as views in the Spark catalog."""

import re
from collections.abc import Sequence
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from labtally.filesystem import Location
from labtally.scratch import is_scratch, new_scratch_path
from labtally.sinks.loading import validate_identifier
from labtally.sinks.stored_table import KeyedTable, StoredTable, TableVersion, quoted

DEFAULT_SCHEMA = "sandbox"
FEATURES = "features"
OWNER = "_owner"

_catalog_lock = RLock()


class PublishedTable(KeyedTable):
    """A table that SQL users query as `<schema>.<name>`.

    The catalog entry is a view, so one statement switches both data and schema to a new version.
    Tables stored with an `OWNER` column, which is hidden from readers, support upserts on that key.
    All other tables can only be overwritten.
    """

    def __init__(
        self, spark: SparkSession, schema_folder: Location, schema: str, name: str
    ):
        super().__init__(spark, (schema_folder / name).path, [OWNER])
        self.schema_folder = schema_folder
        self.schema_name = validate_identifier(schema)
        self.name = f"{schema}.{validate_identifier(name)}"

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        return super().read(matching).drop(OWNER)

    def commit(self, version: TableVersion) -> None:
        if len(version.parts) != 1 and OWNER not in version.columns.names:
            raise ValueError(f"{self.name} can only be replaced, not appended to")
        with _catalog_lock:
            self._own_entry()
            super().commit(version)
            self.publish()

    def publish(self) -> None:
        """Point the view at the current version, creating the schema and view if needed."""
        query = self._query(self._existing_version())
        entry = self._own_entry()
        if entry.get("View Text") == query:
            return
        if entry.get("Type") == "VIEW":
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
            return
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema_name} LOCATION :path",
            {"path": self.schema_folder.path},
        )
        if entry:
            # One-time migration from an external table to a view; the drop deletes no data files.
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(f"CREATE VIEW {self.name} AS {query}")

    def _query(self, version: TableVersion) -> str:
        """Build the SQL equivalent of `read` for the given version."""
        columns = ", ".join(
            quoted(name) for name in version.columns.names if name != OWNER
        )
        base, *deltas = (
            f"parquet.{quoted((self.folder / part).path)}" for part in version.parts
        )
        if not deltas:
            return f"SELECT {columns} FROM {base}"
        changes = " UNION ALL ".join(
            f"SELECT *, {n} _part FROM {p}" for n, p in enumerate(deltas)
        )
        return (
            f"WITH changes AS ({changes}), "
            f"newest AS (SELECT {OWNER}, max(_part) _part FROM changes GROUP BY {OWNER}) "
            f"SELECT {columns} FROM {base} ANTI JOIN newest USING ({OWNER}) UNION ALL "
            f"SELECT {columns} FROM changes JOIN newest USING ({OWNER}, _part) "
            "WHERE _deleted IS NULL"
        )

    def _own_entry(self) -> dict[str, str]:
        """Validate ownership of the catalog entry and return its metadata, or `{}` if absent.

        Raise `ValueError` unless it points only at this table's directory or at scratch storage.
        """
        if not self.spark.catalog.tableExists(self.name):
            return {}
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        metadata = {row.col_name: row.data_type for row in description.collect()}
        paths = re.findall(r"parquet\.`([^`]+)`", metadata.get("View Text", ""))
        if metadata.get("Type") == "EXTERNAL":
            paths = [metadata["Location"]]
        locations = [Location(self.spark, path) for path in paths]
        if locations and all(
            self.folder.contains(loc) or is_scratch(loc) for loc in locations
        ):
            return metadata
        raise ValueError(
            f"{self.name} already names a table outside {self.folder.path}"
        )


class Warehouse:
    """The tables of one schema, stored under `<root>/<schema>/<table>`."""

    def __init__(self, spark: SparkSession, root: str, schema: str = DEFAULT_SCHEMA):
        self.spark = spark
        self.schema = validate_identifier(schema)
        self.folder = (Location(spark, root) / schema).qualified()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage for the application's lifetime."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def table(self, name: str, **layout_options) -> StoredTable:
        return StoredTable(self.spark, self.path(name), **layout_options)

    def keyed(self, name: str, key: Sequence[str], **options) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key, **options)

    def published(self, name: str) -> PublishedTable:
        """Open a published table, refreshing its view if an interrupted commit left it stale."""
        table = PublishedTable(self.spark, self.folder, self.schema, name)
        if table.exists():
            with _catalog_lock:
                table.publish()
        return table

    def features(self) -> PublishedTable:
        return self.published(FEATURES)
