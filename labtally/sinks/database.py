"""Parallel JDBC reads and writes for a relational database table.

The database must support transactional DDL, as PostgreSQL and Derby do.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from labtally.scratch import materialize_with_count, scratch_scope
from labtally.session import is_local_session
from labtally.sinks.loading import validate_identifier
from labtally.sinks.stored_table import MissingTableError
from labtally.sinks.warehouse import DEFAULT_SCHEMA, FEATURES

OPTION_PREFIX = "spark.labtally.jdbc."
DEFAULT_CONNECTIONS = 8
LOAD_ATTEMPTS = 3


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Read JDBC options (`url`, `user`, etc.) from the session's `spark.labtally.jdbc.*` config."""
    return {
        name.removeprefix(OPTION_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(OPTION_PREFIX)
    }


def build_embedded_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Build JDBC options for a new in-memory Derby database. Requires a local session."""
    if not is_local_session(spark):
        raise RuntimeError(
            f"Set {OPTION_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise write a log file into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return {"url": f"jdbc:derby:memory:labtally_{uuid4().hex};create=true"}


class DatabaseTable:
    """A load target in a database. `options` are Spark's JDBC options, including credentials.

    `numPartitions` limits the number of concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        schema: str = DEFAULT_SCHEMA,
        table: str = FEATURES,
    ):
        self.spark = spark
        self.schema = validate_identifier(schema)
        self.table = validate_identifier(table)
        self.options = {"numPartitions": str(DEFAULT_CONNECTIONS), "batchsize": "10000"}
        self.options |= {**options, "preferTimestampNTZ": "true"}
        self.url = self.options.pop("url")

    def exists(self) -> bool:
        with self._transaction() as database:
            return database.has_table(self.schema, self.table)

    def read(self) -> DataFrame:
        """Read all rows, partitioning the JDBC read on the table's bigint columns."""
        qualified_name = f"{self.schema}.{self.table}"
        if not self.exists():
            raise MissingTableError(f"The database has no table {qualified_name}")
        unpartitioned_df = self._read(qualified_name)
        num_partitions = int(self.options["numPartitions"])
        mod_terms = [
            f"MOD(COALESCE({_quote_identifier(column)}, 0), {num_partitions})"
            for column, data_type in unpartitioned_df.dtypes
            if data_type == "bigint"
        ]
        if not mod_terms:
            return unpartitioned_df
        # IDs are sparse and nullable, so range partitioning on one column would be heavily skewed.
        partition_expr = f"ABS(MOD({' + '.join(mod_terms)}, {num_partitions}))"
        return self._read(
            qualified_name,
            [f"{partition_expr} = {index}" for index in range(num_partitions)],
        )

    def replace(self, df: DataFrame) -> None:
        """Load a staging table, then swap it in within one transaction.

        A task retried after executor loss may insert duplicate rows, so the staging row count is
        validated before the swap, and the load is retried on a mismatch.
        """
        with self._transaction() as database:
            database.ensure_schema(self.schema)
        with scratch_scope(self.spark):
            df, row_count = materialize_with_count(df)
            for _ in range(LOAD_ATTEMPTS):
                if self._load_and_swap(df, row_count):
                    return
        raise RuntimeError(f"Could not load exactly {row_count} rows into {self.table}")

    def _load_and_swap(self, df: DataFrame, expected_count: int) -> bool:
        staging_table = f"load_{uuid4().hex}"
        try:
            df.write.jdbc(
                self.url, f"{self.schema}.{staging_table}", properties=self.options
            )
            with self._transaction() as database:
                if database.count_rows(self.schema, staging_table) != expected_count:
                    return False
                database.drop_if_exists(self.schema, self.table)
                database.rename(self.schema, staging_table, self.table)
            return True
        finally:
            with self._transaction() as database:
                database.drop_if_exists(self.schema, staging_table)

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.options
        )

    def connect(self):
        """Open a new JDBC connection from the Spark driver."""
        jvm = self.spark._jvm
        if "driver" in self.options:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    @contextmanager
    def _transaction(self) -> Iterator["_Statements"]:
        connection = self.connect()
        try:
            connection.setAutoCommit(False)
            yield _Statements(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Statements:
    """Catalog and DDL operations that Spark's JDBC source does not provide."""

    def __init__(self, connection):
        self.connection = connection
        self.catalog = connection.getMetaData()

    def has_table(self, schema: str, table: str) -> bool:
        result_set = self.catalog.getTables(
            None, self._pattern(schema), self._pattern(table), None
        )
        return self._any(result_set)

    def count_rows(self, schema: str, table: str) -> int:
        with closing(self.connection.createStatement()) as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) FROM {schema}.{table}"
            )
            result_set.next()
            return result_set.getLong(1)

    def ensure_schema(self, schema: str) -> None:
        if not self._any(self.catalog.getSchemas(None, self._pattern(schema))):
            self._execute(f"CREATE SCHEMA {schema}")

    def drop_if_exists(self, schema: str, table: str) -> None:
        if self.has_table(schema, table):
            self._execute(f"DROP TABLE {schema}.{table}")

    def rename(self, schema: str, table: str, new_name: str) -> None:
        if self.catalog.getDatabaseProductName() == "Apache Derby":
            self._execute(f"RENAME TABLE {schema}.{table} TO {new_name}")
        else:
            self._execute(f"ALTER TABLE {schema}.{table} RENAME TO {new_name}")

    def _pattern(self, identifier: str) -> str:
        stores_upper_case = self.catalog.storesUpperCaseIdentifiers()
        normalized = identifier.upper() if stores_upper_case else identifier.lower()
        return normalized.replace("_", self.catalog.getSearchStringEscape() + "_")

    def _execute(self, sql: str) -> None:
        with closing(self.connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    @staticmethod
    def _any(result_set) -> bool:
        with closing(result_set):
            return result_set.next()


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'
