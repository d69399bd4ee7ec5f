"""Schemas and readers for the source tables in a data directory, each stored as `<name>.parquet`.

Ids are strings, and no table has a primary key: any id may be null, duplicated or non-numeric.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from labtally.functions.times import received_before

LINES_SCHEMA = (
    "file_name string, line_no bigint, line string, delivered_at timestamp_ntz"
)

SCHEMAS = {
    "lab_users": "user_id string, name string, email string, signup_date string",
    "compounds": "compound_id string, compound_name string, compound_structure string",
    "user_experiments": (
        "experiment_id string, user_id string, experiment_compound_ids string, "
        "experiment_run_time bigint, started_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "user_edits": (
        "edit_id bigint, user_id string, verb string, name string, email string, "
        "signup_date string, edited_at timestamp_ntz"
    ),
    "user_lines": LINES_SCHEMA,
    "compound_lines": LINES_SCHEMA,
    "experiment_lines": LINES_SCHEMA,
}


class Inputs(NamedTuple):
    """The three tables that features are derived from."""

    users: DataFrame
    compounds: DataFrame
    experiments: DataFrame

    def as_of(self, cutoff: str) -> "Inputs":
        """Return a copy with experiments filtered to those received before `cutoff`."""
        return self._replace(
            experiments=self.experiments.filter(received_before(cutoff))
        )


INPUT_TABLES = ("lab_users", "compounds", "user_experiments")


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its schema from `SCHEMAS`, falling back to the Parquet file schema."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_users")


def read_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compounds")


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_experiments")


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        *(read_table(spark, data_dir, table_name) for table_name in INPUT_TABLES)
    )
