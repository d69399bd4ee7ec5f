"""Repeatable loads: a table is written only when it is absent or its contents differ."""

import re
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from labtally.operators.diff import same_contents
from labtally.scratch import materialize_with_count, scratch_scope

# The storable column types, each with the database type that it is declared as.
SQL_TYPES = {
    LongType(): "INTEGER",
    DoubleType(): "NUMERIC",
    BooleanType(): "BOOLEAN",
    TimestampNTZType(): "TIMESTAMP",
    StringType(): "TEXT",
}


class Target(Protocol):
    """A table that can be replaced in one step, in a warehouse or in a database."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def replace(self, rows: DataFrame) -> None: ...


class LoadReport(NamedTuple):
    """What a load did (`created`, `replaced` or `unchanged`), and the rows stored after it."""

    action: str
    row_count: int

    @property
    def message(self) -> str:
        return f"ETL process completed for {self.row_count} rows"


def validate_identifier(name: str) -> str:
    """A schema or table name that is safe to put into a statement without quotes."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def conform_types(rows: DataFrame) -> DataFrame:
    """Turn every column that is not of a storable type into text."""
    names = [f"_{index}" for index in range(len(rows.columns))]
    columns = [
        F.col(name) if field.dataType in SQL_TYPES else F.col(name).cast("string")
        for name, field in zip(names, rows.schema)
    ]
    return rows.toDF(*names).select(*columns).toDF(*rows.columns)


def load_if_changed(
    target: Target, rows: DataFrame, row_count: int | None = None
) -> LoadReport:
    """Make `target` hold exactly `rows`, in storable types. A failed write raises.

    Give the `row_count` of rows that are stored already, and they are not stored and counted again.
    """
    offered = conform_types(rows)
    if not target.exists():
        target.replace(offered)
        return LoadReport(
            "created", target.read().count() if row_count is None else row_count
        )
    with scratch_scope(rows.sparkSession):
        if row_count is None:
            offered, row_count = materialize_with_count(offered)
        stored = target.read()
        if stored.count() == row_count and same_contents(stored, offered):
            return LoadReport("unchanged", row_count)
        target.replace(offered)
        return LoadReport("replaced", row_count)
