"""Reference implementations of the reports and jobs in plain DuckDB SQL.

The queries favour clarity over performance. They document what each result means, and the tests
validate the Spark code against them. A `${name}` placeholder expands to the query called `name`.
"""

import re
from collections.abc import Sequence
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def load_sql_definition(name: str, packages: Sequence[str] = _PACKAGES) -> str:
    """Load `<package>/sql/<name>.sql`, recursively expanding references to other queries."""
    for package in packages:
        sql_file = files("labtally") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: load_sql_definition(match[1], packages),
                sql,
            )
    raise LookupError(f"There is no SQL definition named {name!r}")
