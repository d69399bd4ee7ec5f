"""Discover reports and jobs that run on a data directory by their `(spark, data_dir)` signature."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = ("labtally.jobs", "labtally.plans", "labtally.streaming", "labtally.models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions defined in `module`, keyed by name."""
    members = vars(module).items()
    return {
        name: member
        for name, member in members
        if _is_query(name, member, module.__name__)
    }


def _is_query(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
