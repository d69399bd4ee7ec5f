"""Helpers for the `;`-delimited compound id lists in experiment records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"


def tokens(column: Column | str = "experiment_compound_ids") -> Column:
    """Split a delimited list into tokens, preserving whitespace, empty tokens and duplicates."""
    return F.split(column, SEPARATOR)


def parse_compound_set(column: Column | str = "experiment_compound_ids") -> Column:
    """Return the distinct, non-empty compound ids in a delimited list, or null for null input."""
    return F.array_distinct(F.array_remove(tokens(column), ""))


def hash_list(column: Column | str = "experiment_compound_ids") -> Column:
    """Hash a list to a fixed-size key, to avoid copying the full list to each exploded row."""
    return F.unhex(F.sha2(column, 256))


def concat_sorted(column: Column | str, separator: str = SEPARATOR) -> Column:
    """Aggregate a group's non-null values into a delimited string, sorted by code point."""
    return F.array_join(F.sort_array(F.collect_list(column)), separator)
