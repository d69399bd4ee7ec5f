"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown through an expensive column without changing its value.

    Spark pushes a filter down by inlining the column's full expression at every reference in the
    predicate. It does not push past a generator, such as this single-element `explode`.
    """
    return F.explode(F.array(column))
