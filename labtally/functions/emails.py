"""Normalize email addresses for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trim_and_lowercase(text: Column) -> Column:
    # `lower` would also lowercase non-ASCII letters, making distinct addresses compare equal.
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def address(email: Column) -> Column:
    """Return the trimmed, lowercased address, or null if it has no `@`."""
    return F.when(email.contains("@"), _trim_and_lowercase(email))


def domain(email: Column) -> Column:
    """Return the trimmed, lowercased domain, or null if empty or there is not exactly one `@`."""
    raw_domain = F.regexp_extract(email, r"\A[^@]*@([^@]*)\z", 1)
    return F.nullif(_trim_and_lowercase(raw_domain), F.lit(""))
