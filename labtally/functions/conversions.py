"""Strict string conversions. Invalid values become null instead of failing the job."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]++(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_PARTS = ("yyyy", "MM", "dd")


def to_integer(text: Column) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a 64-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """Parse a number with an optional decimal point and exponent as `decimal(28,9)`."""
    return F.when(is_decimal(text), text.try_cast("decimal(28,9)"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_midnight(text: Column) -> Column:
    """Parse a date with `parse_iso_date` and return it as a `timestamp_ntz` at midnight."""
    return parse_iso_date(text).cast("timestamp_ntz")


def normalize_dates(text: Column, formats: Sequence[str]) -> Column:
    """Normalize date strings to `yyyy-MM-dd` using the first of `formats` that gives a valid date.

    Each format must contain `yyyy`, `MM` and `dd` exactly once. Unparseable strings and valid ISO
    dates are returned unchanged.
    """
    candidates = [text]
    for date_format in formats:
        if any(date_format.count(part) != 1 for part in _DATE_PARTS):
            raise ValueError(
                f"The date format {date_format!r} must hold yyyy, MM and dd once each"
            )
        pattern = re.escape(date_format)
        for part in _DATE_PARTS:
            pattern = pattern.replace(part, f"(?<{part}>[0-9]{{{len(part)}}})")
        candidates.append(
            F.regexp_replace(text, rf"\A{pattern}\z", "${yyyy}-${MM}-${dd}")
        )
    return F.coalesce(
        *[
            F.when(parse_iso_date(candidate).isNotNull(), candidate)
            for candidate in candidates
        ],
        text,
    )


def is_decimal(text: Column) -> Column:
    """Check for a number of any magnitude, with an optional decimal point and exponent."""
    return text.rlike(DECIMAL_PATTERN)


def is_malformed_integer(text: Column) -> Column:
    """Flag values that `to_integer` cannot parse. Null counts as missing, not malformed."""
    return text.isNotNull() & to_integer(text).isNull()


def is_malformed_date(text: Column) -> Column:
    """Flag values that `parse_iso_date` cannot parse, excluding missing (null or empty) values."""
    return text.isNotNull() & (text != "") & parse_iso_date(text).isNull()
