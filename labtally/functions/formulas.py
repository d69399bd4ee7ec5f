"""Parse molecular formulas such as `C20H25N3O`: element symbols, each with an optional count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_PATTERN = r"([A-Z][a-z]?)([1-9][0-9]{0,3})?"


def is_formula(text: Column) -> Column:
    """Check that the string contains only element symbols with optional counts from 1 to 9999."""
    # Matching a repeated group instead would overflow the regex stack on very long formulas.
    return (text != "") & (F.regexp_replace(text, TERM_PATTERN, "") == "")


def atoms(formula: Column) -> Column:
    """Parse a valid formula into a sorted array of (element, atoms), summing repeated elements."""
    symbols = F.regexp_extract_all(formula, F.lit(TERM_PATTERN), 1)

    def count_element_atoms(symbol: Column) -> Column:
        counts = F.regexp_extract_all(
            formula, F.concat(symbol, F.lit("(?![a-z])([0-9]*)")), 1
        )
        return F.aggregate(
            counts,
            F.lit(0).cast("bigint"),
            lambda acc, count: acc
            + F.when(count == "", 1).otherwise(count.cast("bigint")),
        )

    return F.transform(
        F.sort_array(F.array_distinct(symbols)),
        lambda symbol: F.struct(
            symbol.alias("element"), count_element_atoms(symbol).alias("atoms")
        ),
    )


def atom_count(formula: Column) -> Column:
    """Return the total number of atoms in a valid formula."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(atoms(formula), zero, lambda acc, term: acc + term["atoms"])


def composition(formula: Column) -> Column:
    """Return the canonical form of a formula, e.g. `C1H4O1` for `CH3OH`."""
    terms = F.transform(
        atoms(formula), lambda term: F.concat(term["element"], term["atoms"])
    )
    return F.array_join(terms, "")
