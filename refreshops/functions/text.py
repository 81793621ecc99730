"""Cleaning and strict parsing of strings from users and external systems."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)

from refreshops.functions import ColumnOrName, column

# Key function for comparing names, IDs and results: either the identity or ``name_key``.
Comparison = Callable[[ColumnOrName], Column]

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    value = column(text)
    return when(value != "", value)


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return null_if_empty(btrim(text, lit(WHITESPACE)))


def split_names(text: ColumnOrName) -> Column:
    """Split on ``|`` into distinct, trimmed, non-empty names. Null yields an empty array."""
    parts = split(coalesce(text, lit("")), r"\|")
    return array_distinct(array_compact(transform(parts, trimmed)))


def whole_number(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, returning null if invalid."""
    value = column(text)
    return when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast("int"))


def name_key(text: ColumnOrName) -> Column:
    """Lowercase and strip trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(text))


def get_comparison_key(case_insensitive: bool) -> Comparison:
    """Return ``name_key`` for case-insensitive matching, or ``column`` for exact matching."""
    return name_key if case_insensitive else column


def unquoted(text: ColumnOrName) -> Column:
    """Clean up log writer artefacts: strip enclosing quotes and convert ``null`` text to null."""
    return nullif(regexp_replace(text, r"(?s)\A'(.*)'\z", "$1"), lit("null"))


def build_job_name(
    item: ColumnOrName, item_type: ColumnOrName, workspace: ColumnOrName
) -> Column:
    """Build an item's job name as ``item - type - workspace``, skipping null parts."""
    return concat_ws(" - ", item, item_type, workspace)
