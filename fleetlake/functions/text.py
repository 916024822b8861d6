"""Text predicates and cleansing used by searches and form checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def dropped(value) -> bool:
    """A missing or 'all' filter argument drops its predicate."""
    return value is None or (isinstance(value, str) and value == "all")


def contains_any(columns: list[Column], term: str | None) -> Column:
    """Substring search ignoring case over several columns, ORed.

    ``%`` and ``_`` in the term keep their LIKE meaning.  Accents count.
    Null values never match.
    """
    if dropped(term):
        return F.lit(True)
    pattern = f"%{term}%"
    tests = [F.coalesce(c.ilike(pattern), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, tests)


def equals_arg(column: Column, value) -> Column:
    """Equality filter that a missing or 'all' argument drops."""
    if dropped(value):
        return F.lit(True)
    return F.coalesce(column == F.lit(value), F.lit(False))


def full_match(column: Column, pattern: str) -> Column:
    """The whole value matches ``pattern``; a trailing line break never passes."""
    return column.rlike(rf"\A(?:{pattern})\z")


def strip_blank(column: Column) -> Column:
    """Removes leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(column, r"\A\s+|\s+\z", "")


def digits_only(column: Column, keep: int) -> Column:
    """Every non-digit removed, then the first ``keep`` digits."""
    return F.substring(F.regexp_replace(column, r"[^0-9]", ""), 1, keep)


def blank_to_dash(column: Column) -> Column:
    """'-' for a value that is null or empty after trimming, else the value as stored."""
    return F.when(F.coalesce(strip_blank(column), F.lit("")) == "", F.lit("-")).otherwise(column)
