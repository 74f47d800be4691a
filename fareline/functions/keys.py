"""Parsing of text keys such as the zone lookup's LocationID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_ws(text: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def integer_or_null(text: Column) -> Column:
    """A text value read as a base-10 integer after trimming; null when it is not one
    or doesn't fit 64 bits. Leading zeros don't count.

    Unlike a plain cast, this never raises under ANSI mode and never truncates "2.7".
    """
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))
