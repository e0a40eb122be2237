"""Strict casts from strings.

Spark's built-in casts accept ``'1999'`` as a date and a tab before a number, and whether they fail
depends on the session's ANSI mode. These casts return null for anything but the documented format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
)

from tablewright.functions.columns import named

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DATE_PATTERN = r"\A *+[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *+\z"


def matches_type_format(text: Column | str, data_type: DataType) -> Column:
    """Check whether ``text`` matches the format of ``data_type``, even if it is out of range."""
    text = named(text)
    if isinstance(data_type, IntegralType):
        return text.rlike(_INTEGER_PATTERN)
    if isinstance(data_type, DateType):
        return text.rlike(_DATE_PATTERN)
    return text.try_cast(data_type.simpleString()).isNotNull()


def parse_as(text: Column | str, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, or return null if invalid. Surrounding spaces are allowed."""
    text = named(text)
    if isinstance(data_type, StringType):
        return text
    trimmed = F.trim(text)
    is_valid = matches_type_format(text, data_type)
    if isinstance(data_type, DateType):
        is_valid &= ~trimmed.startswith("0000")
    return F.when(is_valid, trimmed.try_cast(data_type.simpleString()))


def to_bigint(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or return null if invalid."""
    return parse_as(text, LongType())


def to_int(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, or return null if invalid."""
    return parse_as(text, IntegerType())


def to_date(text: Column | str) -> Column:
    """Parse a ``yyyy-M-d`` date in the years 1 to 9999, or return null if invalid."""
    return parse_as(text, DateType())
