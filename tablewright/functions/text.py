"""String helpers for delimited lists, column widths, and names derived from paths and headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import named

# Strings that represent a missing value in the source files.
PLACEHOLDERS = ("", "N/A")

# Separator between list items in reports.
LIST_SEPARATOR = ", "


def split_items(cell: Column | str, delimiter: str = ",") -> Column:
    """Split a delimited string into trimmed items. Empty items are kept, so ``''`` yields one."""
    return F.transform(
        F.split(named(cell), re.escape(delimiter)), lambda item: F.trim(item)
    )


def item_count(cell: Column | str, delimiter: str = ",") -> Column:
    """Count the items in a delimited string, including empty ones. Returns 0 for ``''``."""
    cell = named(cell)
    return F.when(cell == "", 0).otherwise(
        F.regexp_count(cell, F.lit(re.escape(delimiter))) + 1
    )


def join_items(items: Column | str) -> Column:
    """Join an array into a delimited string, or return null if the array is empty."""
    items = named(items)
    return F.when(F.array_size(items) > 0, F.array_join(items, LIST_SEPARATOR))


def is_placeholder(text: Column | str) -> Column:
    return named(text).isin(*PLACEHOLDERS)


def clean_text(text: Column | str) -> Column:
    """Trim surrounding spaces, then replace missing-value placeholders with null."""
    trimmed = F.trim(named(text))
    return F.when(~is_placeholder(trimmed), trimmed)


def rtrimmed_length(text: Column | str) -> Column:
    """Return the length without trailing spaces, which do not count towards a column's width."""
    return F.length(F.rtrim(named(text)))


def fit_width(text: Column | str, width: int, padded: bool = False) -> Column:
    """Truncate trailing spaces beyond ``width``, and right-pad to ``width`` if ``padded``.

    Values that exceed the width even without trailing spaces are returned unchanged.
    """
    text = named(text)
    fitted = F.rpad(text, width, " ") if padded else F.substring(text, 1, width)
    return F.when(rtrimmed_length(text) <= width, fitted).otherwise(text)


def table_name_from_path(path: Column | str) -> Column:
    """Derive a table name from a file path: ``in/2026 sales.v2.csv`` becomes ``_2026_sales_v2``."""
    file_name = F.substring_index(F.translate(named(path), "\\", "/"), "/", -1)
    stem = F.regexp_replace(file_name, r"\.[^.]*\z", "")
    identifier = F.regexp_replace(stem, "[^a-zA-Z0-9_]", "_")
    return F.regexp_replace(identifier, r"\A(?=[0-9])", "_")


def normalized_header_name(name: Column) -> Column:
    """Normalise a header for column matching: ``' Customer Name'`` becomes ``customer_name``."""
    return F.translate(F.lower(F.trim(name)), " ", "_")
