"""RFC 4180 CSV parsing implemented as column expressions.

Spark's CSV reader takes one delimiter per job, silently repairs malformed quoting and rewrites
line breaks inside quotes. Rejecting invalid files and loading valid ones losslessly requires the
strict grammar, which is defined here by three regular expressions.

Lines end in LF or CRLF, and empty ones are skipped. An unquoted empty field is null and ``""`` is
the empty string. Spaces and backslashes are ordinary characters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.errors import CsvFormatError

_RESERVED = ('"', "\r", "\n")

# <d> is a placeholder for the delimiter. All repetition is possessive, which keeps matching
# linear and JVM stack usage constant regardless of field length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^"\r\n<d>]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:<d>{_FIELD})*+"
_RECORD_OR_REST = rf"(?s)(?!\r?\n|\z)(?:{_RECORD}(?=\r?\n|\z)|.++)"


def validate_delimiter(delimiter: str) -> None:
    if len(delimiter) != 1 or delimiter in _RESERVED:
        raise CsvFormatError(
            f"The delimiter must be one character and no quote or line end, not {delimiter!r}."
        )


def is_valid_delimiter(delimiter: Column) -> Column:
    return (F.length(delimiter) == 1) & ~delimiter.isin(*_RESERVED)


def split_lines(content: Column) -> Column:
    """Split text into lines on LF, CRLF or CR, ignoring quoting."""
    return F.regexp_extract_all(content, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)


def record_texts(content: Column, delimiter: Column) -> Column:
    """A file's records, without their line ends. One with broken quoting runs to the end."""
    return F.regexp_extract_all(content, _pattern(_RECORD_OR_REST, delimiter), 0)


def parse_record(record: Column, delimiter: Column) -> Column:
    """Parse a record into its field values, or return null if its quoting is malformed."""
    # Unlike `rlike`, `regexp_instr` recompiles a non-literal pattern only when it changes.
    is_well_formed = F.regexp_instr(record, _pattern(rf"\A{_RECORD}\z", delimiter)) > 0
    matched_fields = F.regexp_extract_all(
        F.concat(record, delimiter), _pattern(f"({_FIELD})<d>", delimiter), 1
    )
    raw_fields = F.when(
        ~record.contains('"'), F.split(record, _escape_delimiter(delimiter))
    ).when(is_well_formed, matched_fields)
    return F.transform(raw_fields, _unquote_field)


def parse_header(content: Column, delimiter: Column) -> Column:
    """Return the column names from a file's first record, without parsing the rest.

    Returns null if there is no record, its quoting is malformed or the delimiter is invalid.
    """
    first_record = F.array(
        F.regexp_substr(content, _pattern(_RECORD_OR_REST, delimiter))
    )
    fields = F.get(
        F.transform(first_record, lambda record: parse_record(record, delimiter)), 0
    )
    return F.when(is_valid_delimiter(delimiter), to_column_names(fields))


def to_column_names(fields: Column) -> Column:
    """Convert header fields to column names. An empty field becomes ``''``, quoted or not."""
    return F.transform(fields, lambda field: F.coalesce(field, F.lit("")))


def has_invalid_names(names: Column) -> Column:
    """Check for empty names or case-insensitive duplicates; neither is valid in a table schema."""
    distinct_names = F.array_distinct(F.transform(names, lambda name: F.lower(name)))
    return F.array_contains(names, "") | (
        F.array_size(distinct_names) < F.array_size(names)
    )


def has_unbalanced_quotes(line: Column) -> Column:
    """Check for an odd quote count, meaning the line opens or closes a multiline quoted field."""
    quote_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit('"'), F.lit(""))
    )
    return quote_count.bitwiseAND(1) == 1


def _unquote_field(raw: Column) -> Column:
    unquoted = F.substring(raw, 2, F.length(raw) - 2)
    return F.when(
        raw.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(raw != "", raw)


def _escape_delimiter(delimiter: Column) -> Column:
    needs_escape = F.contains(F.lit(string.punctuation), delimiter)
    return F.concat_ws("", F.when(needs_escape, "\\"), delimiter)


def _pattern(template: str, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("<d>"), _escape_delimiter(delimiter))
