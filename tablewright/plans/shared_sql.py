"""DuckDB fragments shared by the ``*_sql`` modules: strict casts, CSV parsing and row images."""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.plans.model import CUSTOMER_LIST

CUSTOMER_COLUMNS = ", ".join(CUSTOMER_LIST.columns)

KNOWN_OPERATION = "operation IN ('INSERT', 'UPDATE', 'UPSERT', 'DELETE')"

INTEGER_FORM = " *[+-]?[0-9]+ *"
DATE_FORM = " *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *"


def try_cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{INTEGER_FORM}')"
        f" THEN try_cast(trim({expr}, ' ') AS {sql_type}) END"
    )


def try_cast_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{DATE_FORM}') AND trim({expr}, ' ') >= '0001'"
        f" THEN try_cast(trim({expr}, ' ') AS DATE) END"
    )


def items(expr: str) -> str:
    """Return SQL that explodes a comma-separated string into one row per trimmed item."""
    return f"trim(unnest(string_split({expr}, ',')), ' ')"


def customer_image(**overrides: str) -> str:
    """Return SQL for the in-scope customer columns as JSON, with optional expression overrides."""
    pairs = ", ".join(
        f"'{name}', {overrides.get(name, name)}" for name in CUSTOMER_LIST.columns
    )
    return f"CAST(json_object({pairs}) AS VARCHAR)"


def select_fields_by_position(columns: Sequence[str]) -> str:
    return ", ".join(
        f'fields[{index}] AS "{name}"' for index, name in enumerate(columns, start=1)
    )


def csv_records(delimiter: str = "delimiter", feed: str | None = None) -> str:
    """Build the ``records`` CTE with ``file_id``, ``record_no``, ``raw_record`` and ``fields``.

    Lines are concatenated while the running quote count is odd. The first malformed record
    consumes the rest of its file.
    """
    return rf"""
lines AS (
    SELECT file_id, {delimiter} AS sep, unnest(parts) AS line,
        generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS parts FROM csv_files)
    WHERE length({delimiter}) = 1 AND {f"feed = '{feed}'" if feed else "true"}
),
quoted_lines AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS quotes_before
    FROM lines
),
chunks AS (
    SELECT file_id, sep, first_line, string_agg(line, '' ORDER BY line_no) AS chunk,
        regexp_replace(chunk, '\r?\n$', '') AS body,
        printf('("(?:[^"]|"")*"|[^"\x{{%x}}]*)\x{{%x}}', unicode(sep), unicode(sep))
            AS field_pattern,
        regexp_full_match(body || sep, '(?:' || field_pattern || ')+') AS is_sound
    FROM (
        SELECT *, max(line_no) FILTER (WHERE quotes_before % 2 = 0)
            OVER (PARTITION BY file_id ORDER BY line_no) AS first_line
        FROM quoted_lines
    )
    GROUP BY file_id, sep, first_line
),
breaks AS (SELECT file_id, min(first_line) AS broken_at FROM chunks WHERE NOT is_sound GROUP BY 1),
records AS (
    SELECT file_id, raw_record, fields,
        CAST(row_number() OVER (PARTITION BY file_id ORDER BY first_line) - 1 AS INTEGER)
            AS record_no
    FROM (
        SELECT file_id, first_line, body AS raw_record, [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(body || sep, field_pattern, 1)
        ] AS fields
        FROM chunks LEFT JOIN breaks USING (file_id)
        WHERE body <> '' AND (broken_at IS NULL OR first_line < broken_at)
        UNION ALL
        SELECT file_id, broken_at, string_agg(chunk, '' ORDER BY first_line), NULL
        FROM chunks JOIN breaks USING (file_id)
        WHERE first_line >= broken_at
        GROUP BY file_id, broken_at
    )
)"""


def positional_rows(feed: str, columns: Sequence[str]) -> str:
    """Build the ``delivered`` CTE, which maps a feed's fields to string columns by position.

    Files with a malformed record, or a data row with the wrong field count, are skipped entirely.
    """
    return f"""{csv_records("','", feed)},
delivered AS (
    SELECT file_id, received_at, {select_fields_by_position(columns)}
    FROM records JOIN csv_files USING (file_id)
    WHERE record_no > 0 AND file_id NOT IN (
        SELECT file_id FROM records
        WHERE fields IS NULL OR (record_no > 0 AND len(fields) <> {len(columns)})
    )
)"""
