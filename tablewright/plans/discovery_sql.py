"""DuckDB SQL reference queries for `tablewright.plans.discovery`, using exact counts throughout."""

from collections.abc import Sequence

from tablewright.plans.model import (
    CATALOG_COLUMNS,
    CUSTOMER_LIST,
    MOVIE_FILE,
    RENTAL_MODEL,
    RENTALS,
)
from tablewright.plans.shared_sql import try_cast_date, try_cast_integer

_MODELLED_COLUMNS = {
    MOVIE_FILE.name: CATALOG_COLUMNS,
    CUSTOMER_LIST.name: CUSTOMER_LIST.columns,
}


def _cells(table: str, columns: Sequence[str]) -> str:
    return f"SELECT [{', '.join(columns)}] AS cells FROM {table}"


MULTIVALUED_COLUMNS_SQL = "\nUNION ALL".join(f"""
SELECT '{column}' AS column_name, count(cell) AS filled_cells,
    count(*) FILTER (WHERE contains(cell, ',')) AS multi_cells,
    CAST(max(if(cell = '', 0, len(string_split(cell, ',')))) AS INTEGER) AS max_items,
    multi_cells / nullif(filled_cells, 0) AS multi_share
FROM (SELECT "{column}" AS cell FROM movies_raw)""" for column in MOVIE_FILE.columns)

COLUMN_PROFILES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (WHERE trim(cell, ' ') IN ('', 'N/A')) AS placeholder_count,
    count({try_cast_integer("cell")}) AS integer_count, count({try_cast_date("cell")}) AS date_count,
    count(DISTINCT cell) AS distinct_count, CAST(max(length(cell)) AS INTEGER) AS max_length
FROM (SELECT "{column}" AS cell FROM {spec.name})"""
    for spec in (MOVIE_FILE, CUSTOMER_LIST)
    for column in spec.columns
)

CODE_LISTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
    string_agg(DISTINCT {column}, ', ' ORDER BY {column}) AS value_list,
    count(DISTINCT {column}) AS value_count
FROM {table}"""
    for table, column in (
        ("movies", "rating"),
        ("genres", "name"),
        ("customer_master", "gender"),
        ("customer_master", "segment"),
        ("customer_master", "country"),
    )
)

DEPENDENCY_VIOLATIONS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS check_name, {first} AS first_part, CAST({second} AS VARCHAR) AS second_part,
    count(DISTINCT [{dependent}]) AS variants, count(*) AS row_count
FROM {table} GROUP BY 2, 3 HAVING variants > 1"""
    for name, table, first, second, dependent in (
        (
            "id_to_movie",
            "movies_raw",
            "movie_id",
            "NULL",
            "title, year, rating, runtime, released",
        ),
        ("title_year_to_id", "movies_raw", "title", "year", "movie_id"),
        ("city_to_state", "customer_master", "city", "NULL", "state"),
        ("state_to_country", "customer_master", "state", "NULL", "country"),
    )
)

PAIRWISE_DEPENDENCIES_SQL = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, {columns}[x] AS determinant, {columns}[y] AS dependent,
    count(variants) AS group_count, count(*) FILTER (WHERE variants > 1) AS broken_groups,
    CAST(coalesce(sum(minority), 0) AS BIGINT) AS rows_to_fix, rows_to_fix = 0 AS holds
FROM generate_series(1, {len(columns)}) a(x) JOIN generate_series(1, {len(columns)}) b(y) ON x <> y
LEFT JOIN (
    SELECT x, y, count(*) AS variants, sum(n) - max(n) AS minority
    FROM (
        SELECT x, y, cells[x] AS x_value, cells[y] AS y_value, count(*) AS n
        FROM (
            SELECT *, generate_subscripts(cells, 1) AS y
            FROM (SELECT *, generate_subscripts(cells, 1) AS x FROM ({_cells(table, columns)}))
        )
        GROUP BY ALL
    )
    GROUP BY x, y, x_value
) USING (x, y)
GROUP BY x, y""" for table, columns in _MODELLED_COLUMNS.items())

CANDIDATE_KEYS_SQL = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, array_to_string(chosen, ', ') AS key_columns,
    CAST(len(chosen) AS INTEGER) AS key_size
FROM (
    WITH subsets AS (
        SELECT mask, [(mask >> i) & 1 = 1 FOR i IN range({len(columns)})] AS picks
        FROM range(1, {2 ** len(columns)}) t(mask)
    ),
    unique_subsets AS (
        SELECT * FROM subsets WHERE mask NOT IN (
            SELECT mask FROM subsets, (SELECT DISTINCT * FROM ({_cells(table, columns)}))
            GROUP BY mask, list_where(cells, picks) HAVING count(*) > 1
        )
    )
    SELECT list_where({columns}, picks) AS chosen FROM unique_subsets whole
    WHERE NOT EXISTS (
        FROM unique_subsets part
        WHERE part.mask <> whole.mask AND part.mask & whole.mask = part.mask
    )
)""" for table, columns in _MODELLED_COLUMNS.items())

CITIES_SQL = """
SELECT city, state, country,
    row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, country NULLS FIRST)
        AS city_id,
    dense_rank() OVER (ORDER BY state NULLS FIRST, country NULLS FIRST) AS state_id,
    count(*) AS customers
FROM customer_master GROUP BY city, state, country"""

EXACT_DISTINCTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count("{column}") AS filled_count,
    count(DISTINCT "{column}") AS distinct_count
FROM {spec.name}"""
    for spec in (MOVIE_FILE, CUSTOMER_LIST, RENTALS)
    for column in spec.columns
)

HOT_KEYS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
    CAST(sum(count(*)) OVER () AS BIGINT) AS filled_count, count(*) AS count_estimate
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
QUALIFY 100 * count_estimate >= filled_count"""
    for table, column in (
        ("rentals", "movie_id"),
        ("rentals", "customer_id"),
        ("customer_audit_log", "customer_id"),
    )
)

_ALL_CELLS = " UNION ALL ".join(f"""SELECT '{spec.name}' AS owner, name, cell
    FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {spec.name})
        ON COLUMNS(*) INTO NAME name VALUE cell
    )""" for spec in (*RENTAL_MODEL, MOVIE_FILE, CUSTOMER_LIST))

POSSIBLE_REFERENCES_SQL = f"""
WITH counted AS (
    SELECT owner, name, cell, count(*) AS uses, count(*) OVER whole AS n_values,
        sum(count(*)) OVER whole AS n_rows
    FROM ({_ALL_CELLS}) GROUP BY owner, name, cell WINDOW whole AS (PARTITION BY owner, name)
)
SELECT child.owner AS child_table, child.name AS child_column, parent.owner AS parent_table,
    parent.name AS parent_column, max(child.n_values) AS child_values, count(*) AS shared_values,
    (max(child.n_rows) - sum(child.uses))::BIGINT AS orphan_rows,
    max(parent.n_values) = max(parent.n_rows) AS parent_unique,
    parent_unique AND orphan_rows = 0 AS can_declare
FROM counted child JOIN counted parent ON child.cell = parent.cell AND child.owner <> parent.owner
GROUP BY 1, 2, 3, 4"""
