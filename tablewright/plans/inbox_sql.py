"""DuckDB SQL reference queries for `tablewright.plans.inbox`."""

from tablewright.plans.model import CUSTOMER_LIST, FEEDS, MOVIE_FILE, RENTALS
from tablewright.plans.shared_sql import (
    csv_records,
    try_cast_date,
    try_cast_integer,
    positional_rows,
)

_HEADERS = f"""{csv_records()},
headers AS (
    SELECT file_id, [coalesce(field, '') FOR field IN fields] AS header,
        [replace(lower(trim(field, ' ')), ' ', '_') FOR field IN header] AS normalized
    FROM records WHERE record_no = 0 AND fields IS NOT NULL
),
sound_files AS (
    SELECT file_id, count(*) - 1 AS data_records FROM records GROUP BY file_id
    HAVING count(fields) = count(*) AND count(DISTINCT len(fields)) = 1
)"""

TEXT_LINES_SQL = r"""
SELECT file_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS line
FROM (
    SELECT file_id,
        string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
    FROM csv_files WHERE content <> ''
)"""

HEADER_SCHEMAS_SQL = f"""
WITH {_HEADERS},
header_fields AS (
    SELECT file_id, generate_subscripts(header, 1) AS field_no, unnest(header) AS column_name,
        len(header) AS column_count
    FROM headers
)
SELECT file_id, CAST(coalesce(field_no, 0) AS INTEGER) AS field_no, column_name,
    CAST(coalesce(column_count, 0) AS INTEGER) AS column_count,
    CASE WHEN column_name IS NULL THEN 'no_header'
        WHEN column_name = '' THEN 'empty_name'
        WHEN count(*) OVER (PARTITION BY file_id, lower(column_name)) > 1 THEN 'repeated_name'
    END AS problem
FROM csv_files LEFT JOIN header_fields USING (file_id)"""

HEADER_DRIFT_SQL = f"""
WITH {_HEADERS},
feeds(feed, expected) AS (
    VALUES {", ".join(f"('{feed}', {spec.columns})" for feed, spec in FEEDS.items())}
)
SELECT file_id,
    CASE WHEN normalized IS NULL THEN 'no_header'
        WHEN normalized = expected THEN 'same'
        WHEN list_sort(normalized) = list_sort(expected) THEN 'reordered'
        ELSE 'different'
    END AS verdict,
    list_aggregate([n FOR n IN expected IF NOT list_contains(normalized, n)], 'string_agg', ', ')
        AS missing_names,
    list_aggregate([n FOR n IN normalized IF NOT list_contains(expected, n)], 'string_agg', ', ')
        AS extra_names,
    CASE WHEN normalized IS NOT NULL THEN CAST(len(
        [i FOR i IN range(1, len(expected) + 1) IF normalized[i] IS DISTINCT FROM expected[i]]
    ) AS INTEGER) END AS misplaced
FROM csv_files JOIN feeds USING (feed) LEFT JOIN headers USING (file_id)"""

CELLS_SQL = f"""
WITH {_HEADERS}
SELECT file_id, record_no, CAST(generate_subscripts(fields, 1) AS INTEGER) AS field_no,
    unnest(header) AS column_name, unnest(fields) AS cell_value
FROM records JOIN sound_files USING (file_id) JOIN headers USING (file_id)
WHERE record_no > 0"""

BAD_RECORDS_SQL = f"""
WITH {_HEADERS}
SELECT file_id, record_no,
    CASE WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) < len(header) THEN 'too_few' ELSE 'too_many'
    END AS problem,
    CAST(len(header) AS INTEGER) AS expected_fields, CAST(len(fields) AS INTEGER) AS found_fields,
    raw_record
FROM records LEFT JOIN headers USING (file_id)
WHERE fields IS NULL OR len(fields) <> len(header)"""

IMPORT_OUTCOMES_SQL = rf"""
WITH {_HEADERS},
files AS (
    SELECT file_id, received_at, drop_if_exists, data_records,
        regexp_replace(regexp_extract(file_path, '[^/\\]*$'), '\.[^.]*$', '') AS stem,
        coalesce(
            table_name,
            if(regexp_matches(stem, '^[0-9]'), '_', '') || regexp_replace(stem, '\W', '_', 'g')
        ) AS target_table,
        coalesce(
            target_table <> '' AND data_records >= 0 AND NOT list_contains(header, '')
                AND list_unique([lower(field) FOR field IN header]) = len(header),
            false
        ) AS is_sound
    FROM csv_files LEFT JOIN sound_files USING (file_id) LEFT JOIN headers USING (file_id)
),
checked AS (
    SELECT *, CASE WHEN NOT is_sound THEN 'malformed'
        WHEN row_number() OVER (
            PARTITION BY target_table, is_sound ORDER BY received_at, file_id
        ) = 1 THEN 'created'
        WHEN drop_if_exists THEN 'replaced' ELSE 'exists'
    END AS status
    FROM files
)
SELECT file_id, target_table, status, if(imported, data_records, NULL) AS row_count,
    if(imported, printf('Table "%s" created and data import successfully.', target_table), NULL)
        AS message,
    imported AND row_number() OVER (
        PARTITION BY target_table, imported ORDER BY received_at DESC, file_id DESC
    ) = 1 AS is_live
FROM (SELECT *, status IN ('created', 'replaced') AS imported FROM checked)"""

ACCEPTED_RENTAL_ROWS = f"""{positional_rows("rentals", RENTALS.columns)},
typed AS (
    SELECT file_id, received_at,
        {try_cast_integer("d.rental_id")} AS rental_id, {try_cast_integer("d.customer_id")} AS customer_id,
        {try_cast_integer("d.movie_id")} AS movie_id, {try_cast_date("d.rental_date")} AS rental_date,
        {try_cast_date("d.return_date")} AS return_date,
        list_count([d.rental_id, d.customer_id, d.movie_id, d.rental_date, d.return_date]) AS given
    FROM delivered d
),
accepted AS (
    SELECT * EXCLUDE (given) FROM typed WHERE file_id IN (
        SELECT file_id FROM typed GROUP BY file_id
        HAVING count(DISTINCT rental_id) = count(*) AND count(rental_date) = count(*)
            AND sum(given)
                = 2 * count(*) + count(customer_id) + count(movie_id) + count(return_date)
    )
)"""

STAGED_RENTALS_SQL = (
    f"WITH {ACCEPTED_RENTAL_ROWS} SELECT * EXCLUDE (received_at) FROM accepted"
)

STAGED_MOVIES_SQL = f"""
WITH {positional_rows("movies", MOVIE_FILE.columns)}
SELECT * EXCLUDE (received_at) FROM delivered"""

STAGED_CUSTOMERS_SQL = f"""
WITH {_HEADERS}
SELECT file_id,
    {", ".join(f"fields[list_position(normalized, '{c}')] AS {c}" for c in CUSTOMER_LIST.columns)}
FROM records JOIN sound_files USING (file_id) JOIN headers USING (file_id)
    JOIN csv_files USING (file_id)
WHERE feed = 'customers' AND record_no > 0 AND NOT list_contains(normalized, '')
    AND list_unique(normalized) = len(normalized)"""

MOVIE_FILE_SQL = "SELECT * FROM movies_raw"

RESENT_FILES_SQL = """
SELECT file_id, received_at, first_value(file_id) OVER w AS first_file_id,
    first_value(received_at) OVER w AS first_received_at
FROM csv_files
WINDOW w AS (PARTITION BY content ORDER BY received_at, file_id)
QUALIFY file_id <> first_file_id"""

REJECTED_FILES_SQL = f"""
WITH {csv_records("','")},
feeds(feed, width) AS (VALUES ('customers', 8), ('rentals', 5), ('movies', 17)),
typed AS (
    SELECT feed, file_id, record_no,
        [{try_cast_integer("field")} FOR field IN fields[1:3]] AS ids,
        [{try_cast_date("field")} FOR field IN fields[4:5]] AS days,
        CASE feed WHEN 'customers' THEN fields[1] WHEN 'rentals' THEN ids[1]::VARCHAR END
            AS row_key,
        CASE WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) <> width THEN 'field_count'
            WHEN feed <> 'rentals' THEN NULL
            WHEN fields[1] IS NULL OR fields[4] IS NULL THEN 'missing_value'
            WHEN list_count(ids) + list_count(days) < list_count(fields) THEN 'bad_value'
        END AS own_fault
    FROM records JOIN csv_files USING (file_id) JOIN feeds USING (feed)
    WHERE record_no > 0 OR fields IS NULL
),
faults AS (
    SELECT feed, file_id, record_no, CASE
        WHEN own_fault IS NOT NULL OR feed <> 'rentals' THEN own_fault
        WHEN ids[2] IS NOT NULL AND ids[2] NOT IN (SELECT customer_id FROM rental_customers)
            THEN 'no_customer'
        WHEN ids[3] IS NOT NULL AND ids[3] NOT IN (SELECT movie_id FROM movies) THEN 'no_movie'
    END AS reason
    FROM typed
    UNION ALL
    SELECT feed, file_id, max(record_no), 'repeated_key' FROM typed
    WHERE own_fault IS NULL AND row_key IS NOT NULL
    GROUP BY feed, file_id, row_key HAVING count(*) > 1
)
SELECT feed, file_id, CAST(record_no AS BIGINT) AS record_no, reason
FROM faults WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_no, reason) = 1"""
