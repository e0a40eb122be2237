"""DuckDB reference queries for the streaming jobs' output after all input has been processed.

The audited table and the report table converge to their batch equivalents and reuse their SQL.
"""

from tablewright.plans.accounts_sql import UPSERTED_RENTALS_SQL, rental_status
from tablewright.plans.catalog_sql import STORED_LINKS
from tablewright.plans.customers_sql import LATEST_CHANGES
from tablewright.plans.model import CUSTOMER_LIST
from tablewright.plans.report_sql import build_report_sql
from tablewright.plans.shared_sql import csv_records, try_cast_integer, items

LATEST_STATES_SQL = f"""
WITH {LATEST_CHANGES}
SELECT customer_id,
    {", ".join(f"if(operation = 'DELETE', NULL, {c}) AS {c}" for c in CUSTOMER_LIST.columns[1:])},
    operation = 'DELETE' AS is_deleted, change_id, changed_at
FROM latest"""

HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS hour_start, operation,
    count(DISTINCT change_id) AS change_count, count(DISTINCT customer_id) AS customer_count
FROM customer_changes GROUP BY ALL"""

FILE_LEDGER_SQL = f"""
WITH {csv_records()},
feeds(feed, width) AS (VALUES ('customers', 8), ('rentals', 5), ('movies', 17))
SELECT file_id, feed,
    CASE WHEN width IS NULL THEN 'unknown_feed'
        WHEN length(delimiter) <> 1 OR count(fields) < count(record_no)
            OR bool_or(record_no > 0 AND len(fields) <> width) THEN 'malformed'
        WHEN max(record_no) > 0 THEN 'loaded' ELSE 'empty'
    END AS status,
    CAST(if(status = 'loaded', max(record_no), 0) AS BIGINT) AS row_count
FROM csv_files LEFT JOIN feeds USING (feed) LEFT JOIN records USING (file_id)
GROUP BY file_id, feed, width, delimiter"""

LINKED_NAMES_SQL = f"""
WITH titled AS (SELECT {try_cast_integer("movie_id")} AS id, * FROM movies_raw WHERE title IS NOT NULL)
SELECT kind, id AS movie_id, name
FROM (
    SELECT 'genre' AS kind, id, {items("genre")} AS name FROM titled
    UNION SELECT 'director', id, {items("director")} FROM titled
)
WHERE id IS NOT NULL AND (kind = 'genre' OR name NOT IN ('', 'N/A'))"""

RENTAL_STATUS_COUNTS_SQL = f"""
SELECT rental_date, status, count(*) AS rental_count
FROM (SELECT rental_date, {rental_status("rental_customers", "movies")} AS status FROM rentals)
GROUP BY ALL"""

REPORT_AFTER_RETURNS_SQL = f"""
WITH {STORED_LINKS}, final_rentals AS ({UPSERTED_RENTALS_SQL})
{build_report_sql("final_rentals", "rental_customers", "movies")}"""
