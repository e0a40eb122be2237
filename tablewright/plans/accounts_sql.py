"""DuckDB SQL equivalents of the plans in `tablewright.plans.accounts`."""

from tablewright.plans.checks_sql import DUPLICATE_ACCOUNTS_SQL
from tablewright.plans.inbox_sql import ACCEPTED_RENTAL_ROWS

CHECKED_ACCOUNTS = """
checked_accounts AS (
    SELECT *, CASE WHEN customer_name IS NULL THEN 'missing_value'
        WHEN length(rtrim(customer_name, ' ')) > 100 OR length(rtrim(gender, ' ')) > 1
            OR length(rtrim(phone, ' ')) > 20 OR length(rtrim(email, ' ')) > 100 THEN 'too_long'
        ELSE 'loaded'
    END AS status
    FROM rental_customers
),
loaded_accounts AS (SELECT * FROM checked_accounts WHERE status = 'loaded')"""


def rental_status(accounts_table: str, movies_table: str) -> str:
    return f"""CASE WHEN rental_date IS NULL THEN 'missing_value'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM {accounts_table})
            THEN 'no_customer'
        WHEN movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM {movies_table})
            THEN 'no_movie'
        ELSE 'loaded'
    END"""


LOAD_STATUSES_SQL = f"""
WITH {CHECKED_ACCOUNTS}
SELECT 'rental_customers' AS table_name, customer_id AS row_id, status FROM checked_accounts
UNION ALL
SELECT 'rentals', rental_id, {rental_status("loaded_accounts", "movies")} FROM rentals"""

UPSERTED_RENTALS_SQL = f"""
WITH {ACCEPTED_RENTAL_ROWS},
refused AS (
    SELECT file_id FROM accepted WHERE {rental_status("rental_customers", "movies")} <> 'loaded'
)
SELECT rental_id, customer_id, movie_id, rental_date, return_date, file_id
FROM (
    SELECT * FROM accepted ANTI JOIN refused USING (file_id) UNION ALL BY NAME SELECT * FROM rentals
)
QUALIFY row_number() OVER (
    PARTITION BY rental_id ORDER BY received_at DESC NULLS LAST, file_id DESC
) = 1"""

DELETE_OUTCOMES_SQL = """
WITH accounts AS (
    SELECT *, (SELECT count(*) FROM rentals r WHERE r.customer_id = c.customer_id)
        AS blocking_rentals
    FROM rental_customers c
)
SELECT *, max(blocking_rentals) OVER (PARTITION BY request) = 0 AS deleted
FROM (
    SELECT 'withdrawn_movies' AS request, movie_id AS row_id,
        (SELECT count(*) FROM rentals r WHERE r.movie_id = m.movie_id) AS blocking_rentals
    FROM movies m WHERE rating = 'WITHDRAWN'
    UNION ALL SELECT 'unreachable_customers', customer_id, blocking_rentals FROM accounts
        WHERE phone IS NULL AND email IS NULL
    UNION ALL SELECT 'idle_customers', customer_id, 0 FROM accounts WHERE blocking_rentals = 0
)"""

GENERATED_IDS_SQL = f"""
WITH {CHECKED_ACCOUNTS},
numbered AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS account FROM loaded_accounts
)
SELECT 'rental_customers' AS table_name, customer_id AS source_id, account AS new_id FROM numbered
UNION ALL BY NAME
SELECT 'rentals' AS table_name, rental_id AS source_id,
    row_number() OVER (ORDER BY return_date IS NULL, rental_id) AS new_id,
    account AS customer_id, movie_id, rental_date, return_date
FROM (SELECT * FROM rentals WHERE {rental_status("loaded_accounts", "movies")} = 'loaded')
    LEFT JOIN numbered USING (customer_id)"""


def _first_usable(column: str) -> str:
    is_missing = f"coalesce(trim({column}::VARCHAR, ' ') IN ('', 'N/A'), true)"
    return f"first({column} ORDER BY {is_missing}, member) AS {column}"


MERGED_ACCOUNTS_SQL = f"""
WITH members AS (
    SELECT * EXCLUDE (customer_id), c.customer_id AS member,
        (SELECT count(*) FROM rentals r WHERE r.customer_id = c.customer_id) AS own_rentals
    FROM rental_customers c JOIN ({DUPLICATE_ACCOUNTS_SQL}) USING (customer_id)
)
SELECT group_id AS customer_id, {", ".join(map(_first_usable, ["customer_name", "gender", "age"]))},
    arg_min(phone, member) FILTER (WHERE regexp_matches(phone, '[0-9]')) AS phone,
    arg_min(email, member) FILTER (WHERE contains(email, '@')) AS email,
    count(*) AS account_count, sum(own_rentals)::BIGINT AS rental_count,
    sum(if(member = group_id, 0, own_rentals))::BIGINT AS moved_rentals
FROM members GROUP BY group_id"""
