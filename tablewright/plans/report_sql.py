"""DuckDB reference queries for `tablewright.plans.report`."""

from tablewright.plans.catalog_sql import (
    FLAT_CATALOG_SQL,
    LOADED_CATALOG,
    STORED_LINKS,
    UPSERTED_MOVIES_SQL,
)
from tablewright.plans.inbox_sql import STAGED_RENTALS_SQL


def build_report_sql(rentals: str, accounts: str, movies: str) -> str:
    """Build the report as a plain GROUP BY. Requires ``genre_links`` and ``director_links``."""
    return f"""
SELECT * EXCLUDE (movie_id) FROM (
    SELECT movie_id, title AS movie_title, release_date, director_links.name AS director_name,
        customer_name, age,
            string_agg(genre_links.name, ', ' ORDER BY genre_links.name) AS genre_names,
        rental_date, return_date
    FROM {rentals} JOIN {accounts} USING (customer_id) JOIN {movies} USING (movie_id)
        JOIN director_links USING (movie_id) JOIN genre_links USING (movie_id)
    GROUP BY ALL
)"""


RENTAL_REPORT_SQL = (
    f"WITH {STORED_LINKS} {build_report_sql('rentals', 'rental_customers', 'movies')}"
)

EXPORTED_REPORT_SQL = f"SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({RENTAL_REPORT_SQL})"

MONTHLY_MANIFEST_SQL = f"""
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month_start, count(*) AS record_count,
    count(*) - count(return_date) AS open_count
FROM ({RENTAL_REPORT_SQL}) GROUP BY 1"""

MOVIE_FILE_REPORT_SQL = f"WITH {LOADED_CATALOG} {build_report_sql('rentals', 'rental_customers', 'loaded_movies')}"

RENTAL_DETAILS_SQL = f"""
SELECT rental_id, title AS movie_title, release_date, director_names, customer_name, age,
    genre_names, rental_date, return_date
FROM rentals LEFT JOIN rental_customers USING (customer_id)
    LEFT JOIN ({FLAT_CATALOG_SQL}) USING (movie_id)"""

MISSING_RENTALS_SQL = f"""
WITH {STORED_LINKS}
SELECT * FROM (
    SELECT rental_id, customer_id, movie_id, CASE
        WHEN customer_id IS NULL THEN 'null_customer'
        WHEN customer_id NOT IN (SELECT customer_id FROM rental_customers) THEN 'unknown_customer'
        WHEN movie_id IS NULL THEN 'null_movie'
        WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
        WHEN movie_id NOT IN (SELECT movie_id FROM director_links) THEN 'no_director'
        WHEN movie_id NOT IN (SELECT movie_id FROM genre_links) THEN 'no_genre'
    END AS reason
    FROM rentals
)
WHERE reason IS NOT NULL"""

MERGED_RENTALS_SQL = """
SELECT movie_id, customer_name, age, rental_date, return_date, count(*) AS rental_count,
    count(DISTINCT customer_id) AS customer_count, min(rental_id) AS first_rental_id
FROM rentals JOIN rental_customers USING (customer_id) JOIN movies USING (movie_id)
GROUP BY ALL HAVING count(*) > 1"""

REPORT_AFTER_CHANGES_SQL = f"""
WITH genres AS (SELECT * FROM main.genres WHERE name NOT IN ('', 'N/A')), {STORED_LINKS},
revised_movies AS ({UPSERTED_MOVIES_SQL}),
all_rentals AS (
    SELECT * FROM rentals
    UNION ALL BY NAME
    SELECT * FROM ({STAGED_RENTALS_SQL}) ANTI JOIN rentals USING (rental_id)
    WHERE movie_id IN (SELECT movie_id FROM movies)
)
{build_report_sql("all_rentals", "rental_customers", "revised_movies")}"""
