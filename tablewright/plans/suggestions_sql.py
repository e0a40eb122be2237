"""DuckDB queries for the training and evaluation data of `tablewright.plans.suggestions`."""

from tablewright.plans.shared_sql import try_cast_integer

LABELLED_MOVIES_SQL = f"""
SELECT id AS movie_id,
    CASE WHEN min(label) IS NULL THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END
        AS split_name,
    min(label) AS known_genre
FROM (
    SELECT {try_cast_integer("movie_id")} AS id,
        nullif(nullif(trim(string_split(genre, ',')[1], ' '), ''), 'N/A') AS label
    FROM movies_raw
)
WHERE id IS NOT NULL GROUP BY id"""

KNOWN_RENTALS_SQL = """
SELECT customer_id, movie_id, rental_date < DATE '2025-07-01' AS is_past
FROM rentals JOIN rental_customers USING (customer_id) JOIN movies USING (movie_id)
WHERE rental_date IS NOT NULL"""
