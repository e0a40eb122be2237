"""DuckDB reference queries for `tablewright.plans.statistics`, with exact values for estimates."""

_NAMES = """
genre_names AS (
    SELECT DISTINCT movie_id, name AS genre_name FROM movie_genres JOIN genres USING (genre_id)
),
director_names AS (
    SELECT DISTINCT movie_id, name AS director_name
    FROM movie_directors JOIN directors USING (director_id)
)"""

GENRE_MONTHLY_RENTALS_SQL = f"""
WITH {_NAMES}
SELECT genre_name, CAST(date_trunc('month', rental_date) AS DATE) AS month_start,
    count(*) AS rental_count, count(DISTINCT customer_id) AS customer_count,
    count(*) - count(return_date) AS open_count,
    avg(return_date - rental_date) FILTER (WHERE return_date >= rental_date) AS mean_days_out
FROM rentals JOIN genre_names USING (movie_id)
WHERE rental_date IS NOT NULL GROUP BY 1, 2"""

TOP_DIRECTORS_SQL = f"""
WITH {_NAMES}
SELECT genre_name,
    row_number() OVER (PARTITION BY genre_name ORDER BY count(*) DESC, director_name)::INTEGER
        AS place,
    director_name, count(*) AS rental_count, count(DISTINCT movie_id) AS movie_count
FROM rentals JOIN genre_names USING (movie_id) JOIN director_names USING (movie_id)
GROUP BY genre_name, director_name QUALIFY place <= 10"""

CUSTOMER_SUMMARIES_SQL = f"""
WITH {_NAMES},
favourites AS (
    SELECT customer_id, genre_name AS top_genre
    FROM rentals JOIN genre_names USING (movie_id) WHERE genre_name NOT IN ('', 'N/A')
    GROUP BY customer_id, genre_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, genre_name) = 1
)
SELECT customer_id, customer_name, count(rental_id) AS rental_count,
    count(rental_id) - count(return_date) AS open_count, count(DISTINCT movie_id) AS movie_count,
    min(rental_date) AS first_rental, max(rental_date) AS last_rental, top_genre
FROM rental_customers LEFT JOIN rentals USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY ALL"""

OPEN_RENTALS_SQL = """
WITH spans AS (
    SELECT rental_date, return_date, count(*) AS n FROM rentals
    WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)
    GROUP BY ALL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(rental_date), max(rental_date), INTERVAL 1 DAY)) AS DATE)
        AS calendar_date
    FROM spans
)
SELECT calendar_date,
    CAST(sum(if(rental_date = calendar_date, n, 0)) AS BIGINT) AS rented,
    CAST(sum(if(return_date = calendar_date, n, 0)) AS BIGINT) AS returned,
    CAST(coalesce(sum(n), 0) AS BIGINT) - returned AS still_out
FROM calendar LEFT JOIN spans
    ON calendar_date BETWEEN rental_date AND coalesce(return_date, DATE '9999-12-31')
GROUP BY calendar_date"""

LONGEST_OPEN_RENTALS_SQL = """
SELECT rental_id, rental_date, title, customer_name, phone, email
FROM rentals LEFT JOIN rental_customers USING (customer_id) LEFT JOIN movies USING (movie_id)
WHERE return_date IS NULL AND rental_date IS NOT NULL
ORDER BY rental_date, rental_id LIMIT 100"""

EXACT_GENRE_RENTERS_SQL = f"""
WITH {_NAMES}
SELECT genre_name, period_name, count(DISTINCT customer_id) AS renters
FROM (
    SELECT genre_name, customer_id,
        unnest([strftime(rental_date, '%Y-%m'), strftime(rental_date, '%Y'), 'all']) AS period_name
    FROM rentals JOIN genre_names USING (movie_id)
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
)
GROUP BY ALL"""

SORTED_DAYS_OUT_SQL = """
SELECT rating, list_sort(list(return_date - rental_date)) AS days
FROM rentals JOIN movies USING (movie_id) WHERE return_date >= rental_date GROUP BY rating"""
