"""DuckDB SQL equivalents of the plans in `tablewright.plans.checks`."""

from tablewright.plans.shared_sql import (
    DATE_FORM,
    INTEGER_FORM,
    try_cast_date,
    try_cast_integer,
    items,
)

DUPLICATE_VALUES_SQL = """
SELECT check_name, key_text, count(*) AS row_count
FROM (
    SELECT 'customer_key' AS check_name, customer_id AS key_text FROM customer_master
    UNION ALL SELECT 'email', email FROM rental_customers
    UNION ALL SELECT 'rental', customer_id || '|' || movie_id || '|' || rental_date FROM rentals
)
WHERE key_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

MOVIE_KEY_VIOLATIONS_SQL = f"""
SELECT check_name, movie_id, genre,
    if(movie_id IS NULL OR (check_name = 'movie_genre' AND genre IS NULL), 'null_key', 'repeated')
        AS problem,
    count(*) AS row_count
FROM (
    SELECT 'movie_genre' AS check_name, movie_id, {items("movies_raw.genre")} AS genre
    FROM movies_raw
    UNION ALL SELECT 'movie_genre', movie_id, NULL FROM movies_raw WHERE genre IS NULL
    UNION ALL SELECT 'movie', movie_id, NULL FROM movies_raw
)
GROUP BY check_name, movie_id, genre HAVING problem = 'null_key' OR count(*) > 1"""

MISSING_VALUES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(*) = count({column}) AS passed
FROM {table}"""
    for table, columns in {
        "rental_customers": ["customer_id", "customer_name"],
        "rentals": ["rental_id", "rental_date"],
        "movies_raw": ["movie_id", "title"],
        "customer_master": ["customer_id"],
        "customer_changes": ["customer_id", "operation"],
    }.items()
    for column in columns
)

OVERLONG_VALUES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, row_key, bad_value,
    CAST(length(rtrim(bad_value, ' ')) AS INTEGER) AS value_length, {max_length} AS max_length
FROM (
    SELECT CAST({key_column} AS VARCHAR) AS row_key,
        {items(column) if column == "genre" else column} AS bad_value
    FROM {table}
)
WHERE value_length > max_length"""
    for table, key_column, max_lengths in (
        (
            "rental_customers",
            "customer_id",
            {"customer_name": 100, "gender": 1, "phone": 20, "email": 100},
        ),
        ("movies_raw", "movie_id", {"rating": 50, "runtime": 40, "genre": 255}),
    )
    for column, max_length in max_lengths.items()
)

CAST_FAILURES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{column}' AS column_name, {column} AS bad_value,
    if(regexp_full_match({column}, '{pattern}'), 'out_of_range', 'malformed') AS problem,
    count(*) AS row_count
FROM movies_raw WHERE title IS NOT NULL AND {column} IS NOT NULL AND {cast_expr} IS NULL
GROUP BY {column}"""
    for column, pattern, cast_expr in (
        ("movie_id", INTEGER_FORM, try_cast_integer("movie_id")),
        ("year", INTEGER_FORM, try_cast_integer("year", "INTEGER")),
        ("released", DATE_FORM, try_cast_date("released")),
    )
)

MISSING_PARENTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{child_table}' AS child_table, '{column}' AS child_column, {column} AS missing_id,
    count(*) AS row_count
FROM {child_table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child_table, column, parent_table in (
        ("rentals", "customer_id", "rental_customers"),
        ("rentals", "movie_id", "movies"),
        ("movie_genres", "movie_id", "movies"),
        ("movie_genres", "genre_id", "genres"),
        ("movie_directors", "movie_id", "movies"),
        ("movie_directors", "director_id", "directors"),
    )
)

AUDIT_KEY_PROBLEMS_SQL = f"""
SELECT customer_id AS customer_key,
    CASE WHEN customer_id IS NULL THEN 'null_key' WHEN log_key IS NULL THEN 'not_integer'
        ELSE 'shared_number'
    END AS problem,
    log_key, if(log_key IS NULL, NULL, count(*) OVER (PARTITION BY log_key)) AS spellings
FROM (SELECT customer_id, {try_cast_integer("customer_id")} AS log_key FROM customer_master)
QUALIFY log_key IS NULL OR spellings > 1"""

DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM rental_customers
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') FROM rental_customers
    WHERE regexp_matches(phone, '[0-9]')
),
steps AS (
    SELECT DISTINCT a.customer_id AS origin, b.customer_id AS reached
    FROM contacts a JOIN contacts b USING (contact)
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM rental_customers
    UNION
    SELECT customer_id, steps.reached FROM reach JOIN steps ON origin = reach.reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach GROUP BY customer_id"""

DIRECTOR_NAME_VARIANTS_SQL = """
WITH spelled AS (
    SELECT min(director_id) AS id, name, lower(name) AS lowered,
        [left(lowered, i) || substring(lowered, i + 2) FOR i IN range(length(lowered))] AS shortened
    FROM directors GROUP BY name
)
SELECT a.id AS first_id, b.id AS second_id, a.name AS first_name, b.name AS second_name,
    CAST(a.lowered <> b.lowered AS INTEGER) AS distance
FROM spelled a JOIN spelled b ON a.id < b.id AND abs(length(a.lowered) - length(b.lowered)) <= 1
WHERE list_contains(a.shortened, b.lowered) OR list_contains(b.shortened, a.lowered)
    OR list_bool_or([a.shortened[i + 1] = b.shortened[i + 1] FOR i IN range(length(a.lowered))])"""
