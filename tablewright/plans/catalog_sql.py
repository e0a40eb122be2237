"""DuckDB SQL equivalents of the plans in `tablewright.plans.catalog`."""

from tablewright.plans.shared_sql import try_cast_date, try_cast_integer, items

_KEYED = f"keyed AS (SELECT * REPLACE ({try_cast_integer('movie_id')} AS movie_id) FROM movies_raw)"

_LOADABLE = f"""{_KEYED},
loadable AS (
    SELECT movie_id, title, {try_cast_integer("year", "INTEGER")} AS year, left(rating, 50) AS rating,
        left(runtime, 40) AS runtime_minutes, {try_cast_date("released")} AS release_date
    FROM keyed k
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
        AND (k.year IS NULL OR {try_cast_integer("k.year", "INTEGER")} IS NOT NULL)
        AND (released IS NULL OR release_date IS NOT NULL)
        AND coalesce(length(rtrim(k.rating, ' ')), 0) <= 50
        AND coalesce(length(rtrim(runtime, ' ')), 0) <= 40
)"""

LOADED_CATALOG = f"""{_LOADABLE},
loaded_movies AS (
    SELECT * FROM loadable QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY title, year, rating, runtime_minutes, release_date
    ) = 1
),
genre_links AS (
    SELECT DISTINCT movie_id, {items("genre")} AS name FROM keyed
    WHERE movie_id IN (SELECT movie_id FROM loaded_movies)
),
director_links AS (
    SELECT DISTINCT movie_id, director AS name FROM keyed
    WHERE movie_id IN (SELECT movie_id FROM loaded_movies) AND director NOT IN ('', 'N/A')
        AND NOT contains(director, ',') AND director = trim(director, ' ')
)"""

STORED_LINKS = """
genre_links AS (SELECT movie_id, name FROM movie_genres JOIN genres USING (genre_id)),
director_links AS (SELECT movie_id, name FROM movie_directors JOIN directors USING (director_id))"""

NAME_LISTS = ",".join(f"""
{kind}_lists AS (
    SELECT movie_id, string_agg(DISTINCT name, ', ' ORDER BY name) AS {kind}_names,
        CAST(count(DISTINCT name) AS INTEGER) AS {kind}_count
    FROM {kind}_links GROUP BY movie_id
)""" for kind in ("genre", "director"))

FILE_NAMES = f"""
file_genres AS (SELECT DISTINCT {items("genre")} AS name FROM movies_raw),
file_directors AS (
    SELECT name FROM (SELECT DISTINCT {items("director")} AS name FROM movies_raw)
    WHERE name NOT IN ('', 'N/A')
)"""


def _item_links(column: str) -> str:
    return f"""
SELECT * FROM (
    SELECT '{column}' AS kind, movie_id, name, dense_rank() OVER (ORDER BY name) AS name_id,
        bool_or(name = trim(split_part(cell, ',', 1), ' ')) AS is_first,
        bool_or(name = cell) AS whole_cell_match
    FROM (SELECT movie_id, {column} AS cell, {items(column)} AS name FROM keyed)
    WHERE movie_id IS NOT NULL AND name NOT IN ('', 'N/A')
    GROUP BY movie_id, name
)
WHERE movie_id IN (SELECT movie_id FROM keyed WHERE title IS NOT NULL)"""


NORMALIZED_MOVIES_SQL = f"""
WITH {LOADED_CATALOG}, {NAME_LISTS}
SELECT loaded_movies.*, genre_names, director_names
FROM loaded_movies LEFT JOIN genre_lists USING (movie_id)
    LEFT JOIN director_lists USING (movie_id)"""

REJECTED_CATALOG_ROWS_SQL = f"""
WITH {_LOADABLE}, {FILE_NAMES}
SELECT 'movies' AS table_name, movie_id, title AS name, CASE
    WHEN movie_id IS NULL THEN 'missing_value'
    WHEN {try_cast_integer("movie_id")} IS NULL OR (year IS NULL) <> ({try_cast_integer("year", "INTEGER")} IS NULL)
        OR (released IS NULL) <> ({try_cast_date("released")} IS NULL) THEN 'bad_value'
    WHEN length(rtrim(rating, ' ')) > 50 OR length(rtrim(runtime, ' ')) > 40 THEN 'too_long'
END AS reason
FROM movies_raw WHERE title IS NOT NULL AND reason IS NOT NULL
UNION ALL
SELECT table_name, CAST(movie_id AS VARCHAR), name, 'no_parent'
FROM (
    SELECT 'movie_genres' AS table_name, movie_id, {items("genre")} AS name FROM keyed
    UNION SELECT 'movie_directors', movie_id, name FROM keyed JOIN file_directors ON director = name
) ANTI JOIN loadable USING (movie_id)"""

CATALOG_ADDITIONS_SQL = f"""
WITH {_LOADABLE}, {STORED_LINKS}, {FILE_NAMES},
linkable AS (
    SELECT * FROM keyed
    WHERE movie_id IN (SELECT movie_id FROM movies UNION SELECT movie_id FROM loadable)
)
SELECT 'movies' AS table_name, movie_id, min(title) AS name
FROM loadable ANTI JOIN movies USING (movie_id) GROUP BY movie_id
UNION ALL SELECT 'genres', NULL, name FROM file_genres ANTI JOIN genres USING (name)
UNION ALL SELECT 'directors', NULL, name FROM file_directors ANTI JOIN directors USING (name)
UNION ALL SELECT 'movie_genres', * FROM (
    SELECT movie_id, {items("genre")} FROM linkable EXCEPT SELECT * FROM genre_links
)
UNION ALL SELECT 'movie_directors', * FROM (
    SELECT movie_id, director FROM linkable
    WHERE director IN (SELECT name FROM directors UNION SELECT name FROM file_directors)
    EXCEPT SELECT * FROM director_links
)"""

UPSERTED_MOVIES_SQL = f"""
WITH {_LOADABLE},
agreed AS (
    SELECT * FROM (SELECT DISTINCT * FROM loadable)
    QUALIFY count(*) OVER (PARTITION BY movie_id) = 1
)
SELECT *, if(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted') AS outcome
FROM agreed
UNION ALL
SELECT *, 'untouched' FROM movies ANTI JOIN agreed USING (movie_id)"""

FIRST_NORMAL_FORM_SQL = """
WITH by_genre AS (
    SELECT * EXCLUDE (genre), string_split(genre, ',') AS genres,
        unnest(coalesce(range(1, len(genres) + 1), [NULL])) AS genre_no
    FROM movies_raw
),
by_director AS (
    SELECT * EXCLUDE (director), string_split(director, ',') AS directors,
        unnest(coalesce(range(1, len(directors) + 1), [NULL])) AS director_no
    FROM by_genre
)
SELECT movie_id, title, year, rating, runtime, released,
    CAST(genre_no AS INTEGER) AS genre_no, trim(genres[genre_no], ' ') AS genre,
    CAST(director_no AS INTEGER) AS director_no, trim(directors[director_no], ' ') AS director
FROM by_director"""

NAME_DIMENSIONS_SQL = f"""
WITH {FILE_NAMES}
SELECT 'genre' AS kind, name, row_number() OVER (ORDER BY name) AS name_id FROM file_genres
UNION ALL
SELECT 'director', name, row_number() OVER (ORDER BY name) FROM file_directors"""

EXTENDED_DIRECTORS_SQL = f"""
WITH {FILE_NAMES}
SELECT director_id, name, false AS is_new FROM directors
UNION ALL
SELECT (SELECT coalesce(max(director_id), 0) FROM directors) + row_number() OVER (ORDER BY name),
    name, true
FROM file_directors ANTI JOIN directors USING (name)"""

ALL_DIRECTORS_SQL = f"""
WITH {_KEYED}
SELECT movie_id, name AS director_name, name_id AS director_id, whole_cell_match
FROM ({_item_links("director")})"""

LANGUAGES_AND_COUNTRIES_SQL = f"""
WITH {_KEYED}
SELECT kind, movie_id, name, name_id, is_first
FROM ({_item_links("language")} UNION ALL {_item_links("country")})"""

MERGED_LINKS_SQL = "\nUNION ALL".join(f"""
SELECT '{kind}' AS kind, movie_id, name_id, name, count(*) AS merged_links
FROM movie_{kind}s JOIN (
    SELECT *, min({kind}_id) OVER (PARTITION BY name) AS name_id FROM {kind}s
) USING ({kind}_id)
GROUP BY movie_id, name_id, name""" for kind in ("genre", "director"))

PRUNED_ROWS_SQL = """
WITH unrented AS (SELECT movie_id FROM movies ANTI JOIN rentals USING (movie_id)),
placeholders AS (SELECT genre_id FROM genres WHERE name IN ('', 'N/A'))
SELECT 'movies' AS table_name, * FROM unrented
UNION ALL BY NAME SELECT 'genres' AS table_name, * FROM placeholders
UNION ALL BY NAME SELECT 'movie_genres' AS table_name, * FROM movie_genres
    WHERE movie_id IN (FROM unrented) OR genre_id IN (FROM placeholders)
UNION ALL BY NAME SELECT 'movie_directors' AS table_name, * FROM movie_directors
    WHERE movie_id IN (FROM unrented)"""

FLAT_CATALOG_SQL = f"""
WITH {STORED_LINKS}, {NAME_LISTS}
SELECT movies.*, genre_names, director_names, coalesce(genre_count, 0) AS genre_count,
    coalesce(director_count, 0) AS director_count
FROM movies LEFT JOIN genre_lists USING (movie_id) LEFT JOIN director_lists USING (movie_id)"""
