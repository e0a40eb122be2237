"""The rental report as a persistent view that reflects its source tables on every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.text import LIST_SEPARATOR, is_placeholder
from tablewright.operators.deletes import delete_rows
from tablewright.operators.probing import filter_new_rows
from tablewright.operators.writes import append_with_defaults
from tablewright.plans.catalog import upsert_movies
from tablewright.plans.model import (
    GENRE,
    MOVIE_FILE,
    RENTAL_MODEL,
    RENTALS,
    read_feed,
    read_table,
    working_copy,
)
from tablewright.sources.csv_load import load_by_position
from tablewright.sources.csv_records import split_records
from tablewright.sources.warehouse import Publication, Warehouse

REPORT_VIEW = "live_rental_report"

# As in `report.build_report`, rentals and genres are aggregated before they are joined. Skewed
# customer and movie keys are salted (`lane`) into buckets of about 50,000 rentals. The sample
# (`probe`) affects only partitioning, never the result.
_REPORT_QUERY = f"""
    WITH probe AS (
        SELECT customer_id, movie_id FROM {{rentals}} WHERE pmod(xxhash64(rental_id), 500) = 0
    ), busy_customers AS (
        SELECT customer_id, int(ceil(count(*) / 100)) AS lanes
        FROM probe GROUP BY customer_id HAVING lanes > 1
    ), busy_movies AS (
        SELECT movie_id, int(ceil(count(*) / 100)) AS lanes
        FROM probe GROUP BY movie_id HAVING lanes > 1
    ), customers AS (
        SELECT /*+ BROADCAST(busy_customers) */ customer_id, customer_name, age,
            explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane
        FROM {{rental_customers}} LEFT JOIN busy_customers USING (customer_id)
    ), by_customer AS (
        SELECT /*+ BROADCAST(busy_customers) */ customer_id, movie_id, rental_date, return_date,
            pmod(hash(movie_id, rental_date, return_date), coalesce(lanes, 1)) AS lane
        FROM {{rentals}} LEFT JOIN busy_customers USING (customer_id)
    ), by_movie AS (
        SELECT /*+ BROADCAST(busy_movies) */ movie_id, customer_name, age, rental_date, return_date,
            pmod(hash(customer_name, rental_date, return_date), coalesce(lanes, 1)) AS lane
        FROM (SELECT {{deal rentals by customer_id, lane}} * FROM by_customer)
        JOIN customers USING (customer_id, lane) LEFT JOIN busy_movies USING (movie_id)
    ), rental_groups AS (
        SELECT movie_id, lane, customer_name, age, rental_date, return_date,
            count(*) AS rental_count
        FROM (SELECT {{deal rentals by movie_id, lane}} * FROM by_movie) GROUP BY ALL
    ), genre_lists AS (
        SELECT movie_id, collect_list(name) AS genres
        FROM {{movie_genres}} JOIN {{genres}} USING (genre_id) GROUP BY ALL
    ), director_counts AS (
        SELECT movie_id, name AS director_name, count(*) AS director_links
        FROM {{movie_directors}} JOIN {{directors}} USING (director_id) GROUP BY ALL
    ), credits AS (
        SELECT /*+ BROADCAST(busy_movies) */
            movie_id, title, release_date, genres, director_name, director_links,
            explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane
        FROM {{movies}} JOIN genre_lists USING (movie_id) JOIN director_counts USING (movie_id)
        LEFT JOIN busy_movies USING (movie_id)
    )
    SELECT title AS movie_title, release_date, director_name, customer_name, age,
        array_join(
            sort_array(flatten(array_repeat(genres, int(rental_count * director_links)))),
            '{LIST_SEPARATOR}'
        ) AS genre_names,
        rental_date, return_date
    FROM rental_groups JOIN credits USING (movie_id, lane)
"""


def define_report_view(publication: Publication, name: str = REPORT_VIEW) -> None:
    """Persist the report as a view that can be read and exported by name, like a table."""
    publication.define_view(name, _REPORT_QUERY)


def report_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the view, append new rentals, update movies and genres, then read the view."""
    warehouse = working_copy(spark, data_dir, *RENTAL_MODEL)
    with warehouse.publish() as publication:
        define_report_view(publication)
    with warehouse.publish() as publication:
        records = split_records(read_feed(spark, data_dir, "rentals"), ",")
        staged_rentals = load_by_position(records, RENTALS).rows
        new_rentals = filter_new_rows(
            staged_rentals, publication.read(RENTALS.name), RENTALS.key
        )
        append_with_defaults(publication, RENTALS, new_rentals.drop(*RENTALS.key))
        upsert_movies(publication, read_table(spark, data_dir, MOVIE_FILE))
        placeholders = publication.read(GENRE.dimension.name).filter(
            is_placeholder("name")
        )
        delete_rows(publication, RENTAL_MODEL, {GENRE.dimension.name: placeholders})
    return Warehouse(spark, warehouse.root).read(REPORT_VIEW)
