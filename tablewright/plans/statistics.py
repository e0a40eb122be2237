"""Rental statistics over the normalised tables.

Where possible, rentals are aggregated per movie or customer before joining the link tables.
Linked names are deduplicated first to avoid double counting rentals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.functions.text import is_placeholder
from tablewright.operators.normalize import ListColumn, get_links_with_names
from tablewright.operators.ordering import Timeline
from tablewright.operators.profiling import SKETCH_PRECISION
from tablewright.operators.skew import lookup, with_size_stats
from tablewright.plans.model import (
    ACCOUNTS,
    DIRECTOR,
    GENRE,
    MOVIES,
    RENTALS,
    open_tables,
    read_table,
    working_copy,
)
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Snapshot

TOP_DIRECTORS = 10
MAX_REMINDERS = 100
PERCENTILES = (50, 90, 99)

# The relative rank error of each group's approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

_RENTER_SKETCHES = "genre_month_renters"


def genre_monthly_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental, customer and open rental counts and mean duration per genre and month."""
    tables = open_tables(spark, data_dir)
    rentals = tables.read(RENTALS.name).filter("rental_date IS NOT NULL")
    rentals_with_month = rentals.withColumns(
        {"month_start": month_start("rental_date"), "days": _days_out()}
    )
    return (
        lookup(
            rentals_with_month,
            with_size_stats(_distinct_linked_names(tables, GENRE)),
            "movie_id",
        )
        .groupBy("genre_name", "month_start")
        .agg(
            F.count("*").alias("rental_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_if(F.isnull("return_date")).alias("open_count"),
            F.try_divide(F.sum("days"), F.count("days")).alias("mean_days_out"),
        )
    )


def top_directors_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top directors in each genre by rental count.

    Spark keeps only each task's top rows before the ranking shuffle, so large genres cause no skew.
    """
    tables = open_tables(spark, data_dir)
    rental_counts = (
        tables.read(RENTALS.name).groupBy("movie_id").agg(F.count("*").alias("rentals"))
    )
    rank_window = Window.partitionBy("genre_name").orderBy(
        F.desc("rental_count"), "director_name"
    )
    return (
        rental_counts.join(_distinct_linked_names(tables, GENRE), "movie_id")
        .join(_distinct_linked_names(tables, DIRECTOR), "movie_id")
        .groupBy("genre_name", "director_name")
        .agg(F.sum("rentals").alias("rental_count"), F.count("*").alias("movie_count"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_DIRECTORS)
        .select("genre_name", "place", "director_name", "rental_count", "movie_count")
    )


def customer_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total and open rentals, first and last rental dates, and top genre."""
    tables = open_tables(spark, data_dir)
    rentals = tables.read(RENTALS.name)
    totals = rentals.groupBy("customer_id").agg(
        F.count("*").alias("rental_count"),
        F.count_if(F.isnull("return_date")).alias("open_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    genres = with_size_stats(
        _distinct_linked_names(tables, GENRE).filter(~is_placeholder("genre_name"))
    )
    top_genres = (
        lookup(
            rentals.select("rental_id", "customer_id", "movie_id"), genres, "movie_id"
        )
        .groupBy("customer_id", "genre_name")
        .agg(F.count("*").alias("rentals"))
        .groupBy("customer_id")
        .agg(F.expr("min(struct(-rentals, genre_name)).genre_name AS top_genre"))
    )
    return (
        tables.read(ACCOUNTS.name)
        .select("customer_id", "customer_name")
        .join(totals, "customer_id", "left")
        .join(top_genres, "customer_id", "left")
        .fillna(0, ["rental_count", "open_count", "movie_count"])
    )


def open_rentals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new, returned and open rentals.

    Each rental becomes two events instead of a row per day; the open count is their running total.
    """
    rentals = read_table(spark, data_dir, RENTALS).filter(
        "rental_date <= coalesce(return_date, rental_date)"
    )
    events = rentals.selectExpr(
        "posexplode(array(rental_date, return_date)) AS (is_return, calendar_date)"
    )
    daily_counts = materialize(
        events.groupBy("calendar_date").agg(
            F.expr("count_if(is_return = 0) AS rented"),
            F.expr("count_if(is_return = 1) AS returned"),
        )
    )
    date_spine = daily_counts.filter("rented > 0").selectExpr(
        "explode(sequence(min(unix_date(calendar_date)), max(unix_date(calendar_date)))) AS day"
    )
    filled_counts = (
        date_spine.selectExpr("date_from_unix_date(day) AS calendar_date")
        .join(daily_counts, "calendar_date", "left")
        .fillna(0)
    )
    timeline = Timeline(daily_counts, (), ["calendar_date"])
    running_totals = timeline.running_total(
        filled_counts, "still_out", F.expr("rented - returned")
    )
    return running_totals.select("calendar_date", "rented", "returned", "still_out")


def longest_open_rentals(
    spark: SparkSession, data_dir: str, count: int = MAX_REMINDERS
) -> DataFrame:
    """Return the ``count`` oldest open rentals, with titles and contact details for reminders."""
    tables = open_tables(spark, data_dir)
    open_rentals = tables.read(RENTALS.name).filter(
        "return_date IS NULL AND rental_date IS NOT NULL"
    )
    oldest_rentals = materialize(
        open_rentals.orderBy("rental_date", "rental_id").limit(count)
    )
    # Semi-join first so the outer joins process only the few matching customers and movies.
    accounts = tables.read(ACCOUNTS.name).join(
        oldest_rentals, "customer_id", "left_semi"
    )
    movies = tables.read(MOVIES.name).join(oldest_rentals, "movie_id", "left_semi")
    return (
        oldest_rentals.join(accounts, "customer_id", "left")
        .join(movies, "movie_id", "left")
        .select("rental_id", "rental_date", "title", "customer_name", "phone", "email")
    )


def genre_renter_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct renters per genre for each month, each year and overall.

    One HyperLogLog sketch is stored per genre and month; longer periods merge those sketches.
    """
    tables = open_tables(spark, data_dir)
    rentals = tables.read(RENTALS.name).dropna(subset=["customer_id", "rental_date"])
    rentals_with_month = rentals.select(
        "rental_id",
        "customer_id",
        "movie_id",
        month_start("rental_date").alias("month_start"),
    )
    sketches = (
        lookup(
            rentals_with_month,
            with_size_stats(_distinct_linked_names(tables, GENRE)),
            "movie_id",
        )
        .groupBy("genre_name", "month_start")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("renters"))
    )
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        publication.replace(_RENTER_SKETCHES, sketches)
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        warehouse.read(_RENTER_SKETCHES)
        .withColumn("period_name", F.explode(periods))
        .groupBy("genre_name", "period_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("renters")).alias("renter_estimate"))
    )


def days_out_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail percentiles of rental duration for each age rating."""
    tables = open_tables(spark, data_dir)
    durations = tables.read(RENTALS.name).select(
        "rental_id", "movie_id", _days_out().alias("days")
    )
    ratings = tables.read(MOVIES.name).select("movie_id", "rating")
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        lookup(durations.filter("days IS NOT NULL"), ratings, "movie_id")
        .groupBy("rating")
        .agg(
            F.count("*").alias("rental_count"),
            F.percentile_approx("days", quantiles, _PERCENTILE_ACCURACY).alias("days"),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(PERCENTILES)), "days")).alias(
                "pct", "days_out"
            ),
        )
        .select("rating", "pct", "rental_count", "days_out")
    )


def _days_out() -> Column:
    """Return the rental duration in days, or null if a date is missing or they are out of order."""
    return F.expr(
        "if(return_date >= rental_date, datediff(return_date, rental_date), NULL)"
    )


def _distinct_linked_names(tables: Snapshot, list_column: ListColumn) -> DataFrame:
    names = get_links_with_names(tables, list_column).selectExpr(
        "movie_id", f"name AS {list_column.column}_name"
    )
    return names.distinct()
