"""Build and export the rental report, and identify the rentals that it merges or excludes.

The report has one row per rental and director. It groups by its output columns rather than by
rental ID, so rentals with identical values share one row, which lists each genre once per rental.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import first_matching_label
from tablewright.functions.dates import month_start
from tablewright.functions.text import LIST_SEPARATOR
from tablewright.operators.constraints import REASON_COLUMN
from tablewright.operators.duplicates import find_duplicate_candidates
from tablewright.operators.normalize import ListColumn, get_links_with_names
from tablewright.operators.skew import (
    flag_matches,
    lookup,
    aggregate_and_lookup,
    with_size_stats,
    estimate_task_count,
)
from tablewright.operators.writes import quarantine_table_name
from tablewright.plans.catalog import denormalize_catalog, load_catalog
from tablewright.plans.model import (
    ACCOUNTS,
    DIRECTOR,
    GENRE,
    MOVIE_FILE,
    MOVIES,
    RENTALS,
    open_tables,
    read_table,
    working_copy,
)
from tablewright.sources import csv_export
from tablewright.sources.warehouse import Publication, Snapshot, Warehouse

REPORT = "rental_report"
MONTHLY_MANIFEST = "rental_report_months"

REPORT_COLUMNS = (
    "movie_title",
    "release_date",
    "director_name",
    "customer_name",
    "age",
    "genre_names",
    "rental_date",
    "return_date",
)

# Grouping key: rentals that match on these columns are merged into the same report rows.
RENTAL_GROUP = ("movie_id", "customer_name", "age", "rental_date", "return_date")


def build_report(tables: Snapshot) -> DataFrame:
    """Build the report from the seven tables of the rental model.

    Joining all seven would fan out every rental by its genres, only to aggregate them again.
    Instead, pre-aggregate the catalog by movie and director, and the rentals into group counts.
    """
    rentals = tables.read(RENTALS.name)
    rental_counts = with_group_columns(
        with_rental_count(rentals, 1), tables.read(ACCOUNTS.name)
    )
    return build_report_rows(
        rental_counts, movie_credits(tables), keys_like=rentals
    ).select(*REPORT_COLUMNS)


def with_rental_count(rentals: DataFrame, count: int) -> DataFrame:
    """Return the rentals with a constant ``rental_count``, each row's contribution to its group."""
    return rentals.select(
        "customer_id",
        "movie_id",
        "rental_date",
        "return_date",
        F.lit(count).cast("long").alias("rental_count"),
    )


def with_group_columns(rental_counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join rentals to accounts and select the `RENTAL_GROUP` columns and ``rental_count``."""
    return _with_customer(rental_counts, accounts, "inner").select(
        *RENTAL_GROUP, "rental_count"
    )


def movie_credits(tables: Snapshot) -> DataFrame:
    """Return the ``director_links`` count and sorted ``genres`` per movie and director name."""
    genres = get_links_with_names(tables, GENRE).groupBy("movie_id")
    directors = get_links_with_names(tables, DIRECTOR).groupBy(
        "movie_id", F.expr("name AS director_name")
    )
    return with_size_stats(
        tables.read(MOVIES.name)
        .selectExpr("movie_id", "title AS movie_title", "release_date")
        .join(
            genres.agg(F.sort_array(F.collect_list("name")).alias("genres")), "movie_id"
        )
        .join(directors.agg(F.count("*").alias("director_links")), "movie_id")
    )


def build_report_rows(
    rental_counts: DataFrame, credits: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Return the report columns, ``movie_id`` and ``rental_count`` for groups with rentals.

    ``rental_counts`` is summed per group. ``keys_like`` is a stored table with a similar row count
    and the same movie keys.
    """
    groups = aggregate_and_lookup(
        rental_counts,
        credits,
        "movie_id",
        "rental_count",
        keys_like,
        estimate_task_count(keys_like),
    )
    repeat_count = F.expr("int(rental_count * director_links)")
    repeated_genres = F.sort_array(F.flatten(F.array_repeat("genres", repeat_count)))
    genres = F.when(repeat_count == 1, F.col("genres")).otherwise(repeated_genres)
    return (
        groups.filter("rental_count > 0")
        .withColumn("genre_names", F.array_join(genres, LIST_SEPARATOR))
        .select(*REPORT_COLUMNS, "movie_id", "rental_count")
    )


def export_report(tables: Snapshot, output_dir: str, single_file: bool = False) -> str:
    """Overwrite the report's CSV export under ``output_dir`` and return the export directory."""
    with Warehouse(tables.spark, output_dir).publish() as publication:
        return csv_export.export_csv(
            publication, REPORT, build_report(tables), single_file=single_file
        )


def read_report_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read exported report files with every column as a string."""
    return csv_export.read_export(spark, folders, REPORT_COLUMNS)


def write_monthly_manifest(publication: Publication) -> None:
    """Write the record count and open rental count for each exported month."""
    folders = csv_export.exported_months(publication, REPORT).values()
    records = read_report_files(publication.spark, *folders)
    manifest = records.groupBy(month_start("rental_date").alias("month_start")).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.isnull("return_date")).alias("open_count"),
    )
    publication.replace(MONTHLY_MANIFEST, manifest)


def rental_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the ``rental_report`` temporary view and return its rows."""
    build_report(open_tables(spark, data_dir)).createOrReplaceTempView(REPORT)
    return spark.table(REPORT)


def exported_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as CSV and read the files back."""
    folder = export_report(
        open_tables(spark, data_dir), working_copy(spark, data_dir).root
    )
    return read_report_files(spark, folder)


def monthly_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report by month, refresh the latest month, and return the manifest."""
    report = build_report(open_tables(spark, data_dir))
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        csv_export.export_months(publication, REPORT, report, "rental_date")
    with warehouse.publish() as publication:
        latest_month = max(
            filter(None, csv_export.exported_months(publication, REPORT)), default=None
        )
        csv_export.export_one_month(
            publication, REPORT, report, "rental_date", latest_month
        )
        write_monthly_manifest(publication)
    return warehouse.read(MONTHLY_MANIFEST)


def report_from_movie_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the movie file into an empty catalog, then build, export and return the report."""
    warehouse = working_copy(spark, data_dir, ACCOUNTS, RENTALS)
    with warehouse.publish() as publication:
        load_catalog(publication, read_table(spark, data_dir, MOVIE_FILE))
    with warehouse.publish() as publication:
        rentals = publication.read(RENTALS.name).filter("movie_id IS NOT NULL")
        movies = publication.read(MOVIES.name).select("movie_id")
        unmatched_rentals = lookup(rentals, movies, "movie_id", "left_anti").select(
            RENTALS.columns
        )
        publication.append(
            quarantine_table_name(RENTALS.name),
            unmatched_rentals.withColumn(REASON_COLUMN, F.lit("no_movie")),
        )
        publication.replace(REPORT, build_report(publication))
        csv_export.export_csv(publication, REPORT, publication.read(REPORT))
    return warehouse.read(REPORT)


def rental_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row for every rental, listing each director and genre once."""
    tables = open_tables(spark, data_dir)
    rentals = tables.read(RENTALS.name)
    movies = denormalize_catalog(tables).selectExpr(
        "movie_id",
        "title AS movie_title",
        "release_date",
        "director_names",
        "genre_names",
    )
    enriched_rentals = _with_customer(rentals, tables.read(ACCOUNTS.name), "left")
    return lookup(
        enriched_rentals, with_size_stats(movies), "movie_id", "left", keys_like=rentals
    ).select(
        "rental_id",
        "movie_title",
        "release_date",
        "director_names",
        "customer_name",
        "age",
        "genre_names",
        "rental_date",
        "return_date",
    )


def missing_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals excluded from the report, each with the first matching ``reason``."""
    tables = open_tables(spark, data_dir)
    rentals = tables.read(RENTALS.name).select("rental_id", "customer_id", "movie_id")

    def flag_linked_movies(list_column: ListColumn) -> DataFrame:
        movie_ids = (
            get_links_with_names(tables, list_column).select("movie_id").distinct()
        )
        return movie_ids.withColumn(f"has_{list_column.column}", F.lit(True))

    movies = (
        tables.read(MOVIES.name)
        .selectExpr("movie_id", "true AS is_movie")
        .join(flag_linked_movies(DIRECTOR), "movie_id", "left")
        .join(flag_linked_movies(GENRE), "movie_id", "left")
    )
    flagged_rentals = flag_matches(
        rentals, tables.read(ACCOUNTS.name).select("customer_id"), "is_customer"
    )
    reason = first_matching_label(
        (F.isnull("customer_id"), "null_customer"),
        (~F.col("is_customer"), "unknown_customer"),
        (F.isnull("movie_id"), "null_movie"),
        (F.isnull("is_movie"), "unknown_movie"),
        (F.isnull("has_director"), "no_director"),
        (F.isnull("has_genre"), "no_genre"),
    )
    joined = lookup(
        flagged_rentals, with_size_stats(movies), "movie_id", "left", keys_like=rentals
    )
    return joined.select(*rentals.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def merged_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of rentals that share a report row, such as duplicate entries."""
    tables = open_tables(spark, data_dir)
    enriched_rentals = _with_customer(
        tables.read(RENTALS.name), tables.read(ACCOUNTS.name), "inner"
    )
    groups = (
        find_duplicate_candidates(enriched_rentals, RENTAL_GROUP)
        .groupBy(*RENTAL_GROUP)
        .agg(
            F.count("*").alias("rental_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("rental_id").alias("first_rental_id"),
        )
        .filter("rental_count > 1")
    )
    movies = tables.read(MOVIES.name).select("movie_id")
    return lookup(
        groups, movies, "movie_id", "left_semi", keys_like=tables.read(RENTALS.name)
    )


def _with_customer(rentals: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    customers = accounts.select("customer_id", "customer_name", "age")
    return lookup(
        rentals, customers, "customer_id", how, tasks=estimate_task_count(rentals)
    )
