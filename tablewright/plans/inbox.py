"""Inspection, import and staging of incoming CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import prepend_literal_columns, union_all
from tablewright.operators.constraints import REASON_COLUMN
from tablewright.plans.model import (
    CUSTOMER_LIST,
    FEEDS,
    INBOX,
    MOVIE_FILE,
    RENTALS,
    open_tables,
    read_feed,
    read_table,
    stored_layout,
    working_copy,
)
from tablewright.session import run_concurrently
from tablewright.sources import csv_inspect
from tablewright.sources.csv_export import export_verified
from tablewright.sources.csv_import import import_inbox
from tablewright.sources.csv_load import CsvLoadResult, load_by_name, load_by_position
from tablewright.sources.csv_records import split_numbered_lines, split_records


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of every incoming file with their line numbers."""
    return split_numbered_lines(read_table(spark, data_dir, INBOX))


def header_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in each file's header and flag invalid column names."""
    return csv_inspect.header_columns(read_table(spark, data_dir, INBOX))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each header with its feed's schema to detect drift a positional load would miss."""
    expected_columns = F.coalesce(
        *(
            F.when(
                F.col("feed") == feed,
                F.lit(stored_layout(spark, data_dir, spec).columns),
            )
            for feed, spec in FEEDS.items()
        )
    )
    files_df = read_table(spark, data_dir, INBOX).filter(F.col("feed").isin(*FEEDS))
    return csv_inspect.detect_header_drift(files_df, expected_columns)


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all well-formed files to one row per cell, regardless of schema or delimiter."""
    return csv_inspect.file_cells(read_table(spark, data_dir, INBOX))


def bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed records that fail a file's load, with their position and raw text."""
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        malformed_df = csv_inspect.find_malformed_records(
            read_table(spark, data_dir, INBOX)
        )
        publication.append("record_quarantine", malformed_df)
    return warehouse.read("record_quarantine")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier files; upserting them would reintroduce stale values."""
    return csv_inspect.find_duplicate_files(read_table(spark, data_dir, INBOX))


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files that their target table would reject, with the failing record and reason."""
    tables = open_tables(spark, data_dir)

    def validate_feed(feed: str) -> DataFrame:
        records_df = split_records(read_feed(spark, data_dir, feed), ",")
        rejected_df = load_by_position(records_df, FEEDS[feed], tables).rejected
        return prepend_literal_columns(
            rejected_df.withColumnRenamed(REASON_COLUMN, "reason"), feed=feed
        )

    return union_all(
        run_concurrently(spark, [partial(validate_feed, feed) for feed in FEEDS])
    )


def import_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every incoming file into its target table and return the outcome for each file."""
    outcomes_df = import_inbox(
        working_copy(spark, data_dir), read_table(spark, data_dir, INBOX)
    )
    return outcomes_df.drop(REASON_COLUMN)


def stage_rental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rental files by column position, enforcing the rentals table's types and key."""
    records_df = split_records(read_feed(spark, data_dir, "rentals"), ",")
    result = load_by_position(records_df, stored_layout(spark, data_dir, RENTALS))
    return _load_staging_table(spark, data_dir, "staged_rentals", result)


def stage_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the movie files by column position, using the flat movie table's string columns."""
    records_df = split_records(read_feed(spark, data_dir, "movies"), ",")
    return _load_staging_table(
        spark, data_dir, "staged_movies", load_by_position(records_df, MOVIE_FILE)
    )


def stage_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer files by header name, regardless of column order or delimiter."""
    result = load_by_name(
        read_feed(spark, data_dir, "customers"), CUSTOMER_LIST.columns
    )
    return _load_staging_table(spark, data_dir, "staged_customers", result)


def movie_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat movie table as tab-delimited CSV and return the rows read back from it."""
    movies_df = read_table(spark, data_dir, MOVIE_FILE)
    with working_copy(spark, data_dir).publish() as publication:
        return export_verified(publication, MOVIE_FILE.name, movies_df, delimiter="\t")


def _load_staging_table(
    spark: SparkSession, data_dir: str, table: str, result: CsvLoadResult
) -> DataFrame:
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        result.append_to(publication, table)
    return warehouse.read(table)
