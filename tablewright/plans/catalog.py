"""Normalize the flat movie file into movie, genre and director tables, and denormalize them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.casts import to_bigint
from tablewright.functions.columns import (
    all_not_null,
    prepend_literal_columns,
    struct_of,
    union_all,
)
from tablewright.functions.text import PLACEHOLDERS, is_placeholder, join_items
from tablewright.operators import normalize
from tablewright.operators.constraints import (
    REASON_COLUMN,
    find_length_violations,
    reject_where,
    require_no_violations,
    build_coercions,
    invalid_value_reason,
)
from tablewright.operators.deletes import delete_rows, with_blocking_row_count
from tablewright.operators.normalize import ListColumn
from tablewright.operators.ordering import first_per_key
from tablewright.operators.probing import filter_new_rows
from tablewright.operators.skew import flag_matches, with_size_stats
from tablewright.operators.writes import (
    insert,
    quarantine_table_name,
    require_none_quarantined,
    quarantine_rows,
    upsert,
)
from tablewright.plans.model import (
    CATALOG,
    CATALOG_COLUMNS,
    DIRECTOR,
    GENRE,
    MOVIE_FILE,
    MOVIES,
    RENTALS,
    open_tables,
    read_table,
    working_copy,
)
from tablewright.session import run_concurrently
from tablewright.sources.csv_export import export_csv
from tablewright.sources.csv_load import load_by_position
from tablewright.sources.csv_records import read_records
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication, Snapshot

LISTS = (GENRE, DIRECTOR)

# Links a movie to every listed director; `DIRECTOR` only matches if the whole value is one name.
ALL_DIRECTORS = replace(DIRECTOR, whole_cell=False)

LANGUAGE = ListColumn.of(
    MOVIES, "language", "languages", "movie_languages", PLACEHOLDERS
)
COUNTRY = ListColumn.of(MOVIES, "country", "countries", "movie_countries", PLACEHOLDERS)

_STORED_NAMES = {"runtime": "runtime_minutes", "released": "release_date"}


def read_movie_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the movie CSV at ``path``, mapping columns by position. Raise if it is malformed."""
    load_result = load_by_position(read_records(spark, path), MOVIE_FILE)
    require_no_violations(load_result.rejected, f"{path} is not a sound movie file")
    return load_result.rows.drop("file_id")


def load_catalog(
    publication: Publication,
    movie_file: DataFrame | str,
    strict: bool = False,
    lists: Sequence[ListColumn] = LISTS,
) -> None:
    """Incrementally load the five catalog tables from a movie DataFrame or CSV path.

    Existing rows are never updated. Movies are deduplicated by id, keeping the row that sorts
    first, but links are built from all rows with that id. Rows with a null title are skipped.
    Other invalid rows and orphaned links are quarantined; with ``strict`` they fail the load.
    """
    spark = publication.spark
    raw_df = (
        read_movie_csv(spark, movie_file) if isinstance(movie_file, str) else movie_file
    )
    publication.declare(MOVIES)
    validated_df = _validate_rows(raw_df)
    rejected_df = validated_df.filter(all_not_null(["title", REASON_COLUMN]))
    if strict:
        require_no_violations(
            rejected_df.select(REASON_COLUMN, *CATALOG_COLUMNS),
            "Some movies cannot be stored",
        )
    quarantine_rows(publication, MOVIES.name, rejected_df)
    deduped_df = first_per_key(
        _cast_movie_columns(validated_df), MOVIES.key, MOVIES.columns
    )
    new_movies_df = filter_new_rows(
        deduped_df, publication.read(MOVIES.name), MOVIES.key
    )
    insert(publication, MOVIES.name, new_movies_df)
    keyed_df = with_movie_id(raw_df)

    def load_list_column(list_column: ListColumn) -> None:
        normalize.extend_dimension(publication, list_column, raw_df)
        normalize.append_missing_links(
            publication, list_column, keyed_df, publication.read(MOVIES.name), strict
        )

    run_concurrently(
        spark, [partial(load_list_column, list_column) for list_column in lists]
    )
    if strict:
        for list_column in lists:
            _require_names_fit(publication, list_column)


def load_lists(
    publication: Publication,
    raw_df: DataFrame,
    lists: Sequence[ListColumn],
    strict: bool = False,
) -> None:
    """Load only the dimension and link tables, treating any id with a non-null title as a movie.

    Orphaned links are quarantined; with ``strict`` they fail the load.
    """
    keyed_df = with_movie_id(raw_df).filter("movie_id IS NOT NULL")
    movie_ids_df = keyed_df.filter("title IS NOT NULL").select("movie_id").distinct()

    def load_list_column(list_column: ListColumn) -> None:
        normalize.extend_dimension(publication, list_column, keyed_df)
        normalize.append_missing_links(
            publication, list_column, keyed_df, movie_ids_df, strict
        )

    run_concurrently(
        publication.spark,
        [partial(load_list_column, list_column) for list_column in lists],
    )


def upsert_movies(
    publication: Publication, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert raw rows into the movies table; return each written ``movie_id`` and its ``outcome``.

    Invalid rows, and all rows for an id with conflicting values, are quarantined;
    with ``strict`` they fail the load.
    """
    validated_df = _validate_rows(raw_df)
    row_struct = struct_of(MOVIES.columns)
    grouped = _cast_movie_columns(validated_df).groupBy("movie_id")
    deduped_df = grouped.agg(
        F.min(row_struct).alias("movie"),
        (F.min(row_struct) == F.max(row_struct)).alias("agrees"),
    )
    existing_ids_df = publication.read(MOVIES.name).selectExpr(
        "movie_id", "true AS is_known"
    )
    deduped_df = materialize(deduped_df.join(existing_ids_df, "movie_id", "left"))
    conflicting_ids_df = with_size_stats(
        deduped_df.filter("NOT agrees").selectExpr("movie_id AS number")
    )
    keyed_df = validated_df.withColumn("number", to_bigint("movie_id"))
    flagged_df = flag_matches(keyed_df, conflicting_ids_df, "disputed")
    rejected_df = reject_where(flagged_df, F.col("disputed"), "repeated_key").filter(
        F.isnotnull(REASON_COLUMN)
    )
    publication.append(
        quarantine_table_name(MOVIES.name), rejected_df.select(validated_df.columns)
    )
    accepted_df = deduped_df.filter("agrees")
    upsert(publication, MOVIES.name, MOVIES.key, accepted_df.select("movie.*"))
    if strict:
        require_none_quarantined(publication, MOVIES.name)
    return accepted_df.selectExpr(
        "movie_id", "if(is_known, 'updated', 'inserted') AS outcome"
    )


def denormalize_catalog(snapshot: Snapshot) -> DataFrame:
    """Return one row per movie, with delimited lists and counts of distinct genres and directors."""
    movies_df = snapshot.read(MOVIES.name)
    for list_column in LISTS:
        movies_df = movies_df.join(
            normalize.collect_linked_names(snapshot, list_column, list_column.column),
            "movie_id",
            "left",
        )
    return movies_df.select(
        *MOVIES.columns,
        join_items("genre").alias("genre_names"),
        join_items("director").alias("director_names"),
        F.expr("coalesce(array_size(genre), 0) AS genre_count"),
        F.expr("coalesce(array_size(director), 0) AS director_count"),
    )


def with_movie_id(raw_df: DataFrame) -> DataFrame:
    """Cast ``movie_id`` to bigint, setting invalid values to null."""
    return raw_df.withColumn("movie_id", to_bigint("movie_id"))


def normalize_movie_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie file into an empty catalog; return each stored movie with its linked names."""
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        load_catalog(publication, read_table(spark, data_dir, MOVIE_FILE))
    return denormalize_catalog(warehouse.snapshot()).drop(
        "genre_count", "director_count"
    )


def refused_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie file into an empty catalog; return the quarantined movies and links."""
    with working_copy(spark, data_dir).publish() as publication:
        load_catalog(publication, read_table(spark, data_dir, MOVIE_FILE))
    return union_all(
        prepend_literal_columns(
            publication.read(quarantine_table_name(spec.name)), table_name=spec.name
        )
        .withColumnsRenamed({"title": "name", REASON_COLUMN: "reason"})
        .select("table_name", F.col("movie_id").cast("string"), "name", "reason")
        for spec in (MOVIES, *(list_column.links for list_column in LISTS))
    )


def extend_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie file into the existing catalog; return one row per inserted record."""
    with working_copy(spark, data_dir, *CATALOG).publish() as publication:
        load_catalog(publication, read_table(spark, data_dir, MOVIE_FILE))
    inserted_dfs = (
        prepend_literal_columns(
            publication.added(table), table_name=table
        ).withColumnRenamed("title", "name")
        for table in (spec.name for spec in CATALOG)
    )
    return union_all(inserted_dfs).select("table_name", "movie_id", "name")


def upsert_movie_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert movies from the movie file; return all movies with their ``outcome``."""
    warehouse = working_copy(spark, data_dir, MOVIES)
    with warehouse.publish() as publication:
        outcomes_df = upsert_movies(
            publication, read_table(spark, data_dir, MOVIE_FILE)
        )
    movies_df = warehouse.read(MOVIES.name)
    return movies_df.join(outcomes_df, "movie_id", "left").fillna(
        {"outcome": "untouched"}
    )


def first_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the movie file to one genre and one director per row."""
    raw_df = read_table(spark, data_dir, MOVIE_FILE).select(CATALOG_COLUMNS)
    return normalize.flatten_lists(
        raw_df, [list_column.column for list_column in LISTS]
    )


def build_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre and director dimensions from the movie file; return their union."""
    raw_df = read_table(spark, data_dir, MOVIE_FILE)
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        jobs = [
            partial(normalize.extend_dimension, publication, list_column, raw_df)
            for list_column in LISTS
        ]
        run_concurrently(spark, jobs)
    dimension_dfs = {
        list_column: warehouse.read(list_column.dimension.name) for list_column in LISTS
    }
    return union_by_kind(dimension_dfs).select("kind", "name", "name_id")


def add_new_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the movie file's new directors with the next surrogate keys; return the dimension."""
    with working_copy(spark, data_dir, DIRECTOR.dimension).publish() as publication:
        existing_df = publication.read(DIRECTOR.dimension.name)
        normalize.extend_dimension(
            publication, DIRECTOR, read_table(spark, data_dir, MOVIE_FILE)
        )
    inserted_df = publication.added(DIRECTOR.dimension.name)
    return existing_df.withColumn("is_new", F.lit(False)).union(
        inserted_df.withColumn("is_new", F.lit(True))
    )


def link_every_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each movie to all its directors, flagging names that match the whole source value."""
    with working_copy(spark, data_dir).publish() as publication:
        load_lists(
            publication, read_table(spark, data_dir, MOVIE_FILE), [ALL_DIRECTORS]
        )
    return publication.added(ALL_DIRECTORS.links.name).selectExpr(
        "movie_id",
        "name AS director_name",
        "director_id",
        "is_whole_cell AS whole_cell_match",
    )


def link_languages_and_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimension and link tables for languages and countries; return the links."""
    lists = (LANGUAGE, COUNTRY)
    with working_copy(spark, data_dir).publish() as publication:
        load_lists(publication, read_table(spark, data_dir, MOVIE_FILE), lists)
    link_dfs = {
        list_column: publication.added(list_column.links.name) for list_column in lists
    }
    return union_by_kind(link_dfs).select(
        "kind", "movie_id", "name", "name_id", "is_first"
    )


def merge_repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dimensions by name; return the remaining links."""
    with working_copy(spark, data_dir, *CATALOG).publish() as publication:
        jobs = [
            partial(normalize.merge_repeated_names, publication, list_column)
            for list_column in LISTS
        ]
        run_concurrently(spark, jobs)
    link_dfs = {
        list_column: publication.added(list_column.links.name) for list_column in LISTS
    }
    return union_by_kind(link_dfs).select(
        "kind", "movie_id", "name_id", "name", "merged_links"
    )


def prune_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unrented movies and placeholder genres, cascading to links; return the deleted keys."""
    model = (*CATALOG, RENTALS)
    with working_copy(spark, data_dir, *model).publish() as publication:
        movies_df = with_blocking_row_count(
            publication, model, MOVIES, publication.read(MOVIES.name)
        )
        genres_df = publication.read(GENRE.dimension.name)
        rows_to_delete = {
            MOVIES.name: movies_df.filter("blocking_rows = 0"),
            GENRE.dimension.name: genres_df.filter(is_placeholder("name")),
        }
        deleted_keys = delete_rows(publication, model, rows_to_delete)
    deleted_df = union_all(
        prepend_literal_columns(keys_df, table_name=table)
        for table, keys_df in deleted_keys.items()
    )
    return deleted_df.select("table_name", "movie_id", "genre_id", "director_id")


def export_flat_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized catalog to CSV; return the exported rows."""
    catalog_df = materialize(denormalize_catalog(open_tables(spark, data_dir)))
    with working_copy(spark, data_dir).publish() as publication:
        export_csv(publication, "catalog", catalog_df)
    return catalog_df


def union_by_kind(dfs_by_column: dict[ListColumn, DataFrame]) -> DataFrame:
    """Union the DataFrames, with each list column's name as ``kind`` and its ids as ``name_id``."""
    return union_all(
        prepend_literal_columns(
            df.withColumnRenamed(list_column.id_column, "name_id"),
            kind=list_column.column,
        )
        for list_column, df in dfs_by_column.items()
    )


def _validate_rows(raw_df: DataFrame) -> DataFrame:
    """Return the catalog columns, still as strings, with a rejection reason for invalid rows."""
    renamed_df = raw_df.select(CATALOG_COLUMNS).withColumnsRenamed(_STORED_NAMES)
    reason = F.when(F.isnull("title"), "missing_value").otherwise(
        invalid_value_reason(renamed_df, MOVIES)
    )
    return renamed_df.withColumn(REASON_COLUMN, reason).toDF(
        *CATALOG_COLUMNS, REASON_COLUMN
    )


def _cast_movie_columns(validated_df: DataFrame) -> DataFrame:
    valid_df = (
        validated_df.filter(F.isnull(REASON_COLUMN))
        .withColumnsRenamed(_STORED_NAMES)
        .select(MOVIES.columns)
    )
    return valid_df.withColumns(build_coercions(valid_df, MOVIES))


def _require_names_fit(publication: Publication, list_column: ListColumn) -> None:
    dimension = list_column.dimension
    if dimension.widths:
        violations_df = find_length_violations(
            publication.added(dimension.name), list_column.id_column, dimension.widths
        )
        require_no_violations(
            violations_df, f'Some names are too long for "{dimension.name}"'
        )
