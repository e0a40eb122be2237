"""Schema discovery for imported flat tables: types, multivalued columns, keys and dependencies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import prepend_literal_columns, union_all
from tablewright.functions.text import join_items
from tablewright.operators import dependencies, profiling
from tablewright.operators.constraints import require_same_rows
from tablewright.operators.decompose import decompose
from tablewright.operators.normalize import extract_dimension
from tablewright.operators.skew import lookup
from tablewright.plans.model import (
    AUDIT_LOG,
    CATALOG_COLUMNS,
    CUSTOMER_LIST,
    GENRE,
    MOVIE_FILE,
    MOVIES,
    RENTAL_MODEL,
    RENTALS,
    open_tables,
    read_table,
    working_copy,
)
from tablewright.session import run_concurrently
from tablewright.sources.warehouse import Publication

FLAT_TABLES = (MOVIE_FILE.name, CUSTOMER_LIST.name)

# Functional dependencies assumed by normalisation: (table, determinant columns, dependent columns).
ASSUMED_DEPENDENCIES = {
    "id_to_movie": (
        MOVIE_FILE,
        ["movie_id"],
        ["title", "year", "rating", "runtime", "released"],
    ),
    "title_year_to_id": (MOVIE_FILE, ["title", "year"], ["movie_id"]),
    "city_to_state": (CUSTOMER_LIST, ["city"], ["state"]),
    "state_to_country": (CUSTOMER_LIST, ["state"], ["country"]),
}

CODE_COLUMNS = {
    MOVIES.name: ["rating"],
    GENRE.dimension.name: ["name"],
    CUSTOMER_LIST.name: ["gender", "segment", "country"],
}

JOIN_KEYS = (
    (RENTALS.name, "movie_id"),
    (RENTALS.name, "customer_id"),
    (AUDIT_LOG.name, "customer_id"),
)
HOT_SHARE = 0.01


def multivalued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each column of the movie file holds multiple values in one cell."""
    return profiling.profile_multivalued_columns(
        read_table(spark, data_dir, MOVIE_FILE)
    )


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the flat tables to help choose its type, width and constraints."""
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profiling.profile_text_columns(tables.read(table)), table_name=table
        )
        for table in FLAT_TABLES
    )


def code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each of `CODE_COLUMNS` as one string, for a data dictionary."""
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profiling.collect_distinct_values(tables.read(table).select(columns)),
            table_name=table,
        )
        for table, columns in CODE_COLUMNS.items()
    )


def distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column to identify likely keys and dimensions."""
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            profiling.estimate_distinct_counts(tables.read(table)), table_name=table
        )
        for table in (*FLAT_TABLES, RENTALS.name)
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie and customer keys with at least `HOT_SHARE` of the rental or audit log rows."""
    tables = open_tables(spark, data_dir)

    def profile_join_key(table: str, column: str) -> DataFrame:
        hot_keys_df = profiling.find_heavy_hitters(
            tables.read(table), column, HOT_SHARE
        )
        return prepend_literal_columns(
            hot_keys_df, table_name=table, column_name=column
        )

    return union_all(
        run_concurrently(spark, [partial(profile_join_key, *key) for key in JOIN_KEYS])
    )


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the determinant values that violate each of `ASSUMED_DEPENDENCIES`."""
    tables = open_tables(spark, data_dir)
    violations_df = union_all(
        prepend_literal_columns(
            dependencies.find_dependency_violations(
                tables.read(spec.name), determinant, dependent
            ),
            check_name=name,
        ).withColumnsRenamed(dict(zip(determinant, ["first_part", "second_part"])))
        for name, (spec, determinant, dependent) in ASSUMED_DEPENDENCIES.items()
    )
    return violations_df.select(
        "check_name", "first_part", "second_part", "variants", "row_count"
    )


def pairwise_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile approximate functional dependencies between column pairs to guide normalisation."""
    return union_all(
        prepend_literal_columns(
            dependencies.profile_pairwise_dependencies(df), table_name=table
        )
        for table, df in _modelled_columns(spark, data_dir).items()
    )


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal column sets that uniquely identify a row in each flat table."""

    def find_keys(table: str, df: DataFrame) -> DataFrame:
        keys = F.explode(F.lit(dependencies.find_minimal_keys(df))).alias("key")
        return (
            spark.range(1, numPartitions=1)
            .select(keys)
            .select(
                F.lit(table).alias("table_name"),
                join_items("key").alias("key_columns"),
                F.array_size("key").alias("key_size"),
            )
        )

    tables = _modelled_columns(spark, data_dir).items()
    return union_all(
        run_concurrently(spark, [partial(find_keys, *table) for table in tables])
    )


def possible_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile inclusion dependencies across tables to find candidate foreign keys."""
    tables = open_tables(spark, data_dir)
    names = [*(spec.name for spec in RENTAL_MODEL), *FLAT_TABLES]
    return dependencies.profile_inclusion_dependencies(
        {name: tables.read(name) for name in names}
    )


def split_customer_places(publication: Publication, df: DataFrame) -> None:
    """Normalise customers into ``customers``, ``cities`` and ``states``; fail on any data loss."""
    locations_df, customers_df = extract_dimension(
        df, ["city", "state", "country"], "city_id"
    )
    publication.replace("customers", customers_df)
    states_df, cities_df = extract_dimension(
        locations_df, ["state", "country"], "state_id"
    )
    publication.replace("states", states_df)
    publication.replace("cities", cities_df)
    stored_locations_df = lookup(
        publication.read("cities"), publication.read("states"), "state_id"
    )
    rejoined_df = lookup(publication.read("customers"), stored_locations_df, "city_id")
    require_same_rows(df, rejoined_df.select(df.columns), "The three tables lose data")


def third_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city and state dimensions and return each city with its customer count."""
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        split_customer_places(publication, read_table(spark, data_dir, CUSTOMER_LIST))
    tables = warehouse.snapshot()
    counts_df = (
        tables.read("customers").groupBy("city_id").agg(F.count("*").alias("customers"))
    )
    return (
        lookup(tables.read("cities"), tables.read("states"), "state_id")
        .join(counts_df, "city_id")
        .select("city", "state", "country", "city_id", "state_id", "customers")
    )


def decompose_flat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise both flat tables by their inferred structure; return one row per output table."""
    tables = open_tables(spark, data_dir)
    with working_copy(spark, data_dir).publish() as publication:
        jobs = [
            partial(decompose, publication, name, tables.read(name))
            for name in FLAT_TABLES
        ]
        summaries = run_concurrently(spark, jobs)
    return union_all(
        prepend_literal_columns(df, source_table=name)
        for name, df in zip(FLAT_TABLES, summaries)
    )


def _modelled_columns(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = open_tables(spark, data_dir)
    return {
        MOVIE_FILE.name: tables.read(MOVIE_FILE.name).select(CATALOG_COLUMNS),
        CUSTOMER_LIST.name: tables.read(CUSTOMER_LIST.name),
    }
