"""Data quality checks that detect constraint violations before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from tablewright.functions.columns import prepend_literal_columns, union_all
from tablewright.operators import constraints, duplicates
from tablewright.operators.audit import find_unloggable_keys
from tablewright.operators.normalize import flatten_lists
from tablewright.plans.accounts import group_duplicate_accounts
from tablewright.plans.model import (
    ACCOUNTS,
    AUDITED_CUSTOMERS,
    CUSTOMER_CHANGES,
    CUSTOMER_LIST,
    DIRECTOR,
    GENRE,
    MOVIE_FILE,
    MOVIES,
    RENTAL_MODEL,
    RENTALS,
    open_tables,
    read_table,
)

UNIQUE_CONSTRAINTS = {
    "customer_key": (CUSTOMER_LIST, ["customer_id"]),
    "email": (ACCOUNTS, ["email"]),
    "rental": (RENTALS, ["customer_id", "movie_id", "rental_date"]),
}

REQUIRED_COLUMNS = {
    ACCOUNTS.name: ACCOUNTS.required_columns,
    RENTALS.name: RENTALS.required_columns,
    MOVIE_FILE.name: ["movie_id", "title"],
    CUSTOMER_LIST.name: ["customer_id"],
    CUSTOMER_CHANGES.name: ["customer_id", "operation"],
}

MOVIE_FILE_WIDTHS = {
    "rating": MOVIES.widths["rating"],
    "runtime": MOVIES.widths["runtime_minutes"],
    "genre": GENRE.dimension.widths["name"],
}

MOVIE_FILE_TYPES = {
    "movie_id": LongType(),
    "year": IntegerType(),
    "released": DateType(),
}


def repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values that violate `UNIQUE_CONSTRAINTS`."""
    snapshot = open_tables(spark, data_dir)
    return union_all(
        constraints.find_unique_violations(snapshot.read(spec.name), columns).select(
            F.lit(check_name).alias("check_name"),
            F.concat_ws(
                "|", *(F.col(column).cast("string") for column in columns)
            ).alias("key_text"),
            "row_count",
        )
        for check_name, (spec, columns) in UNIQUE_CONSTRAINTS.items()
    )


def movie_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate keys in the movie file, by movie id and by id and exploded genre."""
    raw_df = read_table(spark, data_dir, MOVIE_FILE).select("movie_id", "genre")
    movie_violations_df = constraints.find_primary_key_violations(raw_df, ["movie_id"])
    genre_violations_df = constraints.find_primary_key_violations(
        flatten_lists(raw_df, ["genre"]), raw_df.columns
    )
    return union_all(
        [
            prepend_literal_columns(genre_violations_df, check_name="movie_genre"),
            prepend_literal_columns(movie_violations_df, check_name="movie"),
        ]
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of `REQUIRED_COLUMNS`."""
    snapshot = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            constraints.count_nulls(snapshot.read(table), columns), table_name=table
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account values, ratings, runtimes and genres that exceed their column's length limit."""
    snapshot = open_tables(spark, data_dir)
    account_violations_df = constraints.find_length_violations(
        snapshot.read(ACCOUNTS.name), "customer_id", ACCOUNTS.widths
    )
    movie_violations_df = constraints.find_length_violations(
        snapshot.read(MOVIE_FILE.name), "movie_id", MOVIE_FILE_WIDTHS, lists=["genre"]
    )
    return prepend_literal_columns(
        account_violations_df, table_name=ACCOUNTS.name
    ).union(prepend_literal_columns(movie_violations_df, table_name=MOVIE_FILE.name))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids, years and release dates that fail to cast, ignoring rows with a null title."""
    movies_df = read_table(spark, data_dir, MOVIE_FILE).filter("title IS NOT NULL")
    return constraints.find_cast_failures(movies_df, MOVIE_FILE_TYPES)


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the rental model that have no matching parent row."""
    snapshot = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            constraints.find_foreign_key_violations(
                snapshot.read(spec.name),
                foreign_key,
                snapshot.read(foreign_key.parent.name),
            ),
            child_table=spec.name,
            child_column=foreign_key.column,
        )
        for spec in RENTAL_MODEL
        for foreign_key in spec.references
    )


def audit_key_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer keys that are invalid or collide when cast to the audit log's integer key."""
    violations_df = find_unloggable_keys(
        read_table(spark, data_dir, CUSTOMER_LIST), AUDITED_CUSTOMERS
    )
    return violations_df.withColumnRenamed("row_key", "customer_key")


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email (ignoring case) or phone number (ignoring punctuation)."""
    return group_duplicate_accounts(read_table(spark, data_dir, ACCOUNTS))


def director_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of director names within an edit distance of one, ignoring case."""
    directors_df = read_table(spark, data_dir, DIRECTOR.dimension)
    return duplicates.find_name_variants(directors_df, "director_id", "name")
