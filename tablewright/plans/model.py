"""Table definitions for the movie rental data model, and helpers to read them from a directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from tablewright.functions.text import PLACEHOLDERS
from tablewright.operators.change_log import AuditedTable
from tablewright.operators.normalize import ListColumn
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.sources.filesystem import Folder, literal_path
from tablewright.sources.scratch import new_scratch_folder
from tablewright.sources.warehouse import Snapshot, StoredTable, Warehouse

INBOX = TableSpec(
    "csv_files",
    (
        Field("file_id", LongType(), required=True),
        Field("file_path", required=True),
        Field("feed", required=True),
        Field("received_at", TimestampNTZType(), required=True),
        Field("table_name"),
        Field("delimiter", required=True),
        Field("drop_if_exists", BooleanType(), required=True),
        Field("content", required=True),
    ),
    key=("file_id",),
)

# The imported customer list, which is unrelated to the rental accounts in `ACCOUNTS`.
CUSTOMER_LIST = TableSpec.of_text(
    "customer_master",
    [
        "customer_id",
        "customer_name",
        "gender",
        "segment",
        "country",
        "city",
        "state",
        "age",
    ],
    key=["customer_id"],
)
AUDITED_CUSTOMERS = AuditedTable(
    CUSTOMER_LIST.name, "customer_id", log="customer_audit_log"
)
AUDIT_LOG = AUDITED_CUSTOMERS.log_spec
CUSTOMER_CHANGES = TableSpec(
    "customer_changes",
    (
        Field("change_id", LongType(), required=True),
        Field("changed_at", TimestampNTZType(), required=True),
        Field("operation"),
        *CUSTOMER_LIST.fields,
    ),
)

# The columns of the denormalised movie file, in source order.
MOVIE_FILE = TableSpec.of_text(
    "movies_raw",
    [
        "movie_id",
        "title",
        "year",
        "rating",
        "runtime",
        "genre",
        "released",
        "director",
        "imdbrating",
        "imdbvotes",
        "plot",
        "fullplot",
        "language",
        "country",
        "awards",
        "lastupdated",
        "type",
    ],
)
CATALOG_COLUMNS = MOVIE_FILE.columns[: MOVIE_FILE.columns.index("director") + 1]

MOVIES = TableSpec(
    "movies",
    (
        Field("movie_id", LongType(), required=True),
        Field("title"),
        Field("year", IntegerType()),
        Field("rating", width=50),
        Field("runtime_minutes", width=40),
        Field("release_date", DateType()),
    ),
    key=("movie_id",),
)

# Placeholders ('' and 'N/A') are valid genre names but are excluded from directors. The catalog
# load links a movie to a director only if the entire field matches that director's name.
GENRE = ListColumn.of(MOVIES, "genre", "genres", "movie_genres", width=255)
DIRECTOR = ListColumn.of(
    MOVIES, "director", "directors", "movie_directors", PLACEHOLDERS, whole_cell=True
)
CATALOG = (MOVIES, GENRE.dimension, DIRECTOR.dimension, GENRE.links, DIRECTOR.links)

ACCOUNTS = TableSpec(
    "rental_customers",
    (
        Field("customer_id", LongType(), required=True),
        Field("customer_name", required=True, width=100),
        Field("gender", width=1, padded=True),
        Field("age", IntegerType()),
        Field("phone", width=20),
        Field("email", width=100),
    ),
    key=("customer_id",),
)
RENTALS = TableSpec(
    "rentals",
    (
        Field("rental_id", LongType(), required=True),
        Field("customer_id", LongType()),
        Field("movie_id", LongType()),
        Field("rental_date", DateType(), required=True),
        Field("return_date", DateType()),
    ),
    key=("rental_id",),
    references=(
        ForeignKey("customer_id", ACCOUNTS, problem="no_customer"),
        ForeignKey("movie_id", MOVIES, problem="no_movie"),
    ),
)
RENTAL_MODEL = (*CATALOG, ACCOUNTS, RENTALS)

# Maps each inbox feed to the table spec that defines its columns.
FEEDS = {"customers": CUSTOMER_LIST, "rentals": RENTALS, "movies": MOVIE_FILE}

ALL_TABLES = (
    INBOX,
    CUSTOMER_LIST,
    AUDIT_LOG,
    CUSTOMER_CHANGES,
    MOVIE_FILE,
    *RENTAL_MODEL,
)

_log = logging.getLogger(__name__)


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the ``<data_dir>/<name>.parquet`` tables read-only. A table need only exist if read."""
    folder = Folder(spark, data_dir)
    tables = Snapshot(spark)
    for spec in ALL_TABLES:
        path = folder.path_of(f"{spec.name}.parquet")
        tables.tables[spec.name] = StoredTable([path], spec.schema, spec.columns)
    return tables


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return open_tables(spark, data_dir).read(spec.name)


def stored_layout(spark: SparkSession, data_dir: str, spec: TableSpec) -> TableSpec:
    """Return ``spec`` with its Parquet files' column order and types, keeping its constraints."""
    (path,) = open_tables(spark, data_dir).stored(spec.name).paths
    return spec.with_layout(spark.read.parquet(literal_path(path)).schema)


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Return the inbox files for the given feed."""
    files = read_table(spark, data_dir, INBOX)
    return files.filter(files.feed == feed)


def working_copy(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Warehouse:
    """Create a warehouse in the shared scratch directory with zero-copy clones of these tables."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse").path)
    _log.info("Writing to the warehouse %s.", warehouse.root)
    source_tables = open_tables(spark, data_dir)
    with warehouse.publish() as publication:
        for spec in specs:
            publication.attach(
                spec.name, source_tables.stored(spec.name).paths, spec.schema
            )
    return warehouse
