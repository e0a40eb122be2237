"""Streaming jobs that ingest inbox files and rows of the flat movie file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.casts import to_bigint
from tablewright.functions.columns import first_matching_label
from tablewright.functions.csv_syntax import is_valid_delimiter
from tablewright.operators import normalize
from tablewright.operators.constraints import REASON_COLUMN
from tablewright.operators.layout import compact_small_appends
from tablewright.operators.normalize import ListColumn
from tablewright.operators.probing import filter_new_rows
from tablewright.operators.skew import lookup
from tablewright.operators.writes import quarantine_table_name
from tablewright.plans.catalog import ALL_DIRECTORS, union_by_kind, with_movie_id
from tablewright.plans.model import (
    FEEDS,
    GENRE,
    INBOX,
    MOVIE_FILE,
    read_table,
    working_copy,
)
from tablewright.schema import TableSpec
from tablewright.session import run_concurrently
from tablewright.sources.csv_load import positional_column_exprs
from tablewright.sources.csv_records import split_records
from tablewright.sources.inbox import list_inbox, read_listed_files
from tablewright.sources.scratch import (
    register_cleanup,
    materialize,
    materialize_with_metrics,
    new_scratch_folder,
    scratch_scope,
)
from tablewright.sources.warehouse import Publication, Warehouse
from tablewright.streaming.batches import publish_batches, replay

LEDGER_TABLE = "file_ledger"

STREAMED_LISTS = (GENRE, ALL_DIRECTORS)


def staging_table_name(feed: str) -> str:
    return f"staged_{feed}"


def ingest_files(
    files: DataFrame, warehouse: Warehouse, feeds: Mapping[str, TableSpec] = FEEDS
) -> DataStreamWriter:
    """Atomically append each incoming file to its feed's string-typed staging table.

    Every file is recorded in the ledger. Malformed or unreadable files are written to the
    quarantine table.
    """
    return publish_batches(
        files, warehouse, LEDGER_TABLE, partial(stage_files, feeds=feeds)
    )


def watch_folder(
    folder: str,
    warehouse: Warehouse,
    delimiter: str = ",",
    feeds: Mapping[str, TableSpec] = FEEDS,
    files_per_publication: int = 10_000,
) -> DataStreamWriter:
    """Ingest files that land in ``<folder>/<feed>/``, with the same semantics as `ingest_files`.

    Spark's file source would miss old, empty and hidden files, and files redelivered to the same
    path. Instead, each trigger compares a directory listing with the ledger by path and
    modification time, and stages all new files in as many publications as needed.
    """

    def stage_next_batch() -> int:
        with scratch_scope(), warehouse.publish() as publication:
            pending_files = list_inbox(warehouse.spark, folder)
            if publication.has(LEDGER_TABLE):
                pending_files = filter_new_rows(
                    pending_files, publication.read(LEDGER_TABLE), ["file_id"]
                )
            batch, file_count = materialize_with_metrics(
                pending_files.limit(files_per_publication), F.count("*")
            )
            if file_count:
                stage_files(
                    publication, materialize(read_listed_files(batch, delimiter)), feeds
                )
                compact_small_appends(publication)
        return file_count

    def stage_pending_files(_tick: DataFrame, _batch_id: int) -> None:
        while stage_next_batch() == files_per_publication:
            pass

    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    checkpoint = new_scratch_folder(warehouse.spark, "ticks")
    register_cleanup(checkpoint)
    writer = ticks.writeStream.option("checkpointLocation", checkpoint.path)
    return writer.foreachBatch(stage_pending_files).trigger(processingTime="1 minute")


def stage_files(
    publication: Publication, files: DataFrame, feeds: Mapping[str, TableSpec] = FEEDS
) -> None:
    """Stage one batch of inbox files and record them in the ledger."""
    known_feed_files = files.filter(F.col("feed").isin(*feeds))
    records = materialize(
        split_records(known_feed_files, keep=["feed"]).drop("raw_record")
    )
    publication.append(LEDGER_TABLE, _build_ledger_rows(files, records, feeds))
    malformed_ids = (
        publication.added(LEDGER_TABLE).filter("status = 'malformed'").select("file_id")
    )
    publication.append(
        quarantine_table_name(INBOX.name),
        files.join(malformed_ids, "file_id", "left_semi"),
    )
    valid_records = lookup(
        records.filter("record_no > 0"), malformed_ids, "file_id", "left_anti"
    )
    for feed, spec in feeds.items():
        feed_records = valid_records.filter(F.col("feed") == feed)
        publication.append(
            staging_table_name(feed),
            feed_records.selectExpr("file_id", *positional_column_exprs(spec.columns)),
        )


def maintain_movie_lists(
    raw_movies: DataFrame,
    warehouse: Warehouse,
    list_columns: Sequence[ListColumn] = STREAMED_LISTS,
) -> DataStreamWriter:
    """Insert new dimension values and links from incoming movie rows, preserving existing ids.

    Rows without a title or an integer id are quarantined.
    """

    def write_batch(publication: Publication, batch: DataFrame) -> None:
        reason = first_matching_label(
            (F.isnull("title") | F.isnull("movie_id"), "missing_value"),
            (to_bigint("movie_id").isNull(), "bad_value"),
        )
        rejected_rows = batch.withColumn(REASON_COLUMN, reason).filter(
            F.isnotnull(REASON_COLUMN)
        )
        publication.append(quarantine_table_name(MOVIE_FILE.name), rejected_rows)
        valid_rows = with_movie_id(batch.filter(reason.isNull()))

        def update_dimension_and_links(list_column: ListColumn) -> None:
            normalize.extend_dimension(publication, list_column, valid_rows)
            normalize.append_missing_links(publication, list_column, valid_rows)

        run_concurrently(
            warehouse.spark,
            [partial(update_dimension_and_links, column) for column in list_columns],
        )

    return publish_batches(raw_movies, warehouse, "movie_lists", write_batch)


def replay_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox files into the staging tables and return the ledger."""
    warehouse = working_copy(spark, data_dir)
    replay(
        read_table(spark, data_dir, INBOX),
        lambda stream: ingest_files(stream, warehouse),
    )
    return warehouse.read(LEDGER_TABLE)


def replay_movie_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movie file into empty dimension and link tables; return the links with names."""
    warehouse = working_copy(spark, data_dir)
    raw_movies = read_table(spark, data_dir, MOVIE_FILE)
    replay(raw_movies, lambda stream: maintain_movie_lists(stream, warehouse))
    snapshot = warehouse.snapshot()
    links = {
        column: normalize.get_links_with_names(snapshot, column)
        for column in STREAMED_LISTS
    }
    return union_by_kind(links).select("kind", "movie_id", "name", "name_id")


def _build_ledger_rows(
    files: DataFrame, records: DataFrame, feeds: Mapping[str, TableSpec]
) -> DataFrame:
    expected_field_count = F.coalesce(
        *(
            F.when(F.col("feed") == feed, len(spec.fields))
            for feed, spec in feeds.items()
        )
    )
    is_data = F.col("record_no") > 0
    is_malformed = F.isnull("fields") | (
        is_data & (F.array_size("fields") != expected_field_count)
    )
    file_stats = records.groupBy("file_id").agg(
        F.count_if(is_data).alias("records"), F.bool_or(is_malformed).alias("has_fault")
    )
    status = first_matching_label(
        (expected_field_count.isNull(), "unknown_feed"),
        (~is_valid_delimiter(F.col("delimiter")) | F.col("has_fault"), "malformed"),
        (F.col("records") > 0, "loaded"),
    )
    return (
        files.join(file_stats, "file_id", "left")
        .withColumn("status", status.otherwise("empty"))
        .selectExpr(
            "file_id",
            "feed",
            "status",
            "if(status = 'loaded', records, 0) AS row_count",
        )
    )
