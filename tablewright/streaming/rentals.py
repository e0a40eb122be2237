"""Streaming jobs for incoming rentals. Referenced tables must already exist in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.columns import struct_of, union_all
from tablewright.operators.constraints import REASON_COLUMN
from tablewright.operators.ordering import last_per_key
from tablewright.operators.probing import filter_to_batch_range
from tablewright.operators.screening import semi_join
from tablewright.operators.skew import key_hash
from tablewright.operators.writes import (
    append_checked,
    quarantine_table_name,
    replace_rows,
    upsert,
)
from tablewright.plans.model import (
    ACCOUNTS,
    CATALOG,
    MOVIES,
    RENTALS,
    read_feed,
    read_table,
    working_copy,
)
from tablewright.plans.report import (
    RENTAL_GROUP,
    REPORT,
    REPORT_COLUMNS,
    with_rental_count,
    movie_credits,
    build_report_rows,
    with_group_columns,
)
from tablewright.schema import TableSpec
from tablewright.session import fits_broadcast
from tablewright.sources.csv_load import load_by_position, rejected_files_table_name
from tablewright.sources.csv_records import ARRIVAL_ORDER, split_records
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication, Warehouse
from tablewright.streaming.batches import publish_batches, replay


def ingest_rentals(rentals: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append incoming rentals that satisfy all constraints and quarantine the rest."""

    def write_batch(publication: Publication, batch: DataFrame) -> None:
        append_checked(publication, RENTALS, batch)

    return publish_batches(rentals, warehouse, RENTALS.name, write_batch)


def maintain_report(rentals: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally maintain the rental report table, using a catalog snapshot taken at job start.

    Each row stores its group's ``rental_count`` as a lineage column. A rental in an existing group
    increments that count and causes the group's rows to be replaced; new groups are appended.
    """
    credits = movie_credits(warehouse.snapshot())

    def write_batch(publication: Publication, batch: DataFrame) -> None:
        apply_report_delta(publication, credits, added=batch)

    return publish_batches(rentals, warehouse, REPORT, write_batch)


def maintain_rentals_and_report(
    files: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert incoming rental files into the rentals table and keep the report table in sync.

    Each rental stores its source file's arrival order as lineage and is overwritten only by a later
    file, so the result is independent of stream order and batch boundaries. The report table must
    be created with `apply_report_delta` before the stream starts.
    """
    credits = movie_credits(warehouse.snapshot())
    arrival = struct_of(ARRIVAL_ORDER)

    def write_batch(publication: Publication, batch: DataFrame) -> None:
        records = split_records(batch, ",", keep=["received_at"])
        load_result = load_by_position(records, RENTALS, publication)
        publication.append(
            rejected_files_table_name(RENTALS.name), load_result.rejected
        )
        incoming = materialize(
            last_per_key(load_result.rows, RENTALS.key, ARRIVAL_ORDER)
        )
        existing = filter_to_batch_range(
            publication.read(RENTALS.name, lineage=True), incoming, "rental_id"
        )
        matched = semi_join(existing, incoming.select("rental_id"))
        old_versions = union_all([matched, incoming.limit(0)]).select(
            "rental_id",
            struct_of(RENTALS.columns).alias("old"),
            arrival.alias("old_arrival"),
        )
        joined = incoming.join(old_versions, "rental_id", "left")
        changes = materialize(
            joined.filter(F.isnull("old") | (arrival > F.col("old_arrival")))
        )
        upsert_rows = changes.select(incoming.columns)
        upsert(publication, RENTALS.name, RENTALS.key, upsert_rows)
        apply_report_delta(
            publication,
            credits,
            upsert_rows,
            changes.filter("old IS NOT NULL").select("old.*"),
        )

    return publish_batches(files, warehouse, "rental_returns", write_batch)


def apply_report_delta(
    publication: Publication,
    credits: DataFrame,
    added: DataFrame,
    removed: DataFrame | None = None,
) -> None:
    """Apply the ``added`` and ``removed`` rentals to the report table, creating it if needed.

    Only the affected groups are rebuilt. Groups with no remaining rentals are deleted.
    """
    signed_counts = with_rental_count(added, 1)
    if removed is not None and publication.has(REPORT):
        signed_counts = signed_counts.union(with_rental_count(removed, -1))
    delta = with_group_columns(signed_counts, publication.read(ACCOUNTS.name))
    if not publication.has(REPORT):
        report_rows = build_report_rows(delta, credits, keys_like=added)
        publication.declare(
            TableSpec.like(REPORT, report_rows.select(*REPORT_COLUMNS).schema)
        )
        publication.append(REPORT, report_rows)
        return
    delta = materialize(delta)
    affected_groups = materialize(
        _get_affected_groups(publication.read(REPORT, lineage=True), delta)
    )
    report_rows = build_report_rows(
        delta.unionByName(affected_groups), credits, keys_like=delta
    )
    date_first_keys = dict.fromkeys(["rental_date", *RENTAL_GROUP])
    replace_rows(
        publication, REPORT, affected_groups.select(*date_first_keys), report_rows
    )


def _get_affected_groups(report: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the report groups that also appear in ``delta``, with their ``rental_count``.

    Groups are matched by hash only. A collision just causes an extra group to be rebuilt unchanged.
    """
    group_hash = F.xxhash64(key_hash(RENTAL_GROUP), *map(F.isnull, RENTAL_GROUP)).alias(
        "_digest"
    )
    existing = filter_to_batch_range(report, delta, "rental_date").select(
        *delta.columns, group_hash
    )
    delta_hashes = delta.select(group_hash)
    if not fits_broadcast(delta):
        delta_hashes = materialize(semi_join(existing.select("_digest"), delta_hashes))
    return semi_join(existing, delta_hashes).drop("_digest").distinct()


def replay_rental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rentals into an empty table and return counts by rental date and status."""
    warehouse = working_copy(spark, data_dir, ACCOUNTS, MOVIES)
    rentals = read_table(spark, data_dir, RENTALS)
    replay(
        rentals, lambda stream: ingest_rentals(stream, warehouse), order_by="rental_id"
    )
    snapshot = warehouse.snapshot()
    loaded = snapshot.read(RENTALS.name).selectExpr("rental_date", "'loaded' AS status")
    rejected = snapshot.read(quarantine_table_name(RENTALS.name)).select(
        "rental_date", REASON_COLUMN
    )
    by_date_and_status = loaded.union(rejected).groupBy("rental_date", "status")
    return by_date_and_status.agg(F.count("*").alias("rental_count"))


def replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rentals into the rental report table and return it."""
    warehouse = working_copy(spark, data_dir, ACCOUNTS, *CATALOG)
    rentals = read_table(spark, data_dir, RENTALS)
    replay(
        rentals, lambda stream: maintain_report(stream, warehouse), order_by="rental_id"
    )
    return warehouse.read(REPORT)


def replay_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the report, stream the rental files in any order, and return the updated report."""
    warehouse = working_copy(spark, data_dir, ACCOUNTS, RENTALS, *CATALOG)
    with warehouse.publish() as publication:
        apply_report_delta(
            publication, movie_credits(publication), publication.read(RENTALS.name)
        )
    files = read_feed(spark, data_dir, "rentals")
    replay(files, lambda stream: maintain_rentals_and_report(stream, warehouse))
    return warehouse.read(REPORT)
