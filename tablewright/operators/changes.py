"""Apply a change data capture (CDC) feed to a keyed table.

A feed has ``change_id`` (the order of first arrival), ``changed_at``, ``operation`` and the
table's columns. A redelivered change keeps its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    first_matching_label,
    named,
    quote_identifier,
    quote_identifiers,
    struct_of,
    union_all,
)
from tablewright.operators.change_log import AuditedTable, log_changes
from tablewright.operators.constraints import REASON_COLUMN, keeping_unique
from tablewright.operators.ordering import Timeline, last_per_key
from tablewright.operators.probing import filter_new_rows, filter_to_batch_range
from tablewright.operators.writes import apply_column_widths, replace_rows, upsert
from tablewright.session import fits_broadcast
from tablewright.sources.scratch import materialize, materialize_with_metrics
from tablewright.sources.warehouse import Publication, list_partition_folders

OPERATIONS = ("INSERT", "UPDATE", "UPSERT", "DELETE")

FEED_COLUMNS = ("change_id", "changed_at", "operation")

# Sort columns that determine the latest change per key, even when changes arrive late.
RECENCY_COLUMNS = ("changed_at", "change_id")

_CHANGE_KIND_COLUMN = "change_kind"


def rejected_changes_table(table: str) -> str:
    """Return the name of the quarantine table for rejected changes and their reasons."""
    return f"{table}_refused_changes"


def apply_changes(
    publication: Publication, table: AuditedTable, feed: DataFrame
) -> None:
    """Apply the feed in ``change_id`` order and log every change that affects a row.

    The publication records processed ids and skips them on later runs, so the same feed, or an
    extended one, can safely be replayed. A new change that arrives after a higher id was applied
    is quarantined as ``out_of_order``.
    """
    watermark_key = f"{table.name}.change_id"
    seen_table = f"{table.name}_seen_changes"
    watermark = publication.marks.get(watermark_key)
    target_df = publication.read(table.name)
    reason = _rejection_reason(table.key_problem)
    kind = first_matching_label(
        (F.col("change_id") <= F.lit(watermark), "overtaken"),
        (reason.isNotNull(), "refused"),
    )
    # Write the deduplicated batch once, partitioned by kind, together with the rows it may change.
    # The partition folders are reused as data for the seen and rejected changes tables.
    classified = feed.distinct().withColumns(
        {REASON_COLUMN: reason, _CHANGE_KIND_COLUMN: kind.otherwise("usable")}
    )
    current = _lookup_current_rows(target_df, feed, table.key).withColumn(
        _CHANGE_KIND_COLUMN, F.lit("current")
    )
    batch = union_all([classified, current])
    metrics = Observation()
    folder = publication.new_folder(seen_table)
    observed = batch.observe(
        metrics, F.max("change_id").alias("highest"), F.count("*").alias("rows")
    )
    observed.write.partitionBy(_CHANGE_KIND_COLUMN).parquet(folder.path)
    partition_folders = list_partition_folders(folder, _CHANGE_KIND_COLUMN)

    def get_paths(*kinds: str) -> list[str]:
        return [partition_folders[kind] for kind in kinds if kind in partition_folders]

    def read_partitions(*kinds: str) -> DataFrame:
        return publication.scan(
            batch.drop(_CHANGE_KIND_COLUMN).schema, get_paths(*kinds)
        )

    publication.append_files(
        seen_table, get_paths("usable", "refused"), feed.select("change_id").schema
    )
    publication.append_files(
        rejected_changes_table(table.name),
        get_paths("refused"),
        classified.drop(_CHANGE_KIND_COLUMN).schema,
    )
    if "overtaken" in partition_folders:
        _reject_out_of_order(
            publication,
            table.name,
            read_partitions("overtaken").drop(REASON_COLUMN),
            seen_table,
        )
    if watermark is None or get_paths("usable", "refused"):
        publication.marks[watermark_key] = metrics.get["highest"]
        events = apply_column_widths(
            publication, table.name, read_partitions("usable", "current")
        ).select(
            "change_id",
            "operation",
            F.col("changed_at").alias("logged_at"),
            struct_of(target_df.columns).alias("row"),
        )
        with keeping_unique(publication, table.name, [table.key]):
            _apply_and_log(
                publication, table, events, ["change_id"], metrics.get["rows"]
            )
    for kind in ("current", "overtaken"):
        folder.remove_entry(f"{_CHANGE_KIND_COLUMN}={kind}")


def apply_writes(
    publication: Publication,
    table: AuditedTable,
    writes: DataFrame,
    order_by: Sequence[str],
    checked: bool = False,
) -> None:
    """Apply ``writes`` (``operation``, ``logged_at``, ``row``) as if serially, by ``order_by``."""
    target_df = publication.read(table.name)
    current = _lookup_current_rows(target_df, writes.select("row.*"), table.key)
    incoming = writes.select(
        *dict.fromkeys([*order_by, "logged_at"]), "operation", "row"
    )
    combined = union_all(
        [incoming, current.select(struct_of(target_df.columns).alias("row"))]
    )
    events, count = materialize_with_metrics(combined, F.count("*"))
    _apply_and_log(publication, table, events, order_by, count, checked)


def compute_effective_changes(
    events: DataFrame, key: str, order_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Return the writes that affect a row, with ``before``/``after`` images and ``is_last``.

    ``INSERT`` applies only to a missing key, ``UPDATE`` and ``DELETE`` only to an existing one, and
    ``UPSERT`` always applies. No iteration is needed: a key always exists after an ``INSERT`` or
    ``UPSERT`` and never after a ``DELETE``, even if that write was a no-op. The most recent of
    these therefore determines whether a write applies, and the previous effective write provides
    the before image. Existing rows appear in ``events`` with null operation and ordering columns,
    and are treated as an initial upsert.
    """
    row, operation = F.col("row"), F.col("operation")
    passthrough_columns = list(dict.fromkeys([*order_by, "logged_at"]))
    events = events.fillna({"operation": "UPSERT"}).select(
        row[key].alias("row_key"),
        *passthrough_columns,
        operation,
        F.when(operation != "DELETE", row).alias("after"),
    )
    timeline = Timeline(events, ["row_key"], order_by, row_count)
    key_exists_after = F.when(operation != "UPDATE", operation != "DELETE")
    events = timeline.previous(events, "present", key_exists_after)
    effective = events.filter(
        "operation = 'UPSERT' OR (operation = 'INSERT') != (present <=> true)"
    )
    with_prior = timeline.previous(effective, "prior", F.struct("after"))
    return (
        timeline.following(with_prior, "followed", F.lit(True))
        .filter(F.isnotnull(order_by[-1]))
        .selectExpr(
            "row_key",
            *passthrough_columns,
            "prior.after AS before",
            "after",
            "followed IS NULL AS is_last",
        )
    )


def merge_latest(
    publication: Publication, table: str, key: str, feed: DataFrame
) -> None:
    """Merge the latest change per key: a ``DELETE`` removes the row, anything else upserts it.

    Written rows keep their ``change_id`` for lineage.
    """
    columns = quote_identifiers(publication.read(table).columns)
    valid_changes = _quarantine_invalid_changes(
        publication, table, feed, _null_key_reason(key)
    )
    latest = materialize(last_per_key(valid_changes, [key], RECENCY_COLUMNS))
    upserts = latest.filter("operation != 'DELETE'").select(*columns, "change_id")
    replace_rows(publication, table, latest.select(quote_identifier(key)), upserts)


def upsert_latest_state(
    publication: Publication, table: str, key: str, feed: DataFrame
) -> None:
    """Upsert the latest change per key into a state table, regardless of arrival order.

    Deleted keys remain as tombstones (``is_deleted``) so that an older change cannot restore them.
    """
    is_deleted = F.col("operation") == "DELETE"
    value_columns = [name for name in feed.columns if name not in (*FEED_COLUMNS, key)]
    states = _quarantine_invalid_changes(
        publication, table, feed, _null_key_reason(key)
    ).select(
        quote_identifier(key),
        *(F.when(~is_deleted, named(name)).alias(name) for name in value_columns),
        is_deleted.alias("is_deleted"),
        "change_id",
        "changed_at",
    )
    if table not in publication.tables:
        publication.store(table, last_per_key(states, [key], RECENCY_COLUMNS))
        return
    current = publication.read(table).join(
        feed.select(quote_identifier(key)).distinct(), key, "left_semi"
    )
    latest = materialize(
        last_per_key(states.unionByName(current), [key], RECENCY_COLUMNS)
    )
    upsert(publication, table, [key], latest)


def _lookup_current_rows(target_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return target rows matching the batch's keys, deduplicating keys too large to broadcast."""
    keys = batch.select(named(key))
    candidates = filter_to_batch_range(target_df, keys, key)
    return candidates.join(
        keys if fits_broadcast(keys) else keys.distinct(), key, "left_semi"
    )


def _apply_and_log(
    publication: Publication,
    table: AuditedTable,
    events: DataFrame,
    order_by: Sequence[str],
    row_count: int,
    checked: bool = False,
) -> None:
    changes, count = materialize_with_metrics(
        compute_effective_changes(events, table.key, order_by, row_count), F.count("*")
    )
    latest = changes.filter("is_last")
    keys = latest.select(F.col("row_key").alias(table.key))
    upserts = latest.filter("after IS NOT NULL").select("after.*")
    replace_rows(publication, table.name, keys, upserts, checked, logged_in=table.log)
    log_changes(publication, table, changes, order_by, count)


def _reject_out_of_order(
    publication: Publication, table: str, late_changes: DataFrame, seen_table: str
) -> None:
    unseen = materialize(
        filter_new_rows(
            late_changes.distinct(), publication.read(seen_table), ["change_id"]
        )
    )
    if not unseen.isEmpty():
        rejected = unseen.withColumn(REASON_COLUMN, F.lit("out_of_order"))
        publication.append(rejected_changes_table(table), rejected)
        publication.append(seen_table, unseen.select("change_id"))


def _null_key_reason(key: str) -> Column:
    return F.when(named(key).isNull(), "null_key")


def _rejection_reason(key_error: Column) -> Column:
    is_unknown_operation = ~F.col("operation").isin(*OPERATIONS).eqNullSafe(True)
    return first_matching_label((is_unknown_operation, "unknown_operation")).otherwise(
        key_error
    )


def _quarantine_invalid_changes(
    publication: Publication, table: str, feed: DataFrame, key_error: Column
) -> DataFrame:
    """Quarantine changes with an unknown operation or invalid key, and return the valid ones."""
    reason = _rejection_reason(key_error)
    rejected = feed.withColumn(REASON_COLUMN, reason).filter(F.isnotnull(REASON_COLUMN))
    publication.append(rejected_changes_table(table), rejected.distinct())
    return feed.filter(reason.isNull())
