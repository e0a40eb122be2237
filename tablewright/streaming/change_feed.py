"""Streaming jobs that consume the customer change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.dates import hour_start
from tablewright.operators.change_log import AuditedTable
from tablewright.operators.changes import apply_changes, upsert_latest_state
from tablewright.operators.writes import replace_rows
from tablewright.plans.model import (
    AUDIT_LOG,
    AUDITED_CUSTOMERS,
    CUSTOMER_CHANGES,
    CUSTOMER_LIST,
    read_table,
    working_copy,
)
from tablewright.schema import TableSpec
from tablewright.session import build_streaming_session
from tablewright.sources.warehouse import Publication, Warehouse
from tablewright.streaming.batches import publish_batches, replay

CUSTOMER_STATES = "customer_states"
HOURLY_COUNTS = "hourly_change_counts"


def maintain_audited_table(
    feed: DataFrame, warehouse: Warehouse, table: AuditedTable = AUDITED_CUSTOMERS
) -> DataStreamWriter:
    """Apply changes that arrive in ``change_id`` order to a table, and log each affected row."""

    def write_batch(publication: Publication, batch_df: DataFrame) -> None:
        apply_changes(publication, table, batch_df)

    return publish_batches(feed, warehouse, table.name, write_batch)


def maintain_latest_states(
    feed: DataFrame,
    warehouse: Warehouse,
    table: str = CUSTOMER_STATES,
    key: str = "customer_id",
) -> DataStreamWriter:
    """Upsert the latest change for each key.

    State is stored in the target table, so changes may arrive arbitrarily late.
    """

    def write_batch(publication: Publication, batch_df: DataFrame) -> None:
        upsert_latest_state(publication, table, key, batch_df)

    return publish_batches(feed, warehouse, table, write_batch)


def maintain_hourly_counts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain distinct change and customer counts per hour and operation.

    Streaming does not support distinct aggregations, so each change is exploded into one row for
    its ID and one for its customer, and these are deduplicated before counting. Duplicates may
    arrive arbitrarily late, so there is no watermark; use `build_streaming_session` to read a large
    feed.
    """
    group_cols = ["hour_start", "operation"]
    exploded_df = feed.select(
        hour_start("changed_at").alias("hour_start"),
        "operation",
        F.expr(
            "explode(map('change', string(change_id), 'customer', customer_id)) AS (kind, seen)"
        ),
    )
    counts_df = (
        exploded_df.filter("seen IS NOT NULL")
        .dropDuplicates()
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(kind = 'change') AS change_count"),
            F.expr("count_if(kind = 'customer') AS customer_count"),
        )
    )

    def write_batch(publication: Publication, batch_df: DataFrame) -> None:
        publication.declare(TableSpec.like(HOURLY_COUNTS, batch_df.schema))
        replace_rows(publication, HOURLY_COUNTS, batch_df.select(group_cols), batch_df)

    return publish_batches(
        counts_df, warehouse, HOURLY_COUNTS, write_batch, stateful=True
    )


def replay_audited_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed into the customer list and return the new audit log entries."""
    warehouse = working_copy(spark, data_dir, CUSTOMER_LIST, AUDIT_LOG)
    feed = read_table(spark, data_dir, CUSTOMER_CHANGES)
    replay(
        feed,
        lambda stream: maintain_audited_table(stream, warehouse),
        order_by="change_id",
    )
    log_id_col, *other_cols = AUDIT_LOG.columns
    log_df = warehouse.read(AUDIT_LOG.name, lineage=True)
    return log_df.filter("change_id IS NOT NULL").select(
        log_id_col, "change_id", *other_cols
    )


def replay_newest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed out of order and return each customer's latest state."""
    warehouse = working_copy(spark, data_dir)
    feed = read_table(spark, data_dir, CUSTOMER_CHANGES)
    replay(feed, lambda stream: maintain_latest_states(stream, warehouse))
    return warehouse.read(CUSTOMER_STATES)


def replay_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return change and customer counts per hour and operation."""
    warehouse = working_copy(spark, data_dir)
    session = build_streaming_session(read_table(spark, data_dir, CUSTOMER_CHANGES))
    feed = read_table(session, data_dir, CUSTOMER_CHANGES)
    replay(feed, lambda stream: maintain_hourly_counts(stream, warehouse))
    return warehouse.read(HOURLY_COUNTS)
