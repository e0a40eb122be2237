"""Customer table maintenance: file upserts, change feed merges and rule-based updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.casts import to_int
from tablewright.functions.text import clean_text, join_items
from tablewright.operators import audit, changes, writes
from tablewright.operators.ordering import first_per_key, last_per_key
from tablewright.plans.model import (
    AUDIT_LOG,
    AUDITED_CUSTOMERS,
    CUSTOMER_CHANGES,
    CUSTOMER_LIST,
    read_feed,
    read_table,
    working_copy,
)
from tablewright.sources.csv_upsert import upsert_files
from tablewright.sources.warehouse import Publication

# Default audit log timestamp for writes made by the maintenance jobs.
MAINTENANCE_TIME = datetime(2026, 2, 1)

ADULT_AGE = 18

_KEY = AUDITED_CUSTOMERS.key
_KEY_TEXT = "row_key AS customer_key"


def upsert_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming customer file atomically and return the customer table."""
    warehouse = working_copy(spark, data_dir, CUSTOMER_LIST)
    with warehouse.publish() as publication:
        upsert_files(
            publication, CUSTOMER_LIST, read_feed(spark, data_dir, "customers")
        )
    return warehouse.read(CUSTOMER_LIST.name)


def upsert_customer_files_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming customer files and return the audit entry for each row written."""
    files_df = read_feed(spark, data_dir, "customers")
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        upsert_files(publication, CUSTOMER_LIST, files_df, log=AUDIT_LOG.name)
    return _new_audit_entries(publication, "file_id", _KEY_TEXT)


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in arrival order and return the new audit entries."""
    changes_df = read_table(spark, data_dir, CUSTOMER_CHANGES)
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        changes.apply_changes(publication, AUDITED_CUSTOMERS, changes_df)
    return _new_audit_entries(publication, "change_id")


def merge_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest change per customer and return the table with ``change_id`` lineage."""
    warehouse = working_copy(spark, data_dir, CUSTOMER_LIST)
    with warehouse.publish() as publication:
        changes_df = read_table(spark, data_dir, CUSTOMER_CHANGES)
        changes.merge_latest(publication, CUSTOMER_LIST.name, _KEY, changes_df)
    return warehouse.read(CUSTOMER_LIST.name, lineage=True)


def insert_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's inserts for new keys and return the table with ``change_id`` lineage."""
    inserts_df = read_table(spark, data_dir, CUSTOMER_CHANGES).filter(
        "operation = 'INSERT'"
    )
    source_df = inserts_df.select(*CUSTOMER_LIST.columns, "change_id").distinct()
    warehouse = working_copy(spark, data_dir, CUSTOMER_LIST)
    with warehouse.publish() as publication:
        writes.insert_if_absent(
            publication, CUSTOMER_LIST.name, [_KEY], source_df, ["change_id"]
        )
    return warehouse.read(CUSTOMER_LIST.name, lineage=True)


def insert_new_customers_audited(
    spark: SparkSession, data_dir: str, at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Apply the feed's first insert per new key in one write and return the new audit entries."""
    inserts_df = read_table(spark, data_dir, CUSTOMER_CHANGES).filter(
        "operation = 'INSERT'"
    )
    deduped_df = first_per_key(inserts_df, [_KEY], ["change_id"]).select(
        CUSTOMER_LIST.columns
    )
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        new_customers_df = deduped_df.join(
            publication.read(CUSTOMER_LIST.name), _KEY, "left_anti"
        )
        audit.insert_rows(publication, AUDITED_CUSTOMERS, new_customers_df, at)
    return _new_audit_entries(publication, _KEY_TEXT)


def preview_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each customer's latest upsert in the feed would change, without writing."""
    upserts_df = read_table(spark, data_dir, CUSTOMER_CHANGES).filter(
        "operation = 'UPSERT' AND customer_id IS NOT NULL"
    )
    source_df = last_per_key(
        upserts_df.drop("changed_at", "operation"), [_KEY], ["change_id"]
    )
    diff_df = writes.preview_upsert(
        read_table(spark, data_dir, CUSTOMER_LIST), source_df, [_KEY]
    )
    changed_columns = join_items("changed_columns").alias("changed_columns")
    return diff_df.select(_KEY, "change_id", "outcome", changed_columns, "erased")


def clean_segments(
    spark: SparkSession, data_dir: str, at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Trim segment values, replace placeholders with null and return the new audit entries."""
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        assignments = {"segment": clean_text("segment")}
        audit.update_where(
            publication, AUDITED_CUSTOMERS, F.isnotnull("segment"), assignments, at
        )
    return _new_audit_entries(publication, _KEY_TEXT)


def delete_minors(
    spark: SparkSession, data_dir: str, at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Delete customers with a known age below `ADULT_AGE` and return the new audit entries."""
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        audit.delete_where(
            publication, AUDITED_CUSTOMERS, to_int("age") < ADULT_AGE, at
        )
    return _new_audit_entries(publication, _KEY_TEXT)


def repair_keys(
    spark: SparkSession, data_dir: str, at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Normalise non-canonical keys, preserving uniqueness, and return the new audit entries."""
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        audit.normalize_keys(publication, AUDITED_CUSTOMERS, at)
    return _new_audit_entries(publication, _KEY_TEXT)


def backfill_log(
    spark: SparkSession, data_dir: str, at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Backfill and return initial audit entries for customers that predate auditing."""
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        audit.backfill(publication, AUDITED_CUSTOMERS, at)
    return _new_audit_entries(publication, _KEY_TEXT)


def restore_deleted(
    spark: SparkSession, data_dir: str, at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Restore deleted customers from their last logged row image and return the restored rows."""
    with working_copy(
        spark, data_dir, CUSTOMER_LIST, AUDIT_LOG
    ).publish() as publication:
        audit.restore_deleted(publication, AUDITED_CUSTOMERS, at)
    return publication.added(CUSTOMER_LIST.name)


def _new_audit_entries(publication: Publication, *lineage_exprs: str) -> DataFrame:
    log_id, *other_columns = AUDIT_LOG.columns
    return publication.added(AUDIT_LOG.name).selectExpr(
        log_id, *lineage_exprs, *other_columns
    )
