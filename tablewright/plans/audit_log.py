"""Customer history, change tracking and reconciliation based on the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.history import AuditTrail
from tablewright.plans.model import (
    AUDIT_LOG,
    AUDITED_CUSTOMERS,
    CUSTOMER_LIST,
    open_tables,
    read_table,
    working_copy,
)

START_OF_2025 = datetime(2025, 1, 1)


def replayed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer rows using only the audit log."""
    return _write_and_read_back(
        spark,
        data_dir,
        "replayed_customers",
        _load_audit_trail(spark, data_dir).replay(),
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, time: datetime = START_OF_2025
) -> DataFrame:
    """Write a snapshot of the customer table as of ``time`` to a separate table."""
    snapshot_df = _load_audit_trail(spark, data_dir).as_of(
        read_table(spark, data_dir, CUSTOMER_LIST), time
    )
    return _write_and_read_back(
        spark, data_dir, f"customers_as_of_{time:%Y%m%d_%H%M%S}", snapshot_df
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every customer version with its validity period (SCD Type 2)."""
    return _write_and_read_back(
        spark,
        data_dir,
        "customer_history",
        _load_audit_trail(spark, data_dir).versions(),
    )


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field changed by an update."""
    return _load_audit_trail(spark, data_dir).field_changes()


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and no-op writes by day and operation type."""
    return (
        _load_audit_trail(spark, data_dir)
        .daily_activity()
        .withColumnRenamed("keys", "customers")
    )


def chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the audit log that indicate an unlogged write."""
    return _with_customer_key(_load_audit_trail(spark, data_dir).chain_breaks())


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's current row with their latest audit log entry."""
    current_df = read_table(spark, data_dir, CUSTOMER_LIST)
    return _with_customer_key(_load_audit_trail(spark, data_dir).reconcile(current_df))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's monthly net change, partitioned by month, for downstream replicas."""
    changes_df = _with_customer_key(
        _load_audit_trail(spark, data_dir).monthly_net_changes()
    )
    rebalanced_df = changes_df.withColumn("month", F.col("month_start")).hint(
        "rebalance", "month"
    )
    warehouse = working_copy(spark, data_dir, AUDIT_LOG)
    with warehouse.publish() as publication:
        partition_dirs = publication.write_groups("net_changes", rebalanced_df, "month")
        publication.attach(
            "net_changes", list(partition_dirs.values()), changes_df.schema
        )
    return warehouse.read("net_changes")


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For customers whose key changed, map every key they have had to their latest key."""
    return _with_customer_key(_load_audit_trail(spark, data_dir).key_lineage())


def _load_audit_trail(spark: SparkSession, data_dir: str) -> AuditTrail:
    log_df = open_tables(spark, data_dir).read(AUDIT_LOG.name)
    return AuditTrail(log_df, CUSTOMER_LIST.schema, AUDITED_CUSTOMERS.key)


def _with_customer_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("row_key", "customer_key")


def _write_and_read_back(
    spark: SparkSession, data_dir: str, table: str, df: DataFrame
) -> DataFrame:
    warehouse = working_copy(spark, data_dir, CUSTOMER_LIST, AUDIT_LOG)
    with warehouse.publish() as publication:
        publication.replace(table, df)
    return warehouse.read(table)
