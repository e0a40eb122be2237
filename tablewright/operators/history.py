"""Query an audit log for point-in-time snapshots, row versions, net changes and missing entries."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import (
    all_not_null,
    first_matching_label,
    filter_without_pushdown,
    named,
    quote_identifier,
    struct_of,
)
from tablewright.functions.dates import month_start, write_timestamp
from tablewright.functions.images import parse_row_image
from tablewright.operators.components import connected_components
from tablewright.operators.ordering import Timeline, first_per_key, last_per_key
from tablewright.operators.skew import lookup, repartition_small_input
from tablewright.sources.scratch import materialize


@dataclass(frozen=True)
class AuditTrail:
    """The audit ``log`` of a table with the given ``schema`` and ``key``.

    Rows are tracked by ``row_key``, the exact key in their row images, rather than the log's
    numeric key: ``'17'`` and ``'017'`` map to the same number, and a key change affects two keys.
    """

    log: DataFrame
    schema: StructType
    key: str

    def entries(self) -> DataFrame:
        """Return the log with its numeric key as ``log_key`` and parsed ``old``/``new`` images."""
        log = repartition_small_input(self.log).withColumnRenamed(self.key, "log_key")
        return log.withColumns(
            {
                "old": parse_row_image("old_data", self.schema),
                "new": parse_row_image("new_data", self.schema),
            }
        )

    def states(self, *columns: str) -> DataFrame:
        """Return ``row_key``, ``log_id`` and ``columns`` for each key in each entry's row images.

        ``before`` and ``after`` hold the key's row before and after the entry, or null if absent.
        """
        key = quote_identifier(self.key)
        affected_keys_sql = f"explode(array_except(array(old.{key}, new.{key}), array(NULL))) AS row_key"
        return (
            self.entries()
            .selectExpr("*", affected_keys_sql)
            .selectExpr(
                "*",
                f"if(old.{key} = row_key, old, NULL) AS before",
                f"if(new.{key} = row_key, new, NULL) AS after",
            )
            .select("row_key", "log_id", *columns)
        )

    def last_states(self, *columns: str) -> DataFrame:
        """Return `states` for only the latest entry of each key."""
        return last_per_key(self.states(*columns), ["row_key"], ["log_id"])

    def replay(self) -> DataFrame:
        """Rebuild the table from the log alone, adding each row's ``last_log_id``."""
        latest = self.last_states("after").filter("after IS NOT NULL")
        return latest.selectExpr("after.*", "log_id AS last_log_id")

    def as_of(self, current_df: DataFrame, timestamp: datetime) -> DataFrame:
        """Return ``current_df`` with all entries logged after ``timestamp`` rolled back.

        This is equivalent to restoring the before image of each key's earliest such entry.
        """
        later_trail = replace(
            self, log=self.log.filter(F.col("logged_at") > write_timestamp(timestamp))
        )
        earliest = materialize(
            first_per_key(later_trail.states("before"), ["row_key"], ["log_id"])
        )
        affected_keys = earliest.select(F.col("row_key").alias(self.key))
        restored = earliest.filter("before IS NOT NULL").select("before.*")
        return restored.unionByName(
            lookup(current_df, affected_keys, self.key, "left_anti")
        )

    def versions(self) -> DataFrame:
        """Return SCD Type 2 history per key, with ``valid_from``, ``valid_to`` and ``is_current``.

        Entries that leave the row unchanged do not create a version.
        """
        states = materialize(self.states("logged_at", "after"))
        timeline = Timeline(states, ["row_key"], ["log_id"])
        # Wrap values in a struct so that null rows and null timestamps are still propagated.
        with_prior = timeline.previous(states, "prior", F.struct("after"))
        changes = with_prior.filter("prior IS NULL OR NOT prior.after <=> after")
        changes = timeline.running_total(
            changes, "version_no", F.isnotnull("after").cast("int")
        )
        changes = timeline.following(changes, "next_turn", F.struct("logged_at"))
        return changes.filter("after IS NOT NULL").selectExpr(
            f"after.{quote_identifier(self.key)}",
            "CAST(version_no AS INT)",
            *(
                f"after.{quote_identifier(name)}"
                for name in self.schema.names
                if name != self.key
            ),
            "logged_at AS valid_from",
            "next_turn.logged_at AS valid_to",
            "next_turn IS NULL AS is_current",
        )

    def field_changes(self) -> DataFrame:
        """Return each field changed by an ``UPDATE``, with its old and new values as strings."""
        updates = replace(
            self, log=self.log.filter("operation_type = 'UPDATE'")
        ).entries()
        old_values, new_values = (
            F.expr(
                f"array({', '.join(f'string({side}.{quote_identifier(n)})' for n in self.schema.names)})"
            )
            for side in ("old", "new")
        )
        fields = F.when(
            all_not_null(["old", "new"]),
            F.arrays_zip(F.lit(self.schema.names), old_values, new_values),
        )
        return (
            updates.select(
                "*", F.inline(fields).alias("field_name", "old_value", "new_value")
            )
            .filter("NOT old_value <=> new_value")
            .select(
                "log_id", "field_name", "log_key", "old_value", "new_value", "logged_at"
            )
            .withColumnRenamed("log_key", self.key)
        )

    def daily_activity(self) -> DataFrame:
        """Count entries, distinct keys, no-op updates and key changes per day and operation."""
        key = quote_identifier(self.key)
        has_both_images = all_not_null(["old", "new"])
        log_date = F.col("logged_at").cast("date").alias("log_date")
        return (
            self.entries()
            .groupBy(log_date, "operation_type")
            .agg(
                F.count("*").alias("entries"),
                F.count_distinct("log_key").alias("keys"),
                F.count_if(has_both_images & F.expr("old <=> new")).alias("unchanged"),
                F.count_if(
                    has_both_images & F.expr(f"NOT old.{key} <=> new.{key}")
                ).alias("key_changes"),
            )
        )

    def chain_breaks(self) -> DataFrame:
        """Detect unlogged writes, where a before image differs from the key's prior after image."""
        states = materialize(self.states("before", "after"))
        timeline = Timeline(states, ["row_key"], ["log_id"])
        problem = first_matching_label(
            (F.isnull("prior.after"), "missing_insert"),
            (F.isnull("before"), "missing_delete"),
        )
        return (
            timeline.previous(states, "prior", F.struct("log_id", "after"))
            .filter("prior IS NOT NULL AND NOT prior.after <=> before")
            .select(
                "row_key",
                "log_id",
                F.col("prior.log_id").alias("previous_log_id"),
                problem.otherwise("missing_update").alias("problem"),
            )
        )

    def reconcile(self, current_df: DataFrame) -> DataFrame:
        """Return a ``status`` per key in the table or log, comparing its row to its last entry."""
        stored_df = current_df.filter(all_not_null([self.key])).select(
            named(self.key).alias("row_key"),
            struct_of(self.schema.names).alias("stored"),
        )
        status = first_matching_label(
            (F.isnull("log_id"), "unlogged"),
            (F.isnull("stored") & F.isnull("after"), "gone"),
            (F.isnull("stored"), "missing_row"),
            (F.isnull("after"), "unexpected_row"),
            (F.expr("stored <=> after"), "match"),
        )
        return stored_df.join(self.last_states("after"), "row_key", "full").select(
            "row_key",
            F.col("log_id").alias("last_log_id"),
            status.otherwise("differs").alias("status"),
        )

    def monthly_net_changes(self) -> DataFrame:
        """Collapse entries into one net change per key and month, omitting net no-ops."""
        states = self.states("logged_at", "before", "after", "old_data", "new_data")
        return (
            states.filter("logged_at IS NOT NULL")
            .groupBy("row_key", month_start("logged_at").alias("month_start"))
            .agg(
                F.min_by(F.struct("before", "old_data"), "log_id").alias("opening"),
                F.max_by(F.struct("after", "new_data"), "log_id").alias("closing"),
                F.count("*").alias("entries"),
            )
            .select("row_key", "month_start", "opening.*", "closing.*", "entries")
            .filter("NOT before <=> after")
            .selectExpr(
                "row_key",
                "month_start",
                "CASE WHEN before IS NULL THEN 'INSERT' WHEN after IS NULL THEN 'DELETE'"
                " ELSE 'UPDATE' END AS net_operation",
                "if(before IS NULL, NULL, old_data) AS old_data",
                "if(after IS NULL, NULL, new_data) AS new_data",
                "entries",
            )
        )

    def key_lineage(self) -> DataFrame:
        """Map each key involved in a key change to the ``latest_key`` of its lineage.

        A lineage is a connected component of keys linked by key changes. ``key_count`` and
        ``change_count`` give its size.
        """
        key_schema = StructType([self.schema[self.key]])
        old_key, new_key = (
            parse_row_image(side, key_schema)[self.key]
            for side in ("old_data", "new_data")
        )
        key_pairs = repartition_small_input(
            self.log.filter(all_not_null(["old_data", "new_data"]))
        ).select("log_id", old_key.alias("source"), new_key.alias("target"))
        key_changes = materialize(
            filter_without_pushdown(key_pairs, F.expr("source != target"))
        )
        members = materialize(connected_components(key_changes))
        changes_by_target = key_changes.groupBy(F.col("target").alias("node")).agg(
            F.count("*").alias("moves"), F.max("log_id").alias("log_id")
        )
        lineages = (
            members.join(changes_by_target, "node", "left")
            .groupBy("component")
            .agg(
                F.max_by("node", "log_id").alias("latest_key"),
                F.count("*").alias("key_count"),
                F.sum("moves").alias("change_count"),
            )
        )
        return lookup(members, lineages, "component").selectExpr(
            "node AS row_key", "latest_key", "key_count", "change_count"
        )
