"""Upsert CSV files into a keyed table, with optional audit logging.

Fields are comma-separated and mapped to the table's columns by position. Each file is validated
independently of earlier files, so any number of files can be applied in a single merge.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConstraintError
from tablewright.functions.casts import to_bigint
from tablewright.functions.columns import all_not_null
from tablewright.functions.dates import write_timestamp
from tablewright.operators.change_log import AuditedTable, get_audit_config
from tablewright.operators.changes import apply_writes
from tablewright.operators.constraints import keeping_unique
from tablewright.operators.ordering import last_per_key
from tablewright.operators.probing import filter_new_rows
from tablewright.operators.writes import covers_rules, upsert
from tablewright.schema import TableSpec
from tablewright.sources.csv_load import (
    CsvLoadResult,
    load_by_position,
    rejected_files_table_name,
)
from tablewright.sources.csv_records import read_records, split_records
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication, Warehouse


def upsert_csv(
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    path: str,
    log: str | None = None,
) -> None:
    """Upsert the CSV file or folder at ``path`` into an existing table, failing on invalid input.

    Files in a folder are applied in name order. The table's stored constraints are enforced. If the
    table is audited or ``log`` is given, every written row is recorded in the audit log.
    """
    with warehouse.publish() as publication:
        upsert_path(
            publication, replace(publication.spec(table), key=tuple(key)), path, log
        )


def upsert_path(
    publication: Publication, spec: TableSpec, path: str, log: str | None = None
) -> None:
    """Like `upsert_csv`, but also enforce ``spec``'s constraints and create the table if needed."""
    publication.declare(spec)
    records = read_records(publication.spark, path).withColumn(
        "received_at", write_timestamp()
    )

    def raise_if_rejected(result: CsvLoadResult) -> None:
        if example := result.rejected.orderBy("file_id").first():
            message = (
                f'"{spec.name}" cannot take {path}, for example {example.asDict()}'
            )
            raise ConstraintError(message, faults=result.faulty.count())

    upsert_records(publication, spec, records, log, raise_if_rejected)


def upsert_inbox(
    warehouse: Warehouse, table: str, key: Sequence[str], files: DataFrame
) -> DataFrame:
    """Run `upsert_files` on an existing table and return the rejected files."""
    with warehouse.publish() as publication:
        upsert_files(
            publication, replace(publication.spec(table), key=tuple(key)), files
        )
    return publication.added(rejected_files_table_name(table))


def upsert_files(
    publication: Publication, spec: TableSpec, files: DataFrame, log: str | None = None
) -> None:
    """Upsert inbox files into a table in arrival order and record the rejected files.

    If ``log`` is given or the table is audited, every written row is logged. In that case file IDs
    are also tracked, and files processed by an earlier run are skipped to avoid duplicate log
    entries.
    """
    if log is not None or get_audit_config(publication, spec.name):
        seen_files_table = f"{spec.name}_seen_files"
        if seen_files_table in publication.tables:
            files = filter_new_rows(
                files, publication.read(seen_files_table), ["file_id"]
            )
        publication.append(seen_files_table, files.select("file_id"))
    upsert_records(
        publication, spec, split_records(files, ",", keep=["received_at"]), log
    )


def upsert_records(
    publication: Publication,
    spec: TableSpec,
    records: DataFrame,
    log: str | None = None,
    validate: Callable[[CsvLoadResult], None] | None = None,
) -> CsvLoadResult:
    """Upsert CSV records, each with its file's ``received_at``, into the table defined by ``spec``.

    ``validate`` is called with the load result before the merge and may raise to abort it.
    """
    spec = spec.with_rules(publication.stored(spec.name).rules)
    prevalidated = covers_rules(publication, spec)
    audit = get_audit_config(publication, spec.name)
    if log is None and audit and spec.key == (audit.key,):
        log = audit.log
    if log is not None and len(spec.key) != 1:
        raise ConstraintError("An audited table needs a key of one column.")
    # Use positional aliases so that arbitrary column names cannot collide with internal ones.
    aliased = spec.renamed(
        {name: f"column_{index}" for index, name in enumerate(spec.columns)}
    )
    key_checks = (
        [] if log is None else [(to_bigint(aliased.key[0]).isNull(), "unloggable_key")]
    )
    # Numeric inbox IDs and URIs use separate lineage columns, so one table can ingest both kinds.
    source = "file_uri" if dict(records.dtypes)["file_id"] == "string" else "file_id"
    with keeping_unique(publication, spec.name, spec.key):
        load = load_by_position(records, aliased, publication, key_checks)
        if validate:
            validate(load)
        rejected = load.rejected.withColumnRenamed("file_id", source)
        publication.append(rejected_files_table_name(spec.name), rejected)
        # Cast each field: casting the whole struct would prevent column pruning in key-only steps.
        fields = zip(aliased.columns, spec.fields)
        row = F.struct(
            *(F.col(name).cast(f.type).alias(f.name) for name, f in fields)
        ).alias("row")
        df = load.rows.select(
            *aliased.key, "received_at", F.col("file_id").alias(source), row
        )
        if log is None:
            latest_df = materialize(_get_latest_rows(spec, df, aliased.key, source))
            upsert(publication, spec.name, spec.key, latest_df, prevalidated)
        else:
            writes = df.selectExpr(
                "*", "'UPSERT' AS operation", "received_at AS logged_at"
            )
            audited_table = AuditedTable(spec.name, spec.key[0], log)
            apply_writes(
                publication, audited_table, writes, ["logged_at", source], prevalidated
            )
    return load


def _get_latest_rows(
    spec: TableSpec, df: DataFrame, key: Sequence[str], source: str
) -> DataFrame:
    """Return the latest ``row`` per key plus all null-key rows, with ``source`` as lineage."""
    latest_df = last_per_key(df.filter(all_not_null(key)), key, ["received_at", source])
    result_df = latest_df.unionByName(df.filter(~all_not_null(key)))
    return result_df.select(
        "row.*", *([] if source in map(str.lower, spec.columns) else [source])
    )
