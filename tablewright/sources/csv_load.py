"""Map CSV records to a table's columns. Each file is accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import csv_syntax
from tablewright.functions.columns import (
    all_not_null,
    first_matching_label,
    quote_identifiers,
)
from tablewright.functions.text import normalized_header_name
from tablewright.operators.constraints import (
    REASON_COLUMN,
    reject_where,
    build_coercions,
    invalid_value_reason,
    flag_missing_parents,
)
from tablewright.operators.duplicates import find_duplicate_candidates
from tablewright.operators.skew import lookup
from tablewright.operators.writes import insert
from tablewright.schema import TableSpec
from tablewright.session import fits_broadcast
from tablewright.sources.csv_inspect import validate_files
from tablewright.sources.csv_records import (
    RECORD_COLUMNS,
    UNREADABLE_RECORD_NO,
    split_records,
)
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication, Snapshot


@dataclass(frozen=True)
class CsvLoadResult:
    """The ``rows`` of the accepted files and the ``rejected`` files, both with ``file_id``.

    ``faulty`` identifies the invalid records, for loads that perform record-level validation.
    """

    rows: DataFrame
    rejected: DataFrame
    faulty: DataFrame | None = None

    def append_to(self, publication: Publication, table: str) -> None:
        """Append the accepted rows to ``table`` and the rejections to its rejected-files table."""
        insert(publication, table, self.rows)
        publication.append(rejected_files_table_name(table), self.rejected)


def rejected_files_table_name(table: str) -> str:
    """Return the name of the table that logs the files rejected from ``table``, with reasons."""
    return f"{table}_rejected_files"


def positional_column_exprs(names: Sequence[str]) -> list[str]:
    """Build SQL expressions that alias a record's fields to ``names`` by position."""
    return [
        f"get(fields, {index}) AS {name}"
        for index, name in enumerate(quote_identifiers(names))
    ]


def load_by_position(
    records: DataFrame,
    spec: TableSpec,
    snapshot: Snapshot | None = None,
    reject_rules: Sequence[tuple[Column, str]] = (),
) -> CsvLoadResult:
    """Skip each header and map the fields to the columns of ``spec`` by position.

    A file is rejected for invalid quoting, a wrong field count, an invalid column value, a
    duplicate key within the file, a record matching any of ``reject_rules`` or, if ``snapshot`` is
    given, a foreign key with no parent row in it. ``rejected`` has the ``record_no`` and
    `REASON_COLUMN` of each file's first error.
    """
    file_columns = [name for name in records.columns if name not in RECORD_COLUMNS]
    is_data = F.col("record_no") > 0
    parse_error = first_matching_label(
        (F.col("record_no") == UNREADABLE_RECORD_NO, "unreadable"),
        (F.isnull("fields"), "broken_quoting"),
        (is_data & (F.array_size("fields") != len(spec.fields)), "field_count"),
    )
    raw_df = records.withColumn(REASON_COLUMN, parse_error).selectExpr(
        *file_columns,
        "record_no",
        REASON_COLUMN,
        *positional_column_exprs(spec.columns),
    )
    checks = [
        invalid_value_reason(raw_df, spec),
        *(F.when(*rule) for rule in reject_rules),
    ]
    reason = F.coalesce(REASON_COLUMN, F.when(is_data, F.coalesce(*checks)))
    parsed_df = materialize(
        raw_df.withColumns({**build_coercions(raw_df, spec), REASON_COLUMN: reason})
    )

    validated_df = parsed_df.filter(is_data | F.isnotnull(REASON_COLUMN))
    if snapshot is not None:
        validated_df = flag_missing_parents(validated_df, spec, snapshot)
    errors = validated_df.filter(F.isnotnull(REASON_COLUMN)).select(
        "file_id", "record_no", REASON_COLUMN
    )
    if spec.key:
        errors = errors.union(_find_duplicate_keys(parsed_df.filter(is_data), spec.key))
    rejected_files = materialize(
        errors.groupBy("file_id")
        .agg(F.min(F.struct("record_no", REASON_COLUMN)).alias("fault"))
        .selectExpr(
            "file_id", "bigint(fault.record_no) AS record_no", f"fault.{REASON_COLUMN}"
        )
    )
    data_df = parsed_df.filter(is_data).drop("record_no", REASON_COLUMN)
    accepted_df = lookup(
        data_df, rejected_files.select("file_id"), "file_id", "left_anti"
    )
    return CsvLoadResult(
        accepted_df, rejected_files, errors.select("file_id", "record_no").distinct()
    )


def load_by_name(files: DataFrame, columns: Sequence[str]) -> CsvLoadResult:
    """Map fields to string ``columns`` by header name, regardless of field order or delimiter.

    Header names are normalized before matching. Columns missing from a file are null, and extra
    fields are ignored.
    """
    records = materialize(split_records(files).drop("raw_record"))
    validated_files = validate_files(files, records).select(
        "file_id",
        REASON_COLUMN,
        F.transform("header", normalized_header_name).alias("header"),
    )
    field_indexes = F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    validated_files = materialize(
        reject_where(
            validated_files, csv_syntax.has_invalid_names(F.col("header")), "bad_header"
        ).select("file_id", REASON_COLUMN, field_indexes.alias("indexes"))
    )
    accepted_df = lookup(
        records.filter("record_no > 0"),
        validated_files.filter(F.isnull(REASON_COLUMN)),
        "file_id",
    )
    column_exprs = [
        f"get(fields, indexes[{index}]) AS {name}"
        for index, name in enumerate(quote_identifiers(columns))
    ]
    rejected_files = validated_files.filter(F.isnotnull(REASON_COLUMN)).drop("indexes")
    return CsvLoadResult(
        accepted_df.selectExpr("file_id", *column_exprs), rejected_files
    )


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find keys that occur more than once within a file.

    ``file_id`` can be a long URI, so large loads are prefiltered using hashes of it and the key.
    """
    keys_df = df.filter(all_not_null(key) & F.isnull(REASON_COLUMN))
    keys_df = keys_df.select("file_id", "record_no", *quote_identifiers(key))
    candidates = (
        keys_df
        if fits_broadcast(df)
        else find_duplicate_candidates(keys_df, ["file_id", *key])
    )
    return (
        candidates.groupBy("file_id", *quote_identifiers(key))
        .agg(F.count("*").alias("_copies"), F.max("record_no").alias("record_no"))
        .filter("_copies > 1")
        .select("file_id", "record_no", F.lit("repeated_key").alias(REASON_COLUMN))
    )
