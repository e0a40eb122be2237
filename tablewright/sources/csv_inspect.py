"""Inspect incoming CSV files before loading: headers, malformed records and cell values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import csv_syntax
from tablewright.functions.columns import first_matching_label, filter_without_pushdown
from tablewright.functions.text import join_items, normalized_header_name
from tablewright.operators.constraints import REASON_COLUMN
from tablewright.operators.ordering import first_per_key
from tablewright.operators.skew import lookup
from tablewright.sources.csv_records import (
    ARRIVAL_ORDER,
    UNREADABLE_RECORD_NO,
    split_records,
)
from tablewright.sources.scratch import materialize


def infer_file_layouts(records: DataFrame) -> DataFrame:
    """Return the ``header`` names and data ``row_count`` of each file that has records.

    For invalid files, `REASON_COLUMN` is ``unreadable``, ``broken_quoting``, or ``field_count`` if
    a record's field count differs from the header's.
    """
    is_header = F.col("record_no") == 0
    field_counts = records.select(
        "file_id",
        "record_no",
        F.array_size("fields").alias("width"),
        F.when(is_header, csv_syntax.to_column_names(F.col("fields"))).alias("header"),
    )
    reason = first_matching_label(
        (F.min("record_no") == UNREADABLE_RECORD_NO, "unreadable"),
        (F.count("width") < F.count("*"), "broken_quoting"),
        (F.min("width") != F.max("width"), "field_count"),
    )
    return field_counts.groupBy("file_id").agg(
        F.max("header").alias("header"),
        (F.count("*") - 1).alias("row_count"),
        reason.alias(REASON_COLUMN),
    )


def validate_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add each file's layout. `REASON_COLUMN` may also be ``bad_delimiter`` or ``no_header``."""
    reason = F.when(
        ~csv_syntax.is_valid_delimiter(F.col("delimiter")), "bad_delimiter"
    ).when(F.isnull("row_count"), "no_header")
    layouts = files.drop("content").join(infer_file_layouts(records), "file_id", "left")
    return layouts.withColumn(REASON_COLUMN, reason.otherwise(F.col(REASON_COLUMN)))


def header_columns(files: DataFrame) -> DataFrame:
    """Return one row per header field, flagging missing headers and empty or duplicate names."""
    fields = _with_header_names(files).select(
        "file_id",
        F.coalesce(F.array_size("header"), F.lit(0)).alias("column_count"),
        F.posexplode_outer("header").alias("index", "column_name"),
    )
    name_count = F.count("*").over(
        Window.partitionBy("file_id", F.lower("column_name"))
    )
    reason = first_matching_label(
        (F.isnull("column_name"), "no_header"),
        (F.col("column_name") == "", "empty_name"),
        (name_count > 1, "repeated_name"),
    )
    return fields.select(
        "file_id",
        F.expr("coalesce(index + 1, 0) AS field_no"),
        "column_name",
        "column_count",
        reason.alias("problem"),
    )


def detect_header_drift(files: DataFrame, expected_names: Column) -> DataFrame:
    """Compare each file's normalized header with the array of expected column names."""
    actual = F.col("found")
    expected = F.col("expected")
    headers = _with_header_names(files).select(
        "file_id",
        F.transform("header", normalized_header_name).alias("found"),
        F.when(F.isnotnull("header"), expected_names).alias("expected"),
    )
    drift_status = first_matching_label(
        (actual.isNull(), "no_header"),
        (actual == expected, "same"),
        (F.sort_array(actual) == F.sort_array(expected), "reordered"),
    )
    extra = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    misplaced = F.filter(
        expected, lambda name, index: ~name.eqNullSafe(F.get(actual, index))
    )
    return headers.select(
        "file_id",
        drift_status.otherwise("different").alias("verdict"),
        join_items(F.array_except(expected, actual)).alias("missing_names"),
        join_items(extra).alias("extra_names"),
        F.array_size(misplaced).alias("misplaced"),
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """The records with broken quoting, or with fewer or more fields than their header."""
    files_with_counts = _with_header_names(files).withColumn(
        "expected_fields", F.array_size("header")
    )
    actual = F.col("found_fields")
    expected = F.col("expected_fields")
    reason = F.when(actual < expected, "too_few").when(actual > expected, "too_many")
    records = split_records(files_with_counts, keep=["expected_fields"])
    field_counts = records.withColumn("found_fields", F.array_size("fields"))
    return filter_without_pushdown(
        field_counts, actual.isNull() | (actual != expected)
    ).select(
        "file_id",
        "record_no",
        reason.otherwise("broken_quoting").alias("problem"),
        "expected_fields",
        "found_fields",
        "raw_record",
    )


def file_cells(files: DataFrame) -> DataFrame:
    """Unpivot well-formed files of any layout into one row per cell, with its column name."""
    records = materialize(split_records(files).drop("raw_record"))
    headers = (
        infer_file_layouts(records)
        .filter(F.isnull(REASON_COLUMN))
        .select("file_id", "header")
    )
    return (
        lookup(records.filter("record_no > 0"), materialize(headers), "file_id")
        .selectExpr(
            "file_id",
            "record_no",
            "posexplode(arrays_zip(header, fields)) AS (index, cell)",
        )
        .selectExpr(
            "file_id",
            "record_no",
            "index + 1 AS field_no",
            "cell.header AS column_name",
            "cell.fields AS cell_value",
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose content duplicates an earlier file, identified by ``first_file_id``.

    Only digests are shuffled, never the file contents.
    """
    digests = materialize(
        files.select(*ARRIVAL_ORDER, F.sha2("content", 256).alias("digest"))
    )
    first_seen = first_per_key(digests, ["digest"], ARRIVAL_ORDER).selectExpr(
        "digest", "file_id AS first_file_id", "received_at AS first_received_at"
    )
    duplicates = lookup(digests, first_seen, "digest").filter(
        "file_id != first_file_id"
    )
    return duplicates.select(
        "file_id", "received_at", "first_file_id", "first_received_at"
    )


def _with_header_names(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "header", csv_syntax.parse_header(F.col("content"), F.col("delimiter"))
    )
