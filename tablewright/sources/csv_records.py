"""Parse CSV input into a DataFrame of records, so later steps are ordinary joins and aggregations.

There are two entry points. `split_records` takes an inbox: a table with one incoming file per row,
in ``file_id`` and ``content``. `read_records` reads files of any size from storage. Both return:

* ``file_id``,
* ``record_no``: 0 for the header, increasing through the file,
* ``raw_record``: the record's text without its line terminator,
* ``fields``: the parsed values, or null if the quoting is invalid.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.errors import CsvFormatError
from tablewright.functions import csv_syntax
from tablewright.session import estimated_bytes, split_bytes, with_fixed_partitions
from tablewright.sources.filesystem import Folder, is_hidden, literal_path
from tablewright.sources.scratch import materialize_with_metrics

RECORD_COLUMNS = ("record_no", "raw_record", "fields")

# Sort key that determines the order in which incoming files are applied.
ARRIVAL_ORDER = ("received_at", "file_id")

# Sentinel record number for an unreadable file's placeholder record, which has no text or fields.
UNREADABLE_RECORD_NO = -1

_SPLIT_KEY = ["file_id", "split"]


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode inbox files into one row per plain-text ``line``, with its 1-based ``line_no``."""
    lines = files.select(
        "file_id",
        F.posexplode(csv_syntax.split_lines(F.col("content"))).alias("index", "line"),
    )
    return lines.selectExpr("file_id", "index + 1 AS line_no", "line")


def split_records(
    files: DataFrame, delimiter: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Split inbox files into consecutively numbered records, passing through the ``keep`` columns.

    If ``delimiter`` is omitted, each file uses its own, and files with an invalid one yield no
    records. When the inbox is too small to use all cores, a single file can skew the workload, so
    records are repartitioned before parsing.
    """
    if delimiter is not None:
        csv_syntax.validate_delimiter(delimiter)
        files = files.withColumn("delimiter", F.lit(delimiter))
    delimiter_col = F.col("delimiter")
    raw_records = F.coalesce(
        csv_syntax.record_texts(F.col("content"), delimiter_col), F.array(F.lit(None))
    )
    records = (
        files.filter(csv_syntax.is_valid_delimiter(delimiter_col))
        .select(
            "file_id",
            *keep,
            "delimiter",
            F.posexplode(raw_records).alias("record_no", "raw_record"),
        )
        .withColumn(
            "record_no",
            F.expr(f"if(raw_record IS NULL, {UNREADABLE_RECORD_NO}, record_no)"),
        )
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if not files.isStreaming and estimated_bytes(files) < parallelism * split_bytes(
        files
    ):
        records = records.repartition("file_id", F.shiftright("record_no", 10))
    return _with_fields(records, delimiter_col).drop("delimiter")


def read_records(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read the records of a CSV file or folder from storage, allowing multiple tasks per file.

    ``file_id`` is the file's URI, and ``record_no`` is the line offset from the header to the
    record's first line. Raises if a file is empty or would be skipped by Spark.

    Spark's CSV reader cannot split a file in multiline mode, so this reads plain lines in two
    passes. A line continues a record if and only if an odd number of quotes precedes it. A cheap
    first pass counts lines and quotes per split, and the second uses those counts to tell whether
    a split starts mid-record. The text is shuffled only if there are multiline records.
    """
    csv_syntax.validate_delimiter(delimiter)
    lines = with_fixed_partitions(_read_lines(spark, path)).withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "is_odd": csv_syntax.has_unbalanced_quotes(F.col("text")),
        }
    )
    split_stats, file_count, blank_file, unbalanced_line_count = (
        materialize_with_metrics(
            _summarize_splits(lines),
            F.expr("count_if(split = 0)"),
            F.expr("min(if(shift IS NULL, file_id, NULL))"),
            F.sum("odd_lines"),
        )
    )
    for skipped in Folder(spark, path).skipped_files(file_count, BOM_UTF8):
        raise CsvFormatError(
            f"{skipped.uri} is empty."
            if skipped.empty
            else _hidden_path_message(skipped.uri)
        )
    if blank_file:
        raise CsvFormatError(f"{blank_file} is empty.")
    numbered_df = lines.join(split_stats, _SPLIT_KEY).withColumns(
        {
            "record_no": F.expr("position + shift"),
            "is_ended": F.expr("NOT position <=> unended"),
        }
    )
    text = F.col("text")
    ends_in_crlf = F.col("is_ended") & text.endswith("\r")
    raw_record = F.when(ends_in_crlf, F.left(text, F.length(text) - 1)).otherwise(text)
    merged_df = (
        _merge_multiline_records(numbered_df) if unbalanced_line_count else numbered_df
    )
    records = merged_df.select("file_id", "record_no", raw_record.alias("raw_record"))
    return _with_fields(records.filter("raw_record != ''"), F.lit(delimiter))


def read_header(records: DataFrame, path: str, delimiter: str = ",") -> DataFrame:
    """Return the ``fields`` of a header, given the `read_records` output for ``path``.

    The header is almost always a file's first line, in which case only that line is read.
    """
    first_row = _read_lines(records.sparkSession, path).filter("split = 0").first()
    line = first_row and first_row.text.removesuffix("\r")
    if (
        not line
        or line.count('"') % 2
        or first_row.bytes + len(BOM_UTF8) >= first_row.file_size
    ):
        return records.filter("record_no = 0").select("fields")
    fields = csv_syntax.parse_record(F.lit(line), F.lit(delimiter))
    return records.sparkSession.sql("VALUES (0)").select(fields.alias("fields"))


def decode_utf8_strict() -> Column:
    """Return the text reader's ``value``. Invalid UTF-8 fails the job instead of being replaced."""
    message = F.concat("_metadata.file_path", F.lit(" is not UTF-8."))
    return F.when(F.is_valid_utf8("value"), F.col("value")).otherwise(
        F.raise_error(message)
    )


def _hidden_path_message(path: str) -> str:
    return f"Spark would skip {path}, because a name in it starts with _ or a dot."


def _with_fields(records: DataFrame, delimiter: Column) -> DataFrame:
    return records.withColumn(
        "fields", csv_syntax.parse_record(F.col("raw_record"), delimiter)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    location = Folder(spark, path)
    if not location.exists():
        raise CsvFormatError(f"{path} does not exist.")
    if is_hidden(location.path.rpartition("/")[2]):
        raise CsvFormatError(_hidden_path_message(path))
    return spark.read.text(
        literal_path(path), lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size"),
        F.octet_length("value").alias("bytes"),
        decode_utf8_strict().alias("text"),
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's boundary state and ``shift``, the offset from position to line number.

    ``begins_inside`` marks a split that starts within a record that began in ``open_split``.
    ``unended`` is the position of a file's last line if it has no trailing newline.
    """
    split_stats = lines.groupBy(*_SPLIT_KEY, "file_size").agg(
        F.count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.max("position").alias("last"),
        F.count_if("is_odd").alias("odd_lines"),
        F.expr("min(position) FILTER (WHERE is_odd) AS first_odd"),
        F.expr(r"min(position) FILTER (WHERE text NOT IN ('', '\r')) AS first_filled"),
        F.expr("max(position) FILTER (WHERE bytes > 0) AS last_filled"),
    )
    file_window = Window.partitionBy("file_id")
    running_window = Window.partitionBy("file_id").orderBy("split")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    # Counting one newline per line, the bytes add up to the file size, apart from any BOM.
    size_diff = F.col("file_size") - F.sum(F.expr("bytes + lines")).over(file_window)
    no_trailing_newline = size_diff.isin(-1, len(BOM_UTF8) - 1)
    is_last = F.col("split") == F.max("split").over(file_window)
    header_line_no = F.expr(
        "coalesce(first_filled, if(last_filled = unended, unended, NULL)) + shift"
    )
    return (
        split_stats.withColumn(
            "unended", F.when(no_trailing_newline & is_last, F.col("last"))
        )
        .withColumn("shift", F.sum("lines").over(running_window) - F.col("last"))
        .withColumn("shift", F.col("shift") - F.min(header_line_no).over(file_window))
        .select(
            *_SPLIT_KEY,
            "shift",
            "unended",
            "odd_lines",
            "first_odd",
            (F.sum("odd_lines").over(preceding_window) % 2)
            .eqNullSafe(1)
            .alias("begins_inside"),
            F.max(F.expr("if(odd_lines > 0, split, NULL)"))
            .over(preceding_window)
            .alias("open_split"),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, assigning each to the split where its record starts.

    Within that split, a running count of lines with unbalanced quotes identifies each multiline
    record. Only those records are aggregated.
    """
    is_continuation = F.expr(
        "begins_inside AND (first_odd IS NULL OR position <= first_odd)"
    )
    start_split = F.when(is_continuation, F.col("open_split")).otherwise(F.col("split"))
    split_window = Window.partitionBy("file_id", "home").orderBy("record_no")
    unbalanced_count = F.count_if("is_odd").over(
        split_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_df = lines.withColumn("home", start_split).withColumn(
        "odd_so_far", unbalanced_count
    )
    is_multiline = F.expr("is_odd OR odd_so_far % 2 = 1")
    multiline_df = (
        annotated_df.filter(is_multiline)
        .groupBy("file_id", "home", F.expr("(odd_so_far + 1) div 2"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(record_no, text, is_ended))) AS lines"
            )
        )
        .selectExpr(
            "file_id",
            "lines[0].record_no",
            r"array_join(lines.text, '\n')",
            "element_at(lines, -1).is_ended",
        )
    )
    single_line_df = annotated_df.filter(~is_multiline).select(
        "file_id", "record_no", "text", "is_ended"
    )
    return single_line_df.union(multiline_df)
