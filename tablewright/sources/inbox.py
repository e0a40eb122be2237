"""Read a landing folder as an inbox table with one row per file."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.csv_records import decode_utf8_strict
from tablewright.sources.filesystem import Folder, literal_path


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively without reading them, excluding markers such as ``_SUCCESS``.

    ``file_id`` combines the URI and modification time, so a redelivered file counts as new.
    ``skipped`` is ``empty`` or ``hidden`` for files that Spark's readers ignore.
    """
    visible = spark.read.format("binaryFile").load(
        literal_path(folder), recursiveFileLookup=True
    )
    skipped = [
        [file.uri, str(file.modified_millis), "empty" if file.empty else "hidden"]
        for file in Folder(spark, folder).skipped_files(visible.count())
    ]
    entries = F.explode(F.from_json(F.lit(json.dumps(skipped)), "array<array<string>>"))
    skipped_df = spark.range(0, 1, 1, 1).select(entries.alias("entry"))
    files = visible.select(
        *_file_identity_columns(), F.lit(None).cast("string").alias("skipped")
    ).union(skipped_df.selectExpr("entry[0]", "bigint(entry[1])", "entry[2]"))
    return files.withColumn("file_id", _file_id())


def read_inbox(
    spark: SparkSession, folder: str, delimiter: str = ",", drop_if_exists: bool = False
) -> DataFrame:
    """Read every file in `list_inbox`, with its ``content`` and parent folder name as ``feed``.

    Each file is read in full by a single task, so load very large files by path instead. Hidden
    files cannot be read: their content is null, and every loader rejects them as unreadable.
    """
    return _read(list_inbox(spark, folder), [folder], delimiter, drop_if_exists)


def read_listed_files(
    listing: DataFrame, delimiter: str = ",", drop_if_exists: bool = False
) -> DataFrame:
    """Like `read_inbox`, for a subset of `list_inbox` small enough to collect to the driver."""
    paths = listing.filter("skipped IS NULL").select(_decoded_path())
    return _read(
        listing, [path for (path,) in paths.collect()], delimiter, drop_if_exists
    )


def _read(
    listing: DataFrame, paths: Sequence[str], delimiter: str, drop_if_exists: bool
) -> DataFrame:
    reader = listing.sparkSession.read.option("recursiveFileLookup", True)
    has_bom = F.col("value").startswith("\N{BYTE ORDER MARK}")
    text = decode_utf8_strict()
    content = F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text).alias("content")
    text_df = reader.text(list(map(literal_path, paths)), wholetext=True)
    visible_df = text_df.select(*_file_identity_columns(), content)
    skipped_df = listing.filter("skipped IS NOT NULL").selectExpr(
        "uri", "modified_millis", "if(skipped = 'empty', '', NULL)"
    )
    return visible_df.union(skipped_df).select(
        _file_id().alias("file_id"),
        _decoded_path().alias("file_path"),
        F.split_part(_decoded_path(), F.lit("/"), F.lit(-2)).alias("feed"),
        F.timestamp_millis("modified_millis")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit(delimiter).alias("delimiter"),
        F.lit(drop_if_exists).alias("drop_if_exists"),
        "content",
    )


def _file_identity_columns() -> list[Column]:
    modified = F.unix_millis("_metadata.file_modification_time")
    return [
        F.col("_metadata.file_path").alias("uri"),
        modified.alias("modified_millis"),
    ]


def _file_id() -> Column:
    return F.concat_ws("@", "uri", "modified_millis")


def _decoded_path() -> Column:
    return F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
