"""Export query results as CSV that round-trips without data loss.

Each export has a fixed folder, ``<warehouse>/exports/<name>``. Files are staged elsewhere and moved
into place once complete, so a rerun replaces the export and a failed run leaves the previous one
intact. Replaced files are archived in ``<warehouse>/_replaced`` rather than deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import CsvFormatError
from tablewright.functions import csv_syntax
from tablewright.functions.columns import all_not_null, named
from tablewright.functions.dates import month_start
from tablewright.operators.constraints import require_same_rows
from tablewright.schema import TableSpec
from tablewright.sources.csv_import import read_csv
from tablewright.sources.filesystem import Folder, UniqueFolder, is_hidden, literal_path
from tablewright.sources.warehouse import (
    REPLACED_EXPORTS_DIR,
    Publication,
    Snapshot,
    list_partition_folders,
)

MONTH_FOLDER = "export_month"
UNDATED = "undated"

# RFC 4180: null is an empty field, '' is "", inner quotes are doubled and nothing is trimmed.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str, delimiter: str = ",") -> None:
    """Write CSV files, each with the header, to a folder that does not exist yet."""
    _csv_writer(df, delimiter).csv(folder)


def export_csv(
    publication: Publication,
    name: str,
    df: DataFrame,
    delimiter: str = ",",
    single_file: bool = False,
) -> str:
    """Publish ``df`` as the export ``name`` and return its folder. Each file has a header.

    ``single_file`` writes the result through a single task, so use it only for small results.
    """
    staging_path = publication.new_folder(name).path
    write_csv(df.repartition(1) if single_file else df, staging_path, delimiter)
    return _publish_export_folder(publication, name, _folder_name(name), staging_path)


def read_export(
    spark: SparkSession, folders: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read files written by this module as string columns.

    Each file is well-formed and no larger than one task's output, so Spark's CSV reader suffices.
    """
    options = {
        **_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "emptyValue": "",
        # Fields equal to this value are read as null, so use a sentinel that never matches.
        "nullValue": uuid.uuid4().hex,
        # Defaults to the NUL character, which would then be dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
    }
    reader = spark.read.schema(TableSpec.of_text("export", columns).schema).options(
        **options
    )
    return reader.csv(
        [literal_path(folder) for folder in folders], recursiveFileLookup=True
    )


def export_verified(
    publication: Publication, name: str, df: DataFrame, delimiter: str = ","
) -> DataFrame:
    """Export an all-string table, re-import the files and raise if the rows differ.

    Returns the re-imported rows.
    """
    staging_path = publication.new_folder(name).path
    write_csv(df, staging_path, delimiter)
    reimported_df = read_csv(publication.spark, staging_path, delimiter)
    require_same_rows(
        df, reimported_df, f'The export "{name}" does not read back unchanged'
    )
    _publish_export_folder(publication, name, _folder_name(name), staging_path)
    return reimported_df


def export_months(
    publication: Publication, name: str, df: DataFrame, date_column: str
) -> None:
    """Publish ``df`` as one export per calendar month, replacing all existing months."""
    _write_months(
        publication, name, df, date_column, exported_months(publication, name)
    )


def export_one_month(
    publication: Publication,
    name: str,
    df: DataFrame,
    date_column: str,
    month: date | None,
) -> None:
    """Overwrite one partition of a monthly export. ``None`` selects the rows with a null date.

    The month is filtered with a date range predicate, which Spark pushes down to the scan.
    """
    if month is None:
        predicate = named(date_column).isNull()
    else:
        month = month.replace(day=1)
        first_day = F.lit(month.isoformat()).cast("date")
        predicate = named(date_column).between(first_day, F.last_day(first_day))
    _write_months(publication, name, df.filter(predicate), date_column, [month])


def exported_months(snapshot: Snapshot, name: str) -> dict[date | None, str]:
    """Return the folder of each non-empty month, keyed by the first day of the month."""
    month_folders = {}
    for export_name, folder in snapshot.exports.items():
        base_name, _, month = export_name.rpartition("/")
        if base_name == name:
            month_folders[None if month == UNDATED else date.fromisoformat(month)] = (
                folder
            )
    return month_folders


def _folder_name(name: str) -> str:
    """Percent-encode the name as a single, non-hidden path segment."""
    if not name:
        raise CsvFormatError("An export needs a name.")
    return (
        f"%{ord(name[0]):X}{quote(name[1:], ' ')}"
        if is_hidden(name[:1])
        else quote(name, " ")
    )


def _publish_export_folder(
    publication: Publication, name: str, subpath: str, staging_path: str | None
) -> str:
    """Archive any export at ``subpath``, move ``staging_path`` there and return the target path.

    If ``staging_path`` is ``None``, the export is archived without a replacement.
    """
    spark, root = publication.spark, publication.root
    target = Folder(spark, f"{root}/exports/{subpath}")
    if target.exists():
        target.move_to(UniqueFolder(spark, f"{root}/{REPLACED_EXPORTS_DIR}", name))
    publication.exports.pop(name, None)
    if staging_path:
        Folder(spark, staging_path).move_to(target)
        publication.exports[name] = target.path
    return target.path


def _write_months(
    publication: Publication,
    name: str,
    df: DataFrame,
    date_column: str,
    months_to_replace: Iterable[date | None],
) -> None:
    month = F.coalesce(month_start(date_column).cast("string"), F.lit(UNDATED))
    # Rebalance so that a small month produces one file and a large one is split across tasks.
    rebalanced_df = df.withColumn(MONTH_FOLDER, month).hint("rebalance", MONTH_FOLDER)
    staging_folder = publication.new_folder(name)
    _csv_writer(rebalanced_df, ",").partitionBy(MONTH_FOLDER).csv(staging_folder.path)
    staged_paths = list_partition_folders(staging_folder, MONTH_FOLDER)
    for label in {
        *staged_paths,
        *(str(month or UNDATED) for month in months_to_replace),
    }:
        subpath = f"{_folder_name(name)}+months/{MONTH_FOLDER}={label}"
        _publish_export_folder(
            publication, f"{name}/{label}", subpath, staged_paths.get(label)
        )
    staging_folder.remove()


def _csv_writer(df: DataFrame, delimiter: str) -> DataFrameWriter:
    csv_syntax.validate_delimiter(delimiter)
    columns = [name for name in df.columns if name != MONTH_FOLDER]
    if len(columns) == 1 and not df.filter(~all_not_null(columns)).isEmpty():
        raise CsvFormatError(
            "A null in the only column would be an empty line, which is no record."
        )
    return df.write.options(sep=delimiter, **_DIALECT)
