"""Import CSV files into new all-string tables, taking column names from the header."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import CsvFormatError, TableExistsError
from tablewright.functions import csv_syntax
from tablewright.functions.columns import first_matching_label, struct_of
from tablewright.functions.text import table_name_from_path
from tablewright.operators.constraints import REASON_COLUMN, reject_where
from tablewright.operators.skew import flag_matches, lookup
from tablewright.operators.writes import upsert
from tablewright.sources.csv_inspect import validate_files
from tablewright.sources.csv_load import positional_column_exprs
from tablewright.sources.csv_records import (
    ARRIVAL_ORDER,
    read_header,
    read_records,
    split_records,
)
from tablewright.sources.filesystem import literal_path
from tablewright.sources.scratch import (
    register_cleanup,
    materialize,
    new_scratch_folder,
)
from tablewright.sources.warehouse import IMPORT_CATALOG, Publication, Warehouse

# Message template for a successful import; %s is the table name.
SUCCESS_MESSAGE = 'Table "%s" created and data import successfully.'

_ERROR_EXCERPT_LENGTH = 200
_TABLE_DIGEST = "table_digest"
_CATALOG_COLUMNS = "name string, header array<string>, path string"


@dataclass(frozen=True)
class ImportResult:
    table: str
    message: str


def import_csv(
    warehouse: Warehouse,
    path: str,
    table: str | None = None,
    delimiter: str = ",",
    drop_if_exists: bool = False,
) -> ImportResult:
    """Create an all-string table from a CSV file, or from a folder of files with the same header.

    The table is named after the file unless ``table`` is given. Raises if the table exists and
    ``drop_if_exists`` is not set. A failed import leaves an existing table unchanged.
    """
    if table is None:
        name_expr = table_name_from_path(F.lit(path.rstrip("/")))
        table = warehouse.spark.sql("VALUES (0)").select(name_expr).first()[0]
    if not table:
        raise CsvFormatError(f"There is no table name for {path}.")
    with warehouse.publish() as publication:
        if table in publication.views or (
            publication.has(table) and not drop_if_exists
        ):
            raise TableExistsError(f'"{table}" already exists.')
        store_csv(publication, table, path, delimiter)
    return ImportResult(table, SUCCESS_MESSAGE % table)


def store_csv(
    publication: Publication, table: str, path: str, delimiter: str = ","
) -> None:
    """Create or overwrite ``table`` from the CSV at ``path`` within an existing publication."""
    folder = publication.new_folder(table).path
    df = _convert_to_parquet(publication.spark, path, delimiter, folder)
    publication.attach(table, [folder], df.schema)


def read_csv(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read a CSV file or folder as string columns. Raises if any of the input is malformed."""
    folder = new_scratch_folder(spark, "scratch")
    try:
        return _convert_to_parquet(spark, path, delimiter, folder.path)
    finally:
        register_cleanup(folder)


def import_inbox(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Import each file with its own ``table_name``, ``delimiter`` and ``drop_if_exists``.

    Equivalent to importing the files sequentially in arrival order, but statuses are resolved up
    front, so only each table's last import is written, all in a single write. The catalog of new
    tables is itself a table, so it scales to any number of them. Returns one row per file with
    ``target_table``, ``status``, ``row_count``, ``message``, ``is_live`` and `REASON_COLUMN`.
    """
    records = materialize(split_records(files).drop("raw_record"))
    with warehouse.publish() as publication:
        if IMPORT_CATALOG not in publication.tables:
            publication.attach(IMPORT_CATALOG, [], StructType.fromDDL(_CATALOG_COLUMNS))
        existing_tables = list(publication.tables)
        catalog = publication.read(IMPORT_CATALOG)
        statuses = materialize(
            _resolve_import_statuses(
                validate_files(files, records), existing_tables, catalog
            )
        )
        live_files = statuses.filter("is_live")
        replaced_tables = live_files.select("target_table").filter(
            F.col("target_table").isin(existing_tables)
        )
        for (name,) in replaced_tables.collect():
            publication.require_unreferenced(name)
            del publication.tables[name]
        _store_live_files(publication, records, live_files)
    return statuses.drop("header")


def _convert_to_parquet(
    spark: SparkSession, path: str, delimiter: str, folder: str
) -> DataFrame:
    """Convert the CSV to Parquet, validating its records in the same pass."""
    records = read_records(spark, path, delimiter)
    names = _header_names(read_header(records, path, delimiter), path)
    is_header = F.col("record_no") == 0
    reason = first_matching_label(
        (F.isnull("fields"), "a record has broken quoting"),
        (
            is_header & ~F.col("fields").eqNullSafe(F.lit(names)),
            "the files have different headers",
        ),
        (
            F.array_size("fields") != len(names),
            f"a record does not have {len(names)} fields",
        ),
    )
    excerpt = F.substring("raw_record", 1, _ERROR_EXCERPT_LENGTH)
    error = F.when(
        reason.isNotNull(), F.struct("file_id", "record_no", reason, excerpt)
    )
    observation = Observation()
    observed_df = records.observe(observation, F.to_json(F.min(error)).alias("first"))
    df = observed_df.filter(~is_header).selectExpr(*positional_column_exprs(names))
    df.write.parquet(folder)
    if observation.get["first"]:
        file_id, _, message, record_text = json.loads(observation.get["first"]).values()
        raise CsvFormatError(f"{file_id}: {message}: {record_text!r}")
    return spark.read.schema(df.schema).parquet(literal_path(folder))


def _header_names(headers: DataFrame, path: str) -> list[str]:
    names_df = headers.select(
        csv_syntax.to_column_names(F.col("fields")).alias("names")
    )
    header = names_df.withColumn(
        "is_bad", csv_syntax.has_invalid_names(F.col("names"))
    ).first()
    if not header:
        raise CsvFormatError(f"{path} is empty.")
    if header.names is None:
        raise CsvFormatError(f"The header of {path} has broken quoting.")
    if header.is_bad:
        raise CsvFormatError(
            f"The header of {path} has an empty or repeated name: {header.names}."
        )
    return header.names


def _resolve_import_statuses(
    files: DataFrame, existing_tables: Sequence[str], catalog: DataFrame
) -> DataFrame:
    """Derive each validated file's status from its table's first valid file and last overwrite."""
    target = F.col("target_table")
    files = files.withColumns(
        {
            "target_table": F.coalesce("table_name", table_name_from_path("file_path")),
            "arrival": struct_of(ARRIVAL_ORDER),
        }
    )
    files = reject_where(
        files, csv_syntax.has_invalid_names(F.col("header")), "bad_header"
    )
    files = materialize(
        reject_where(files, target.isin("", IMPORT_CATALOG), "no_table_name")
    )
    per_table = (
        files.filter(F.isnull(REASON_COLUMN))
        .groupBy(target)
        .agg(
            F.when(~target.isin(list(existing_tables)), F.min("arrival")).alias(
                "creator"
            ),
            F.expr("max(arrival) FILTER (WHERE drop_if_exists)").alias("last_replacer"),
        )
    )
    per_table = flag_matches(
        per_table, catalog.selectExpr("name AS target_table"), "was_imported"
    )
    per_table = per_table.withColumn(
        "creator", F.expr("if(was_imported, NULL, creator)")
    )
    status = first_matching_label(
        (F.isnotnull(REASON_COLUMN), "malformed"),
        (F.expr("arrival = creator"), "created"),
        (F.col("drop_if_exists"), "replaced"),
    )
    succeeded = F.col("status").isin("created", "replaced")
    return (
        lookup(files, per_table, "target_table", "left")
        .withColumn("status", status.otherwise("exists"))
        .select(
            "file_id",
            target,
            "status",
            F.when(succeeded, F.col("row_count")).alias("row_count"),
            F.when(succeeded, F.format_string(SUCCESS_MESSAGE, target)).alias(
                "message"
            ),
            F.expr("arrival <=> coalesce(last_replacer, creator) AS is_live"),
            REASON_COLUMN,
            "header",
        )
    )


def _store_live_files(
    publication: Publication, records: DataFrame, live_files: DataFrame
) -> None:
    """Write records as field arrays, partitioned by table, and upsert the catalog entries."""
    folder = publication.new_folder("imports")
    targets = live_files.withColumn(_TABLE_DIGEST, F.sha2("target_table", 256))
    partition_path = F.concat(F.lit(folder.path_of(f"{_TABLE_DIGEST}=")), _TABLE_DIGEST)
    catalog_entries = targets.select(
        F.col("target_table").alias("name"),
        "header",
        F.when(F.col("row_count") > 0, partition_path).alias("path"),
    )
    upsert(publication, IMPORT_CATALOG, ["name"], catalog_entries)
    df = lookup(records.filter("record_no > 0"), targets.drop("header"), "file_id")
    df.select(_TABLE_DIGEST, "fields").write.partitionBy(_TABLE_DIGEST).parquet(
        folder.path
    )
