"""Resumable end-to-end load, from the input files to the exported report.

Each stage commits its output and its completion marker in a single publication. Stages are
therefore atomic, and a restarted run resumes from the first incomplete stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import prepend_literal_columns, union_all
from tablewright.plans.accounts import load_rentals
from tablewright.plans.catalog import load_catalog
from tablewright.plans.model import CUSTOMER_LIST, RENTAL_MODEL
from tablewright.plans.report import REPORT, build_report, read_report_files
from tablewright.schema import TableSpec
from tablewright.sources.csv_export import export_csv
from tablewright.sources.csv_import import store_csv
from tablewright.sources.csv_upsert import upsert_files
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.warehouse import Publication, Snapshot, Warehouse

CUSTOMER_TABLE = "customer_list"
LOG_TABLE = "audit_log"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullLoadInput:
    """Inputs for a full load. ``movie_file`` is either a DataFrame or a CSV path."""

    customer_csv: str
    customer_delimiter: str
    customer_files: DataFrame
    movie_file: DataFrame | str
    accounts: DataFrame
    rentals: DataFrame


def _import_customers(publication: Publication, delivery: FullLoadInput) -> None:
    store_csv(
        publication, CUSTOMER_TABLE, delivery.customer_csv, delivery.customer_delimiter
    )


def _upsert_customers(publication: Publication, delivery: FullLoadInput) -> None:
    customers_df = publication.read(CUSTOMER_TABLE)
    spec = TableSpec.like(CUSTOMER_TABLE, customers_df.schema, CUSTOMER_LIST.key)
    upsert_files(publication, spec, delivery.customer_files, log=LOG_TABLE)


def _normalize_movies(publication: Publication, delivery: FullLoadInput) -> None:
    load_catalog(publication, delivery.movie_file)


def _load_rentals(publication: Publication, delivery: FullLoadInput) -> None:
    load_rentals(publication, delivery.accounts, delivery.rentals)


def _export_report(publication: Publication, delivery: FullLoadInput) -> None:
    export_csv(publication, REPORT, build_report(publication))


STAGES: dict[str, Callable[[Publication, FullLoadInput], None]] = {
    "import_customers": _import_customers,
    "upsert_customers": _upsert_customers,
    "normalize_movies": _normalize_movies,
    "load_rentals": _load_rentals,
    "export_report": _export_report,
}


def run_full_load(
    warehouse: Warehouse, delivery: FullLoadInput, stop_after: str | None = None
) -> list[str]:
    """Run the pending `STAGES` up to and including ``stop_after`` and return their names."""
    names = list(STAGES)
    requested = names if stop_after is None else names[: names.index(stop_after) + 1]
    markers = warehouse.snapshot().marks
    pending = [name for name in requested if _stage_marker(name) not in markers]
    for name in pending:
        with scratch_scope(), warehouse.publish() as publication:
            STAGES[name](publication, delivery)
            publication.marks[_stage_marker(name)] = "finished"
        _log.info("Finished the stage %s.", name)
    return pending


def count_output_rows(tables: Snapshot) -> DataFrame:
    """Return the ``row_count`` of each table and of the exported report for a completed load."""
    table_names = [CUSTOMER_TABLE, LOG_TABLE, *(spec.name for spec in RENTAL_MODEL)]
    outputs = {name: tables.read(name) for name in table_names}
    outputs["report"] = read_report_files(tables.spark, tables.exports[REPORT])
    return union_all(
        prepend_literal_columns(
            df.agg(F.count("*").alias("row_count")), output_name=name
        )
        for name, df in outputs.items()
    )


def _stage_marker(stage: str) -> str:
    return f"full_load.{stage}"
