"""Command-line interface to import, upsert, normalise, report on and export warehouse tables."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tablewright.errors import TablewrightError
from tablewright.operators import alter, audit
from tablewright.operators.writes import require_none_quarantined
from tablewright.plans import accounts, catalog, full_load, live_report, model, report
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.session import build_session
from tablewright.sources.csv_export import export_csv
from tablewright.sources.csv_import import import_csv
from tablewright.sources.csv_upsert import upsert_csv, upsert_path
from tablewright.sources.warehouse import IMPORT_CATALOG, Warehouse

Command = Callable[[Warehouse, argparse.Namespace], str]

_LOADABLE = {spec.name: spec for spec in (model.ACCOUNTS, model.RENTALS)}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its result. If it is rejected, change nothing and return 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(), options.warehouse)
    try:
        print(options.run(warehouse, options))
    except TablewrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _import_csv(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Create a table of string columns from a CSV file or directory."""
    result = import_csv(
        warehouse,
        options.path,
        options.table,
        options.delimiter,
        options.drop_if_exists,
    )
    return result.message


def _upsert(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Upsert a CSV file or directory into a table by key."""
    upsert_csv(warehouse, options.table, options.key, options.path, options.log)
    return f'Merged {options.path} into "{options.table}".'


def _normalize(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Normalise a flat movie file into the movie, genre, director and junction tables."""
    list_specs = (
        (model.GENRE, catalog.ALL_DIRECTORS)
        if options.every_director
        else catalog.LISTS
    )
    with warehouse.publish() as publication:
        catalog.load_catalog(publication, options.path, options.strict, list_specs)
    return f"Loaded {options.path} into the catalog."


def _load(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Load an accounts or rentals CSV file into its table, enforcing the model's constraints."""
    with warehouse.publish() as publication:
        load_fn = accounts.append_csv if options.generate_ids else upsert_path
        load_fn(publication, _LOADABLE[options.table], options.path)
        if options.generate_ids:
            require_none_quarantined(publication, options.table)
    return f'Loaded {options.path} into "{options.table}".'


def _add_constraints(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Validate a table's rows and add constraints that are enforced on all later writes."""
    widths = {column: int(width) for column, width in options.width}
    foreign_keys = tuple(
        ForeignKey(column, TableSpec.of_text(parent, [key], [key]))
        for column, parent, key in options.references
    )
    names = {
        *options.key,
        *options.required,
        *widths,
        *(fk.column for fk in foreign_keys),
    }
    fields = tuple(
        Field(name, required=name in options.required, width=widths.get(name))
        for name in names
    )
    with warehouse.publish() as publication:
        publication.stored(options.table)
        spec = TableSpec(options.table, fields, tuple(options.key), foreign_keys)
        quarantined_count = alter.add_constraints(publication, spec, options.quarantine)
    return f'Constrained "{options.table}"; {quarantined_count} rows went to its quarantine.'


def _enable_audit(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Enable audit logging for all later writes to a table."""
    with warehouse.publish() as publication:
        audit.enable_audit(
            publication, audit.AuditedTable(options.table, options.key, options.log)
        )
    return f'Writes to "{options.table}" are now logged in "{options.log}".'


def _define_report(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Define the rental report as a view that always reflects the current data."""
    with warehouse.publish() as publication:
        live_report.define_report_view(publication)
    return f'Defined the view "{live_report.REPORT_VIEW}".'


def _export_report(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Export the rental report as CSV and print the output directory."""
    output_dir = options.output or warehouse.root
    return report.export_report(warehouse.snapshot(), output_dir, options.single_file)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Export a table or view as CSV and print the output directory."""
    df = warehouse.read(options.table)
    with Warehouse(
        warehouse.spark, options.output or warehouse.root
    ).publish() as publication:
        return export_csv(
            publication, options.table, df, options.delimiter, options.single_file
        )


def _full_load(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """Run or resume the full pipeline, from the input files to the exported report."""
    spark, input_dir = warehouse.spark, options.input
    load_input = full_load.FullLoadInput(
        customer_csv=options.customer_csv,
        customer_delimiter=options.delimiter,
        customer_files=model.read_feed(spark, input_dir, "customers"),
        movie_file=options.movie_csv
        or model.read_table(spark, input_dir, model.MOVIE_FILE),
        accounts=model.read_table(spark, input_dir, model.ACCOUNTS),
        rentals=model.read_table(spark, input_dir, model.RENTALS),
    )
    stages = full_load.run_full_load(warehouse, load_input, options.stop_after)
    return f"Stages run: {', '.join(stages) or 'none'}."


def _list(warehouse: Warehouse, options: argparse.Namespace) -> str:
    """List the tables, views and current exports."""
    snapshot = warehouse.snapshot()
    columns = {name: table.columns for name, table in snapshot.tables.items()}
    if columns.pop(IMPORT_CATALOG, None):
        columns = (
            dict(snapshot.read(IMPORT_CATALOG).select("name", "header").collect())
            | columns
        )
    return "\n".join(
        [
            *(
                f"table {name}: {', '.join(cols)}"
                for name, cols in sorted(columns.items())
            ),
            *(f"view {name}" for name in sorted(snapshot.views)),
            *(
                f"export {name}: {path}"
                for name, path in sorted(snapshot.exports.items())
            ),
        ]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    import_cmd = add_command("import", _import_csv)
    import_cmd.add_argument("--table", help="default: named after the file")
    import_cmd.add_argument(
        "--drop-if-exists", action="store_true", help="replace the table"
    )

    upsert_cmd = add_command("upsert", _upsert)
    upsert_cmd.add_argument("--table", required=True)
    upsert_cmd.add_argument(
        "--key", required=True, action="append", help="repeat for more columns"
    )
    upsert_cmd.add_argument(
        "--log", help="the audit log that records every written row"
    )

    normalize_cmd = add_command("normalize", _normalize)
    normalize_cmd.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    normalize_cmd.add_argument(
        "--every-director",
        action="store_true",
        help="also link cells that name several directors",
    )

    full_load_cmd = add_command("full-load", _full_load)
    full_load_cmd.add_argument(
        "--input", required=True, help="the folder of the delivered Parquet tables"
    )
    full_load_cmd.add_argument(
        "--customer-csv", required=True, help="the customer list to import"
    )
    full_load_cmd.add_argument(
        "--movie-csv", help="default: the table movies_raw in the input folder"
    )
    full_load_cmd.add_argument("--stop-after", choices=full_load.STAGES)

    load_cmd = add_command("load", _load)
    load_cmd.add_argument("--table", required=True, choices=_LOADABLE)
    load_cmd.add_argument(
        "--generate-ids",
        action="store_true",
        help="append a file without ids, by header names",
    )

    constrain_cmd = add_command("constrain", _add_constraints)
    constrain_cmd.add_argument("--table", required=True)
    constrain_cmd.add_argument(
        "--quarantine", action="store_true", help="set breaking rows aside"
    )
    repeatable = {"action": "append", "default": []}
    constrain_cmd.add_argument("--key", metavar="COLUMN", **repeatable)
    constrain_cmd.add_argument("--required", metavar="COLUMN", **repeatable)
    constrain_cmd.add_argument(
        "--width", nargs=2, metavar=("COLUMN", "WIDTH"), **repeatable
    )
    constrain_cmd.add_argument(
        "--references", nargs=3, metavar=("COLUMN", "TABLE", "KEY"), **repeatable
    )

    audit_cmd = add_command("audit", _enable_audit)
    for option in ("--table", "--key", "--log"):
        audit_cmd.add_argument(option, required=True)
    add_command("define-report", _define_report)

    report_cmd = add_command("report", _export_report)
    export_cmd = add_command("export", _export)
    export_cmd.add_argument("--table", required=True)
    add_command("list", _list)

    for subparser in (import_cmd, upsert_cmd, normalize_cmd, load_cmd):
        subparser.add_argument(
            "path", help="a CSV file with a header, or a folder of them"
        )
    for subparser in (import_cmd, export_cmd, full_load_cmd):
        subparser.add_argument("--delimiter", default=",")
    for subparser in (report_cmd, export_cmd):
        subparser.add_argument("--output", help="default: the warehouse")
        subparser.add_argument(
            "--single-file", action="store_true", help="for small results only"
        )
    return parser
