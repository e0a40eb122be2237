"""End-to-end CLI tests, from CSV ingestion to report export."""

from pathlib import Path

import pytest

from tablewright.cli import main
from tablewright.plans import full_load
from tablewright.plans.model import CUSTOMER_LIST, MOVIE_FILE, read_table
from tablewright.sources.csv_export import write_csv
from tests.support import write_text_file


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_cli(*args, expect=0):
        assert main([*args, "--warehouse", warehouse.root], spark) == expect
        captured = capsys.readouterr()
        return (captured.err if expect else captured.out).strip()

    return run_cli


def test_import_upsert_and_export(run, tmp_path):
    members_csv = write_text_file(tmp_path, "members.csv", "id;name\n1;Ann\n")
    assert "members" in run("import", members_csv, "--delimiter", ";")
    assert "already exists" in run("import", members_csv, expect=1)
    updates_csv = write_text_file(tmp_path, "news.csv", 'id,name\n1,""\n')
    run("upsert", updates_csv, "--table", "members", "--key", "id", "--log", "log")
    export_uri = run("export", "--table", "members", "--single-file")
    (file,) = Path(export_uri.removeprefix("file:")).glob("*.csv")
    assert file.read_text() == 'id,name\n1,""\n'
    assert {"table members: id, name", f"export members: {export_uri}"} < set(
        run("list").splitlines()
    )


def test_builds_report_from_three_csv_files(run, tmp_path):
    movies_csv = write_text_file(
        tmp_path, "movies.csv", 'header\n7,Kite,,,,"Silent,Drama",,"A, B"' + "," * 9
    )
    run("normalize", movies_csv, "--strict", "--every-director")
    assert "field_count" in run(
        "normalize", write_text_file(tmp_path, "short.csv", "h\n8,x\n"), expect=1
    )
    rentals_csv = write_text_file(tmp_path, "rentals.csv", "h\n1,1,7,2024-5-1,\n")
    run(
        "load",
        write_text_file(tmp_path, "none.csv", "h\n"),
        "--table",
        "rental_customers",
    )
    assert "no_customer" in run("load", rentals_csv, "--table", "rentals", expect=1)
    run(
        "load",
        write_text_file(tmp_path, "one.csv", "h\n1,Ada,F,30,,\n"),
        "--table",
        "rental_customers",
    )
    run("load", rentals_csv, "--table", "rentals")
    (file,) = Path(run("report", "--single-file").removeprefix("file:")).glob("*.csv")
    records = sorted(file.read_text().splitlines()[1:])
    assert records == [
        f'Kite,,{name},Ada,30,"Drama, Silent",2024-05-01,' for name in "AB"
    ]


def test_full_load_resumes_after_stop_and_after_failure(
    run, warehouse, tmp_path, small_dir
):
    customers_csv = str(tmp_path / "customers.csv")
    movies_csv = str(tmp_path / "movies.csv")
    write_csv(read_table(warehouse.spark, small_dir, CUSTOMER_LIST), customers_csv)
    write_csv(read_table(warehouse.spark, small_dir, MOVIE_FILE), movies_csv)
    command = ("full-load", "--input", small_dir, "--customer-csv", customers_csv)

    assert (
        run(*command, "--stop-after", "import_customers")
        == "Stages run: import_customers."
    )
    # This movie file is deliberately truncated inside a quoted field.
    run(
        *command,
        "--movie-csv",
        write_text_file(tmp_path, "cut.csv", 'h\n1,"x'),
        expect=1,
    )
    tables = warehouse.snapshot().tables
    assert full_load.LOG_TABLE in tables and "movies" not in tables
    resume_output = run(*command, "--movie-csv", movies_csv)
    assert resume_output == "Stages run: normalize_movies, load_rentals, export_report."
    assert run(*command) == "Stages run: none." and warehouse.version() == len(
        full_load.STAGES
    )

    counts = dict(full_load.count_output_rows(warehouse.snapshot()).collect())
    assert len(counts) == 10 and all(counts.values())
    assert run("report", "--output", str(tmp_path / "out")).startswith(
        f"file:{tmp_path}/out/"
    )


def test_constraints_auditing_generated_ids_and_live_view(run, warehouse, tmp_path):
    run(
        "normalize",
        write_text_file(tmp_path, "movies.csv", "h\n7,Kite,,,,Drama,,A" + "," * 9),
    )
    accounts_csv = write_text_file(
        tmp_path, "accounts.csv", "customer_name,age\nAda,30\n"
    )
    rentals_csv = write_text_file(
        tmp_path, "rentals.csv", "customer_id,movie_id,rental_date\n1,7,2024-5-1\n"
    )
    run("load", accounts_csv, "--table", "rental_customers", "--generate-ids")
    run("load", rentals_csv, "--table", "rentals", "--generate-ids")
    run("define-report")
    run("audit", "--table", "rentals", "--key", "rental_id", "--log", "log")
    run(
        "constrain",
        "--table",
        "rentals",
        "--references",
        "movie_id",
        "movies",
        "movie_id",
    )
    run("load", rentals_csv, "--table", "rentals", "--generate-ids")
    orphan_csv = write_text_file(tmp_path, "orphan.csv", "h\n9,1,8,2024-5-1,\n")
    assert "no_parent" in run(
        "upsert", orphan_csv, "--table", "rentals", "--key", "rental_id", expect=1
    )
    assert [entry.rental_id for entry in warehouse.read("log").collect()] == [2]
    export_uri = run("export", "--table", "live_rental_report", "--single-file")
    (file,) = Path(export_uri.removeprefix("file:")).glob("*.csv")
    assert file.read_text().splitlines()[1:] == [
        'Kite,,A,Ada,30,"Drama, Drama",2024-05-01,'
    ]
