"""Tests for CSV import, load and export. All malformed files are synthetic test data."""

import csv
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright import CsvFormatError, TableExistsError, Warehouse
from tablewright.plans.model import RENTALS
from tablewright.sources import csv_export
from tablewright.sources.csv_import import import_csv, import_inbox
from tablewright.sources.csv_load import load_by_name, load_by_position
from tablewright.sources.csv_records import split_records
from tablewright.sources.csv_upsert import upsert_csv
from tablewright.sources.inbox import read_inbox
from tests.support import (
    FEW_LARGE_EXAMPLES,
    to_multiset,
    make_df,
    make_inbox,
    settings,
    write_text_file,
)

CELLS = st.none() | st.text(' \t\r\n,;"\\#\x00\ufeffaé😀', max_size=6)


@pytest.fixture(params=["small", "large"])
def any_file_size(request, spark):
    split_size = "12" if request.param == "large" else "128m"
    partition_limit_conf = {"spark.sql.files.maxPartitionNum": "4"}
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": split_size, **partition_limit_conf}
    ):
        yield


def list_part_files(directory):
    return sorted(Path(directory.removeprefix("file:")).glob("*.csv"))


def test_import_derives_table_name_and_loads_values_as_strings(
    warehouse, tmp_path, any_file_size
):
    content = '\ufeff"a;b";x.`y`\r\n007;\r\n"";"1\r\n""2"""\r\n'
    result = import_csv(
        warehouse, write_text_file(tmp_path, "2026 [a].v2.csv", content), delimiter=";"
    )
    assert (
        result.message == 'Table "_2026__a__v2" created and data import successfully.'
    )
    table_df = warehouse.read(result.table)
    assert table_df.dtypes == [("a;b", "string"), ("x.`y`", "string")]
    assert to_multiset(table_df) == to_multiset([("007", None), ("", '1\r\n"2"')])


def test_import_replaces_table_only_with_drop_if_exists(warehouse, tmp_path):
    import_csv(warehouse, write_text_file(tmp_path, "old.csv", "a\n1\n"), "t")
    new_path = write_text_file(tmp_path, "new.csv", "b\n")
    with pytest.raises(TableExistsError):
        import_csv(warehouse, new_path, "t")
    import_csv(warehouse, new_path, "t", drop_if_exists=True)
    assert (warehouse.read("t").columns, warehouse.read("t").count()) == (["b"], 0)


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        ([""], "is empty"),
        (["\r\n\n"], "is empty"),
        (["a,A\n1,2\n"], "repeated name"),
        (["a,,b\n"], "empty or repeated"),
        (['"a\n1\n'], "header .* broken quoting"),
        (["a,b\n1,2\n3\n"], "does not have 2 fields: '3'"),
        (["a,b\n1,2,3\n"], "does not have 2 fields"),
        (['a,b\n1,"2\n3,4\n'], "broken quoting"),
        (["a,b\n1,2\n", "b,a\n1,2\n"], "different headers"),
    ],
)
@pytest.mark.usefixtures("any_file_size")
def test_failed_import_preserves_existing_table(
    spark, warehouse, tmp_path, contents, complaint
):
    with warehouse.publish() as publication:
        publication.store("t", make_df(spark, "a string", [("kept",)]))
    for index, content in enumerate(contents):
        write_text_file(tmp_path / "in", f"{index}.csv", content)
    with pytest.raises(CsvFormatError, match=complaint):
        import_csv(warehouse, str(tmp_path / "in"), "t", drop_if_exists=True)
    assert to_multiset(warehouse.read("t")) == to_multiset([("kept",)])


def test_import_inbox_stores_latest_valid_file_per_table(spark, warehouse):
    outcomes_df = import_inbox(
        warehouse, make_inbox(spark, ["a\n1\n", "b c,d\n2,\n", "e\n3,4\n"])
    )
    assert to_multiset(
        outcomes_df.select("file_id", "status", "is_live", "refused_for")
    ) == to_multiset(
        [
            (1, "created", False, None),
            (2, "replaced", True, None),
            (3, "malformed", False, "field_count"),
        ]
    )
    assert warehouse.read("customers").collect()[0].asDict() == {"b c": "2", "d": None}
    second_outcomes_df = import_inbox(warehouse, make_inbox(spark, ["z\n"]))
    assert second_outcomes_df.first().status == "replaced"
    assert (
        warehouse.read("customers").columns,
        warehouse.read("customers").count(),
    ) == (["z"], 0)


def test_import_inbox_creates_one_table_per_file(spark, warehouse, tmp_path):
    write_text_file(tmp_path / "in", "the first.csv", "a\n1\n")
    write_text_file(tmp_path / "in", "two.csv", "a\n2\n")
    import_inbox(warehouse, read_inbox(spark, str(tmp_path / "in")))
    assert to_multiset(warehouse.read("two")) == to_multiset([("2",)])
    statuses_df = import_inbox(
        warehouse, read_inbox(spark, str(tmp_path / "in"))
    ).select("status")
    assert set(to_multiset(statuses_df)) == {("exists",)}


def test_rejected_file_reports_first_error(spark):
    valid_csv = "h\n1,,,2024-1-1,\n"
    invalid_records = [
        "2,,\n",
        '2,"\n',
        "x,,,2024-1-1,\n",
        "2,,,,\n",
        "01,,,2024-1-1,\n",
    ]
    files_df = make_inbox(
        spark, [valid_csv, *(valid_csv + record for record in invalid_records)]
    )
    result = load_by_position(split_records(files_df), RENTALS)
    assert to_multiset(result.rows) == to_multiset(
        [(1, 1, None, None, date(2024, 1, 1), None)]
    )
    reasons = [
        "field_count",
        "broken_quoting",
        "bad_value",
        "missing_value",
        "repeated_key",
    ]
    assert to_multiset(result.rejected) == to_multiset(
        (file_id, 2, reason) for file_id, reason in enumerate(reasons, start=2)
    )


def test_load_by_name_ignores_column_order(spark):
    files_df = make_inbox(
        spark, ["a,b_c\n1,2\n", " B c ,x,A\n2,9,1\n", "a,A \n1,2\n", ""]
    )
    result = load_by_name(files_df, ["a", "b_c", "d"])
    assert to_multiset(result.rows) == to_multiset(
        [(1, "1", "2", None), (2, "1", "2", None)]
    )
    assert to_multiset(result.rejected) == to_multiset(
        [(3, "bad_header"), (4, "no_header")]
    )


@FEW_LARGE_EXAMPLES
@given(values=st.lists(st.tuples(CELLS, CELLS), min_size=150))
def test_export_round_trips_arbitrary_strings(spark, tmp_path_factory, values):
    df = make_df(spark, "a string, b string", values)
    with Warehouse(
        spark, str(tmp_path_factory.mktemp("exports"))
    ).publish() as publication:
        assert to_multiset(
            csv_export.export_verified(publication, "tabs", df, "\t")
        ) == to_multiset(values)
        export_dir = csv_export.export_csv(publication, "commas", df)
    assert to_multiset(
        csv_export.read_export(spark, [export_dir], df.columns)
    ) == to_multiset(values)


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, warehouse):
    df = make_df(spark, "a string, b date", [(' x "y"\n', date(891, 1, 2)), ("", None)])
    with warehouse.publish() as publication:
        first_dir = csv_export.export_csv(publication, "out", df.repartition(2))
    for part_file in list_part_files(first_dir):
        assert part_file.read_text().startswith("a,b\n")
    with warehouse.publish() as publication:
        second_dir = csv_export.export_csv(publication, "out", df, single_file=True)
    assert (
        warehouse.snapshot().exports == {"out": second_dir} and first_dir == second_dir
    )
    assert len(warehouse.unused_folders()) == 1
    (part_file,) = list_part_files(second_dir)
    assert '\n"",\n' in part_file.read_text()
    with part_file.open(newline="") as lines:
        assert to_multiset(csv.reader(lines)) == to_multiset(
            [("a", "b"), (' x "y"\n', "0891-01-02"), ("", "")]
        )


def test_export_rejects_null_in_single_column_dataframe(spark, tmp_path):
    with pytest.raises(CsvFormatError):
        csv_export.write_csv(
            make_df(spark, "a string", [(None,)]), str(tmp_path / "out")
        )


def test_export_one_month_overwrites_only_target_partition(spark, warehouse):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    initial_rows = [(1, date(2024, 1, 31)), (2, february), (3, None)]
    with warehouse.publish() as publication:
        csv_export.export_months(
            publication, "out", make_df(spark, "n int, day date", initial_rows), "day"
        )
    before = csv_export.exported_months(warehouse.snapshot(), "out")
    updated_df = make_df(
        spark, "n int, day date", [*initial_rows[:2], (4, date(2024, 2, 29))]
    )
    with warehouse.publish() as publication:
        csv_export.export_one_month(publication, "out", updated_df, "day", february)
        csv_export.export_one_month(publication, "out", updated_df, "day", None)
    after = csv_export.exported_months(warehouse.snapshot(), "out")
    assert set(before) == {january, february, None} and set(after) == {
        january,
        february,
    }
    assert after[january] == before[january] and after[february] == before[february]
    assert len(list(Path(after[january].removeprefix("file:")).parent.iterdir())) == 2
    exported_df = csv_export.read_export(spark, [after[february]], ["n", "day"])
    assert to_multiset(exported_df) == to_multiset(
        [("2", "2024-02-01"), ("4", "2024-02-29")]
    )


def test_bulk_imported_tables_are_omitted_from_version_file_until_modified(
    spark, warehouse, tmp_path
):
    for day in range(12):
        write_text_file(tmp_path / "in", f"day{day}.csv", f"k,v{day}\n1,x\n")
    import_inbox(warehouse, read_inbox(spark, str(tmp_path / "in")))
    assert len(warehouse.snapshot().tables) == 1 and warehouse.unused_folders() == []
    upsert_csv(
        warehouse, "day1", ["k"], write_text_file(tmp_path, "more.csv", "h\n2,y\n")
    )
    with warehouse.publish() as publication:
        publication.append("day2", make_df(spark, "k string, v2 string", [("2", "y")]))
        assert publication.drop("day3")
    for table_name in ("day1", "day2"):
        assert to_multiset(warehouse.read(table_name)) == to_multiset(
            [("1", "x"), ("2", "y")]
        )
    assert not warehouse.snapshot().has("day3")
    with pytest.raises(TableExistsError):
        import_csv(warehouse, str(tmp_path / "in" / "day4.csv"))
