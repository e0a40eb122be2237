"""Constraints and audit settings stored with a table apply to all subsequent writes."""

import pytest
from pyspark.sql import functions as F

from tablewright import ConstraintError, Field, ForeignKey, TableSpec, Warehouse
from tablewright.operators import audit, writes
from tablewright.operators.alter import add_constraints
from tablewright.operators.deletes import delete_cascading
from tablewright.sources.csv_upsert import upsert_csv
from tests.feeds import SPEC, TABLE, entries
from tests.support import to_multiset, make_df, store, write_text_file

PEOPLE = TableSpec(
    "people",
    (Field("id", required=True), Field("name", required=True, width=3)),
    ("id",),
)
NOTES = TableSpec(
    "notes",
    (Field("no"), Field("owner")),
    ("no",),
    (ForeignKey("owner", PEOPLE, cascade=True),),
)


def make_people(spark, *rows):
    return make_df(spark, SPEC.schema, rows)


@pytest.fixture(scope="module")
def constrained(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("constrained")))
    notes_df = make_df(spark, NOTES.schema, [("1", "1")])
    store(
        warehouse, people=make_people(spark, ("1", "Ann"), ("2", "Bo")), notes=notes_df
    )
    with warehouse.publish() as txn:
        add_constraints(txn, PEOPLE)
        add_constraints(txn, NOTES)
    return Warehouse(spark, warehouse.root)


def test_add_constraints_validates_existing_rows_and_optionally_quarantines(
    spark, warehouse
):
    invalid_rows = [
        ("2", "Bo", "repeated_key"),
        ("2", "Cy", "repeated_key"),
        ("3", "Dora", "too_long"),
    ]
    store(
        warehouse,
        people=make_people(spark, ("1", "Ann"), *(row[:2] for row in invalid_rows)),
    )
    with pytest.raises(ConstraintError) as exc_info, warehouse.publish() as txn:
        add_constraints(txn, PEOPLE)
    assert exc_info.value.faults == 3 and warehouse.version() == 1
    with warehouse.publish() as txn:
        assert add_constraints(txn, PEOPLE, quarantine=True) == 3
    assert (
        warehouse.snapshot().spec("people") == PEOPLE
        and warehouse.read("people").count() == 1
    )
    assert to_multiset(warehouse.read("people_quarantine")) == to_multiset(invalid_rows)


@pytest.mark.parametrize(
    ("table", "key", "record", "complaint"),
    [
        ("people", "id", ",Cy", "missing_value"),
        ("people", "id", "3,", "missing_value"),
        ("people", "id", "3,Dora", "too_long"),
        ("people", "name", "1,Cy", "not unique"),
        ("notes", "no", "2,9", "no_parent"),
    ],
)
def test_csv_upsert_enforces_stored_constraints(
    constrained, tmp_path, table, key, record, complaint
):
    with pytest.raises(ConstraintError, match=complaint):
        upsert_csv(
            constrained,
            table,
            [key],
            write_text_file(tmp_path, "in.csv", f"h\n{record}\n"),
        )
    assert constrained.version() == 2


@pytest.mark.parametrize(
    ("write", "complaint"),
    [
        (
            lambda txn: writes.insert(
                txn, "people", make_people(txn.spark, ("1", "Cy"))
            ),
            "not unique",
        ),
        (
            lambda txn: writes.upsert(
                txn, "people", ["id"], make_people(txn.spark, ("1", None))
            ),
            "missing",
        ),
        (
            lambda txn: writes.update_where(
                txn, "notes", F.lit(True), {"owner": F.lit(9)}
            ),
            "parent",
        ),
        (
            lambda txn: writes.delete_where(txn, "people", F.col("id") == "1"),
            "still refers",
        ),
        (
            lambda txn: txn.append("people", make_people(txn.spark, ("3", "Cy"))),
            "has constraints",
        ),
        (lambda txn: txn.drop("people"), "refers to it"),
    ],
)
def test_write_operations_enforce_stored_constraints(constrained, write, complaint):
    with pytest.raises(ConstraintError, match=complaint), constrained.publish() as txn:
        write(txn)
    assert constrained.version() == 2


def test_valid_writes_succeed_in_any_order_and_deletes_cascade(spark, warehouse):
    with warehouse.publish() as txn:
        add_constraints(txn, PEOPLE)
        add_constraints(txn, NOTES)
        writes.insert(
            txn, "notes", make_df(spark, NOTES.schema, [("1", "1"), ("2", "2")])
        )
        writes.insert(txn, "people", make_people(spark, ("1", "Ann"), ("2", "Bo    ")))
    with warehouse.publish() as txn:
        delete_cascading(txn, "people", make_df(spark, "id string", [("1",)]))
    assert to_multiset(
        warehouse.read("people").union(warehouse.read("notes"))
    ) == to_multiset([("2", "Bo "), ("2", "2")])


def test_enabled_audit_logs_every_write_exactly_once(spark, warehouse, tmp_path):
    store(warehouse, people=make_people(spark))
    with warehouse.publish() as txn:
        audit.enable_audit(txn, TABLE)
    reopened = Warehouse(spark, warehouse.root)
    upsert_csv(
        reopened, "people", ["id"], write_text_file(tmp_path, "in.csv", "h\n1,a\n")
    )
    with reopened.publish() as txn:
        writes.insert(txn, "people", make_people(spark, ("2", "b")))
        writes.upsert(txn, "people", ["id"], make_people(spark, ("2", "b"), ("3", "c")))
        writes.update(
            txn, "people", ["id"], make_people(spark, ("1", None), ("8", "x"))
        )
        writes.update_where(txn, "people", F.col("id") == "3", {"id": F.lit(4)})
        writes.delete(txn, "people", make_df(spark, "id string", [("2",), ("9",)]))
        audit.delete_where(txn, TABLE, F.col("id") == "1")
    assert entries(reopened) == [
        (1, "INSERT", None, ("1", "a")),
        (2, "INSERT", None, ("2", "b")),
        (2, "UPDATE", ("2", "b"), ("2", "b")),
        (3, "INSERT", None, ("3", "c")),
        (1, "UPDATE", ("1", "a"), ("1", None)),
        (3, "UPDATE", ("3", "c"), ("4", "c")),
        (2, "DELETE", ("2", "b"), None),
        (1, "DELETE", ("1", None), None),
    ]
    assert to_multiset(reopened.read("people")) == to_multiset([("4", "c")])
    for key in (None, "x"):
        with pytest.raises(ConstraintError, match="integer"), reopened.publish() as txn:
            writes.upsert(
                txn, "people", ["id"], make_people(spark, ("5", "e"), (key, "f"))
            )
    assert reopened.version() == 4


def test_large_file_with_duplicate_key_is_rejected_before_table_rewrite(
    constrained, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        writes, "rewrite", lambda *_: pytest.fail("The table was rewritten.")
    )
    path = write_text_file(tmp_path, "people.csv", "id,name\n7,Cy\n8,Di\n7,Ed\n")
    with pytest.raises(ConstraintError, match="repeated_key") as exc_info:
        upsert_csv(constrained, "people", ["id"], path)
    assert exc_info.value.faults == 1
