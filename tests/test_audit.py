"""Tests that audited writes keep a table and its log in sync and that the log can rebuild the table."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tablewright import ConstraintError
from tablewright.operators import audit, changes
from tablewright.sources.csv_upsert import upsert_csv, upsert_files
from tests.feeds import (
    FEED_SCHEMA,
    SPEC,
    START,
    INITIAL_ROWS,
    TABLE,
    apply_changes_reference,
    entries,
    make_random_feed,
)
from tests.support import to_multiset, make_df, make_inbox, store, write_text_file


@pytest.fixture
def people(spark, warehouse):
    store(warehouse, people=make_df(spark, SPEC.schema, INITIAL_ROWS))
    return warehouse


def test_change_feed_matches_row_by_row_reference_and_is_idempotent(
    spark, people, as_if_large
):
    feed = make_random_feed(300)
    for batch in (feed[:120], feed + feed[200:], feed):
        with people.publish() as publication:
            changes.apply_changes(
                publication, TABLE, make_df(spark, FEED_SCHEMA, batch)
            )
    expected_rows, expected_log = apply_changes_reference(feed)
    assert to_multiset(people.read("people")) == to_multiset(expected_rows)
    assert entries(people) == expected_log
    expected_quarantined = [
        (change_id, "null_key" if key is None else "not_integer")
        for change_id, _, _, key, _ in feed
        if key in ("x", None)
    ]
    quarantined = people.read("people_refused_changes").select(
        "change_id", "refused_for"
    )
    assert to_multiset(quarantined) == to_multiset(expected_quarantined)


def test_out_of_order_change_is_quarantined_once(spark, people):
    first, second, third = ((n, START, "UPSERT", "1", f"v{n}") for n in (1, 2, 3))
    for batch in ([], [first, third], [first, second], [second]):
        with people.publish() as publication:
            changes.apply_changes(
                publication, TABLE, make_df(spark, FEED_SCHEMA, batch)
            )
    assert [new_row for *_, new_row in entries(people)] == [("1", "v1"), ("1", "v3")]
    assert to_multiset(people.read("people_refused_changes")) == to_multiset(
        [(*second, "out_of_order")]
    )


def test_complete_log_has_no_chain_breaks_and_supports_time_travel(spark, people):
    feed = make_random_feed(60)
    with people.publish() as publication:
        audit.backfill(publication, TABLE, START)
        changes.apply_changes(publication, TABLE, make_df(spark, FEED_SCHEMA, feed))
    trail = TABLE.trail(people.snapshot())
    current = people.read("people")
    assert trail.chain_breaks().isEmpty()
    assert to_multiset(trail.replay().drop("last_log_id")) == to_multiset(
        current.filter("id != 'x'")
    )
    expected_rows, _ = apply_changes_reference(feed[:25])
    assert to_multiset(trail.as_of(current, START + timedelta(days=25))) == to_multiset(
        expected_rows
    )


def test_file_is_logged_once_even_for_no_op_updates(spark, people):
    contents = ["h\n1,Ann\n2,Bo\n", "h\n2,Cy\ny,Bad\n", "h\n2,\n"]
    for batch in (contents[:2], contents):
        with people.publish() as publication:
            upsert_files(publication, SPEC, make_inbox(spark, batch), log="log")
    assert entries(people) == [
        (1, "UPDATE", ("1", "Ann"), ("1", "Ann")),
        (2, "INSERT", None, ("2", "Bo")),
        (2, "UPDATE", ("2", "Bo"), ("2", None)),
    ]
    assert to_multiset(people.read("people_rejected_files")) == to_multiset(
        [(2, 2, "unloggable_key")]
    )
    assert to_multiset(people.read("people")) == to_multiset(
        [*INITIAL_ROWS, ("2", None)]
    )


def test_table_accepts_upserts_from_inbox_and_path(spark, people, tmp_path):
    with people.publish() as publication:
        upsert_files(publication, SPEC, make_inbox(spark, ["h\n2,Bo\n"]), log="log")
    path = write_text_file(tmp_path, "in.csv", "h\n2,Cy\n")
    upsert_csv(people, "people", ["id"], path, "log")
    sources = people.read("log", lineage=True).select(
        "operation_type", "file_id", "file_uri"
    )
    assert to_multiset(sources) == to_multiset(
        [("INSERT", 1, None), ("UPDATE", None, f"file:{path}")]
    )


def test_single_file_upsert_fails_on_unloggable_key(people, tmp_path):
    with pytest.raises(ConstraintError, match="unloggable_key"):
        upsert_csv(
            people,
            "people",
            ["id"],
            write_text_file(tmp_path, "in.csv", "h\n5,a\n,b\n"),
            "log",
        )
    assert people.version() == 1


def test_inserts_updates_and_deletes_are_logged_under_the_old_key(spark, people):
    with people.publish() as publication:
        audit.insert_rows(publication, TABLE, make_df(spark, "id int", [(5,)]))
        audit.update_where(
            publication,
            TABLE,
            F.col("id") == "5",
            {"id": F.lit(6), "name": F.col("id")},
        )
        audit.delete_where(publication, TABLE, F.col("name") != "5")
    assert entries(people) == [
        (5, "INSERT", None, ("5", None)),
        (5, "UPDATE", ("5", None), ("6", "5")),
        (1, "DELETE", ("1", "Ann"), None),
    ]
    assert to_multiset(people.read("people")) == to_multiset(
        [("01", None), ("x", "Odd"), ("6", "5")]
    )
    assert to_multiset(people.read("people_quarantine")) == to_multiset(
        [("x", "Odd", "not_integer")]
    )


def test_duplicate_key_write_leaves_table_and_log_unchanged(spark, people):
    with pytest.raises(ConstraintError), people.publish() as publication:
        audit.insert_rows(publication, TABLE, make_df(spark, "id string", [("1",)]))
    with pytest.raises(ConstraintError), people.publish() as publication:
        audit.update_where(publication, TABLE, F.col("id") == "01", {"id": F.lit("1")})
    assert people.version() == 1


def test_normalize_keys_assigns_canonical_keys_or_fails_on_id_collision(
    spark, warehouse
):
    def normalize(*keys):
        store(
            warehouse, people=make_df(spark, SPEC.schema, [(key, key) for key in keys])
        )
        with warehouse.publish() as publication:
            audit.normalize_keys(publication, TABLE)
        return {
            old_key: new_key for new_key, old_key in warehouse.read("people").collect()
        }

    expected = {"1": "1", "01": "11", " 1": "10", "+9": "9", "x": "x"}
    assert normalize(*expected) == expected
    with pytest.raises(ConstraintError, match="not unique"):
        normalize("1", "01", str(2**63 - 1), str(2**63))


def test_backfill_and_restore_are_idempotent(people):
    with people.publish() as publication:
        audit.backfill(publication, TABLE)
        audit.delete_where(publication, TABLE, F.col("id") == "1")
    for _ in range(2):
        with people.publish() as publication:
            audit.restore_deleted(publication, TABLE)
            audit.backfill(publication, TABLE)
    assert [entry[1] for entry in entries(people)] == [
        "INSERT",
        "INSERT",
        "DELETE",
        "INSERT",
    ]
    assert people.read("people_quarantine").count() == 1
    assert to_multiset(people.read("people")) == to_multiset(INITIAL_ROWS)
