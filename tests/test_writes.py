"""Upserts, inserts, appends and deletes with constraint enforcement."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tablewright import ConstraintError, CsvFormatError, Field, TableSpec
from tablewright.operators import writes
from tablewright.operators.constraints import (
    find_primary_key_violations,
    find_unique_violations,
    require_same_rows,
)
from tablewright.operators.deletes import delete_rows
from tablewright.plans import accounts, catalog
from tablewright.plans.model import (
    ACCOUNTS,
    MOVIE_FILE,
    MOVIES,
    RENTAL_MODEL,
    RENTALS,
    read_table,
    working_copy,
)
from tablewright.sources.csv_upsert import upsert_csv
from tests.support import to_multiset, make_df, store, write_text_file


def test_upsert_maps_columns_by_position_and_overwrites_with_nulls(
    spark, warehouse, tmp_path
):
    existing_rows = [("17", 1, date(2020, 1, 1)), ("017", 2, None), (None, 3, None)]
    store(
        warehouse, t=make_df(spark, "`the.key` string, n int, day date", existing_rows)
    )
    path = write_text_file(
        tmp_path, "in.csv", "any,names\n17,,2024-1-2\n18, +4 ,\n,5,\n"
    )
    for _ in range(2):
        upsert_csv(warehouse, "t", ["the.key"], path)
    upserted_rows = [
        ("17", None, date(2024, 1, 2)),
        ("18", 4, None),
        (None, 5, None),
        (None, 5, None),
    ]
    assert to_multiset(warehouse.read("t")) == to_multiset(
        existing_rows[1:] + upserted_rows
    )


def test_upsert_supports_composite_keys_and_key_only_tables(spark, warehouse, tmp_path):
    store(warehouse, t=make_df(spark, "a int, b int", [(1, 1), (1, 2)]))
    upsert_csv(
        warehouse,
        "t",
        ["a", "b"],
        write_text_file(tmp_path, "in.csv", "a,b\n1,2\n2,1\n"),
    )
    assert to_multiset(warehouse.read("t")) == to_multiset([(1, 1), (1, 2), (2, 1)])


@pytest.mark.parametrize("log", [None, "log"])
def test_upsert_handles_collisions_with_internal_column_names(
    spark, warehouse, tmp_path, log
):
    columns = [
        "row_count",
        "reason",
        "file_id",
        "received_at",
        "operation",
        "logged_at",
        "fields",
    ]
    schema = TableSpec.of_text("t", columns).schema
    store(warehouse, t=make_df(spark, schema, [("1", *"abcdef"), ("2", *"abcdef")]))
    upsert_csv(
        warehouse,
        "t",
        columns[:1],
        write_text_file(tmp_path, "in.csv", "h\n1,u,v,w,x,y,z\n"),
        log,
    )
    assert to_multiset(warehouse.read("t")) == to_multiset(
        [("1", *"uvwxyz"), ("2", *"abcdef")]
    )


@pytest.mark.parametrize(
    ("stored", "records", "complaint"),
    [
        ([(1, 1), (1, 2)], "2,2\n", "not unique"),
        ([(1, 1)], "2,2\n02,3\n", "repeated_key"),
        ([(1, 1)], "2,2\n3,1.5\n", "bad_value"),
    ],
)
def test_failed_upsert_commits_nothing(
    spark, warehouse, tmp_path, stored, records, complaint
):
    store(warehouse, t=make_df(spark, "k int, v int", stored))
    with pytest.raises(ConstraintError, match=complaint):
        upsert_csv(
            warehouse,
            "t",
            ["k"],
            write_text_file(tmp_path, "in.csv", "k,v\n" + records),
        )
    assert warehouse.version() == 1


def test_uniqueness_is_revalidated_after_unchecked_append(spark, warehouse, tmp_path):
    store(warehouse, t=spark.range(2))
    path = write_text_file(tmp_path, "in.csv", "id\n5\n")
    upsert_csv(warehouse, "t", ["id"], path)
    assert warehouse.snapshot().stored("t").unique_on == ["id"]
    with warehouse.publish() as txn:
        txn.append("t", spark.range(1))
    with pytest.raises(ConstraintError, match="not unique"):
        upsert_csv(warehouse, "t", ["id"], path)


def test_upsert_rejects_unreadable_input_and_unknown_key_column(
    spark, warehouse, tmp_path
):
    store(warehouse, t=make_df(spark, "k string", []))
    with pytest.raises(CsvFormatError, match="would skip"):
        upsert_csv(
            warehouse, "t", ["k"], write_text_file(tmp_path, "_in.csv", "k\n1\n")
        )
    with pytest.raises(CsvFormatError, match="does not exist"):
        upsert_csv(warehouse, "t", ["k"], str(tmp_path / "latin.csv"))
    (tmp_path / "latin.csv").write_bytes("k\ncafé\n".encode("latin-1"))
    with pytest.raises(Exception, match="not UTF-8"):
        upsert_csv(warehouse, "t", ["k"], str(tmp_path / "latin.csv"))
    with pytest.raises(ConstraintError, match="no column"):
        upsert_csv(
            warehouse, "t", ["other"], write_text_file(tmp_path, "in.csv", "k\n1\n")
        )
    assert warehouse.version() == 1


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_large_table_upsert_rewrites_only_affected_folders(
    spark, warehouse, as_if_large, key_type
):
    def make_keyed_df(keys, value):
        df = make_df(spark, "id long, v string", [(key, value) for key in keys])
        return df.withColumn("id", F.col("id").cast(key_type))

    def upsert(keys):
        with warehouse.publish() as txn:
            writes.upsert(txn, "t", ["id"], make_keyed_df(keys, "new"))
        return set(warehouse.snapshot().stored("t").paths)

    store(warehouse, t=make_keyed_df([*range(3_000), None], "old"))
    paths_before = upsert([5])
    paths_after = upsert([7, 2_500, 9_000])
    assert len(paths_before) >= 8 and len(paths_before - paths_after) <= 3
    assert not any(path.endswith(".parquet") for path in paths_after)
    with warehouse.publish() as txn:
        writes.insert(txn, "t", make_keyed_df([-1, -2], "old"))
        writes.delete_where(txn, "t", F.col("id") == 1_399)
    assert len(paths_after - upsert([-1])) <= 2
    keys = {*range(-2, 3_000), 9_000, None} - {1_399}
    expected = [(n, "new" if n in (-1, 5, 7, 2_500, 9_000) else "old") for n in keys]
    assert to_multiset(
        warehouse.read("t").selectExpr("bigint(id)", "v")
    ) == to_multiset(expected)


def test_insert_if_absent_deduplicates_non_null_keys(spark, warehouse):
    store(warehouse, t=make_df(spark, "k int, v string", [(1, "stored")]))
    source_df = make_df(
        spark, "k int, v string", [(1, "A"), (2, "B"), (2, "A"), (None, "A")]
    )
    for _ in range(2):
        with warehouse.publish() as txn:
            writes.insert_if_absent(txn, "t", ["k"], source_df, ["v"])
    assert to_multiset(warehouse.read("t")) == to_multiset(
        [(1, "stored"), (2, "A"), (None, "A"), (None, "A")]
    )


def test_append_with_defaults_fills_missing_columns_and_generates_ids(spark, warehouse):
    fields = (
        Field("id", LongType(), required=True),
        Field("age", IntegerType()),
        Field("shop", default=lambda: F.lit("main")),
    )
    spec = TableSpec("t", fields, key=("id",))
    store(warehouse, t=make_df(spark, spec.schema, [(40, 1, "old")]))
    with warehouse.publish() as txn:
        writes.append_with_defaults(
            txn, spec, make_df(spark, "age string", [("7",), ("7",), ("x",)])
        )
        writes.append_with_defaults(txn, spec, make_df(spark, "shop string", [(None,)]))
    expected = [(40, 1, "old"), (41, 7, "main"), (42, 7, "main"), (43, None, None)]
    assert to_multiset(warehouse.read("t")) == to_multiset(expected)
    rejected_df = warehouse.read("t_quarantine").select("offered_row", "refused_for")
    assert to_multiset(rejected_df) == to_multiset([('{"age":"x"}', "bad_value")])


def test_append_checked_normalizes_widths_and_quarantines_duplicate_keys(
    spark, warehouse, as_if_large
):
    def append(*rows):
        account_rows = [(key, "Ann", gender, None, None, None) for key, gender in rows]
        with warehouse.publish() as txn:
            writes.append_checked(
                txn, ACCOUNTS, make_df(spark, ACCOUNTS.schema, account_rows)
            )

    append((1, "F  "), (2, ""))
    append((2, "M"), (3, "M"), (3, "F"), (4, None))
    stored_df = warehouse.read(ACCOUNTS.name).select("customer_id", "gender")
    assert to_multiset(stored_df) == to_multiset([(1, "F"), (2, " "), (4, None)])
    rejected_df = warehouse.read("rental_customers_quarantine").select(
        "customer_id", "refused_for"
    )
    assert to_multiset(rejected_df) == to_multiset(
        (key, "repeated_key") for key in (2, 3, 3)
    )


def test_append_checked_supports_column_named_reason(spark, warehouse):
    spec = TableSpec("t", (Field("reason", width=4),))
    df = make_df(spark, spec.schema, [("late",), ("broken",)])
    with warehouse.publish() as txn:
        writes.append_checked(txn, spec, df)
    assert to_multiset(warehouse.read("t")) == to_multiset([("late",)])
    assert to_multiset(warehouse.read("t_quarantine")) == to_multiset(
        [("broken", "too_long")]
    )


def test_strict_load_rolls_back_on_constraint_violation(spark, warehouse):
    store(warehouse, movies=make_df(spark, MOVIES.schema, []))
    customers_df = make_df(spark, ACCOUNTS.schema, [(1, "Ann", None, None, None, None)])
    rentals_df = make_df(spark, RENTALS.schema, [(1, 1, 5, date(2024, 1, 1), None)])
    with pytest.raises(ConstraintError, match="no_movie"), warehouse.publish() as txn:
        accounts.load_rentals(txn, customers_df, rentals_df, strict=True)
    assert list(warehouse.snapshot().tables) == ["movies"]


def test_delete_cascades_unless_restricted_by_rental_foreign_key(spark, awkward_dir):
    warehouse = working_copy(spark, awkward_dir, *RENTAL_MODEL)
    old_snapshot = warehouse.snapshot()
    with pytest.raises(ConstraintError, match="rentals"), warehouse.publish() as txn:
        delete_rows(
            txn, RENTAL_MODEL, {"movies": make_df(spark, "movie_id long", [(1,), (4,)])}
        )
    assert warehouse.version() == 1
    with warehouse.publish() as txn:
        accounts.apply_delete_requests(txn)
    for table in ("movies", "movie_genres", "movie_directors"):
        assert to_multiset(warehouse.read(table)) == to_multiset(
            old_snapshot.read(table).filter("movie_id != 4")
        )
    remaining_df = warehouse.read(ACCOUNTS.name).select("customer_id")
    assert to_multiset(remaining_df) == to_multiset((n,) for n in range(1, 6))
    assert to_multiset(warehouse.read("rentals")) == to_multiset(
        old_snapshot.read("rentals")
    )


@pytest.mark.parametrize("other", [[(None, "a")], [("a", "")], [("a", None)] * 2, []])
def test_require_same_rows_detects_null_and_row_count_mismatches(spark, other):
    df = make_df(spark, "x string, y string", [("a", None)])
    with pytest.raises(ConstraintError):
        require_same_rows(df, make_df(spark, df.schema, other), "They differ")


def test_constraint_checks_handle_collisions_with_output_column_names(spark):
    df = make_df(spark, "row_count int, problem int", [(7, 1), (7, 1), (8, 1)])
    assert to_multiset(find_unique_violations(df, ["row_count"])) == to_multiset(
        [(7, 2)]
    )
    assert to_multiset(find_primary_key_violations(df, df.columns)) == to_multiset(
        [(7, 1, "repeated", 2)]
    )


@pytest.mark.parametrize("job", ["catalog", "accounts"])
def test_job_is_idempotent_for_target_and_quarantine_tables(spark, awkward_dir, job):
    warehouse = working_copy(spark, awkward_dir, ACCOUNTS, RENTALS)
    states = []
    for _ in range(2):
        with warehouse.publish() as txn:
            if job == "catalog":
                catalog.load_catalog(txn, read_table(spark, awkward_dir, MOVIE_FILE))
            else:
                accounts.merge_accounts(txn)
        states.append({name: to_multiset(txn.read(name)) for name in txn.tables})
    assert states[0] == states[1]
