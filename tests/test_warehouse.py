"""Warehouse transactions commit atomically and preserve earlier snapshots."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright import (
    ConcurrentWriteError,
    ConstraintError,
    TableExistsError,
    TableNotFoundError,
    Warehouse,
)
from tablewright.operators.layout import compact
from tablewright.sources.scratch import materialize, scratch_scope, get_scratch_root
from tests.support import to_multiset, store


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_create_keep_replace_and_drop_table(spark, warehouse):
    with warehouse.publish() as txn:
        assert txn.store("t", spark.range(3)) == "created"
    with warehouse.publish() as txn:
        with pytest.raises(TableExistsError):
            txn.store("t", spark.range(9))
        assert txn.store("t", spark.range(9), "keep") == "kept"
    assert warehouse.version() == 1
    with warehouse.publish() as txn:
        filtered_df = txn.read("t").filter("id > 0")
        assert txn.store("t", filtered_df, "replace") == "replaced"
    assert to_multiset(warehouse.read("t")) == to_multiset([(1,), (2,)])
    with warehouse.publish() as txn:
        assert txn.drop("t") and not txn.drop("t", missing_ok=True)
    with pytest.raises(TableNotFoundError):
        warehouse.read("t")


def test_failed_write_rolls_back_transaction_and_leaves_no_orphan_files(
    spark, warehouse
):
    store(warehouse, a=spark.range(1))
    paths_before = set((to_local_path(warehouse.root) / "data").iterdir())
    failing_df = spark.range(10).filter(
        F.assert_true(F.col("id") < 9, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        store(warehouse, a=spark.range(5), b=failing_df)
    assert (
        list(warehouse.snapshot().tables) == ["a"] and warehouse.read("a").count() == 1
    )
    assert set((to_local_path(warehouse.root) / "data").iterdir()) == paths_before


def test_readers_have_snapshot_isolation(spark, warehouse):
    store(warehouse, t=spark.range(1))
    old_snapshot = warehouse.snapshot()
    with warehouse.publish() as txn:
        txn.append("t", spark.range(2))
        assert (txn.read("t").count(), warehouse.read("t").count()) == (3, 1)
    assert (old_snapshot.read("t").count(), warehouse.read("t").count()) == (1, 3)


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.publish() as txn:
        txn.store("t", spark.range(1))
        store(Warehouse(spark, warehouse.root), t=spark.range(2))
    assert warehouse.read("t").count() == 2


def test_new_reader_loads_latest_version(spark, warehouse):
    for step in range(1, 14):
        with warehouse.publish() as txn:
            txn.marks["step"] = step
        assert Warehouse(spark, warehouse.root).snapshot().marks == {"step": step}


def test_append_stores_extra_columns_as_lineage_and_rejects_type_mismatch(
    spark, warehouse
):
    store(warehouse, t=spark.range(1))
    with warehouse.publish() as txn:
        txn.append("t", spark.range(1, 2).withColumn("source", F.lit("feed")))
    assert warehouse.read("t").columns == ["id"]
    assert to_multiset(warehouse.read("t", lineage=True)) == to_multiset(
        [(0, None), (1, "feed")]
    )
    with pytest.raises(ConstraintError), warehouse.publish() as txn:
        txn.append("t", spark.sql("SELECT 'x' AS id"))


def test_view_is_persisted_and_reads_latest_data(spark, warehouse):
    with warehouse.publish() as txn:
        txn.store("t", spark.range(2))
        txn.define_view(
            "v", "WITH c AS (SELECT count(*) AS n FROM {t}) SELECT n FROM c"
        )
    store(warehouse, t=spark.range(5))
    assert Warehouse(spark, warehouse.root).read("v").first().n == 5
    with pytest.raises(TableNotFoundError), warehouse.publish() as txn:
        txn.define_view("v", "SELECT * FROM {missing}")
    with warehouse.publish() as txn:
        assert txn.drop("v")
    assert not warehouse.snapshot().views


def test_view_ignores_placeholders_in_string_literals_and_comments(spark, warehouse):
    with warehouse.publish() as txn:
        txn.store("a.b", spark.range(8, 12))
        txn.define_view(
            "v", "SELECT * FROM {a.b} -- it's {x}\nWHERE id RLIKE '^[0-9]{1}$'"
        )
    assert to_multiset(warehouse.read("v")) == to_multiset([(8,), (9,)])


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse
):
    for batch_id in range(3):
        with warehouse.publish() as txn:
            txn.append(
                "t", spark.range(2).withColumn(f"batch_{batch_id}", F.lit(batch_id))
            )
    old_snapshot = warehouse.snapshot()
    assert warehouse.unused_folders() == []
    with warehouse.publish() as txn:
        compact(txn, "t")
    assert len(warehouse.read("t").inputFiles()) == 1
    assert to_multiset(warehouse.read("t", lineage=True)) == to_multiset(
        old_snapshot.read("t", lineage=True)
    )
    assert warehouse.unused_folders() == sorted(old_snapshot.tables["t"].paths)


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = to_local_path(materialize(spark.range(3)).inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            to_local_path(get_scratch_root(spark))
        )
    assert not file.parent.exists()
