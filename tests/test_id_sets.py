"""Test that bitmap checks of integer keys and foreign keys in large loads match standard checks."""

import pytest

from tablewright.operators.constraints import REASON_COLUMN, with_rejection_reason
from tablewright.operators.id_sets import (
    flag_members,
    find_duplicate_id_candidates,
    build_broadcast_bitmap,
)
from tablewright.plans.model import RENTALS
from tablewright.sources.scratch import materialize
from tests.support import to_multiset, make_df, settings, store

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]

PARENT_COUNT = 10_000

SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


def ids(spark, values, data_type="long"):
    return make_df(spark, f"`the.id` {data_type}", [(value,) for value in values])


@pytest.mark.parametrize("data_type, extra", [("long", BOUNDARY_IDS), ("byte", [])])
def test_bitmap_membership_is_exact(spark, data_type, extra):
    probe_ids = [*range(-128, 128), *extra, None]
    bitmap = build_broadcast_bitmap(ids(spark, [*BOUNDARY_IDS, 63, None]))
    flagged_df = flag_members(
        ids(spark, probe_ids, data_type), "the.id", bitmap, "found"
    )
    assert to_multiset(flagged_df) == to_multiset(
        (value, value in BOUNDARY_IDS) for value in probe_ids
    )


def test_duplicate_candidates_are_limited_to_buckets_with_duplicates(spark):
    ids_df = ids(spark, [*range(-640, 640), -1, 127, 127, None, None])
    expected = [*range(-64, 0), -1, *range(64, 128), 127, 127]
    assert to_multiset(find_duplicate_id_candidates(ids_df)) == to_multiset(
        (value,) for value in expected
    )


@pytest.mark.parametrize("gap", [1, 1000])
def test_load_with_many_orphans_shuffles_only_for_sparse_ids(
    spark, warehouse, capsys, gap
):
    store(
        warehouse,
        rental_customers=spark.range(2 * PARENT_COUNT).selectExpr(
            f"id * {gap} AS customer_id"
        ),
        movies=spark.range(PARENT_COUNT).selectExpr(f"id * {gap} AS movie_id"),
        rentals=make_df(spark, RENTALS.schema, [(9 * gap, None, None, None, None)]),
    )
    incoming_df = spark.range(3 * PARENT_COUNT).selectExpr(
        f"if(id = 5, 70, id) * {gap} AS rental_id",
        f"nullif(id, 1) * {gap} AS customer_id",
        f"nullif(id, 2) * {gap} AS movie_id",
        "DATE '2026-01-01' AS rental_date",
        "date(NULL) AS return_date",
        "id AS place",
    )
    with settings(spark, SMALL_BROADCAST_CONF):
        validated_df = with_rejection_reason(
            materialize(incoming_df), RENTALS, warehouse.snapshot()
        )
        validated_df.explain()
        actual = to_multiset(validated_df.select("place", REASON_COLUMN))
    missing_customer, missing_movie = (
        foreign_key.problem for foreign_key in RENTALS.references
    )
    reasons = (
        [None] * PARENT_COUNT
        + [missing_movie] * PARENT_COUNT
        + [missing_customer] * PARENT_COUNT
    )
    reasons[5] = reasons[9] = reasons[70] = "repeated_key"
    assert actual == to_multiset(enumerate(reasons))
    assert ("hashpartitioning" in capsys.readouterr().out) == (gap > 1)
