"""Skew handling distributes hot keys across tasks and matches standard join and window results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright import Warehouse
from tablewright.operators.duplicates import find_edit_candidates
from tablewright.operators.ordering import Timeline, first_per_key
from tablewright.operators.recommend import generate_candidate_ranks
from tablewright.operators.skew import MIN_SLICE_ROWS_SETTING, find_hot_keys, lookup
from tablewright.plans import live_report, report
from tablewright.sources.scratch import materialize
from tests.support import to_multiset, make_df, settings, store

ROW_COUNT = 3_000

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

SMALL_PARTITION_CONF = {
    MIN_SLICE_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 7 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 97 END AS key"
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id", key_expr, "if(id % 301 < 2, id, NULL) AS value"
        )
    )


def max_partition_size(df):
    with settings(df.sparkSession, NO_COALESCING_CONF):
        partition_sizes = to_multiset(
            df.select(F.spark_partition_id(), F.hash("*")).toArrow().select([0])
        )
    return max(partition_sizes.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, skewed, as_if_large, how):
    dim_df = make_df(
        spark, "key long, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    assert to_multiset(lookup(skewed, dim_df, "key", how)) == to_multiset(
        skewed.join(dim_df, "key", how)
    )


def test_hot_key_is_split_across_partitions(spark, skewed, as_if_large):
    dim_df = spark.range(97).selectExpr("id AS key", "-id AS other")
    timeline = Timeline(skewed, ["key"], ["id"])
    assert max_partition_size(skewed.join(dim_df, "key", "left")) >= ROW_COUNT / 2
    assert max_partition_size(lookup(skewed, dim_df, "key", "left")) < ROW_COUNT / 3
    assert (
        max_partition_size(timeline.previous(skewed, "found", F.col("value")))
        < ROW_COUNT / 3
    )


def test_hot_key_detection_scans_fact_table_once(spark, skewed, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lookup(
        skewed.mapInArrow(count_rows, skewed.schema), spark.range(97).toDF("key"), "key"
    )
    assert rows_read.value == ROW_COUNT


def test_salt_bucket_count_scales_with_key_frequency(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 8 = 1 THEN NULL ELSE id END AS key"
    )
    df = spark.range(2_000_000).selectExpr(key_expr)
    min_buckets, max_buckets = sorted(find_hot_keys(df, ["key"]).values())
    assert 4 <= min_buckets <= 5 and 15 <= max_buckets <= 18
    assert (
        find_hot_keys(df.filter("key > 0"), ["key"])
        == find_hot_keys(df.limit(0), ["key"])
        == {}
    )


def test_candidate_ranks_for_heavy_user_are_split_across_partitions(spark):
    members_df = make_df(
        spark, "user long, segment int, seen long", [(1, 0, 10_000), (2, 0, 5)]
    )
    ranks_df = generate_candidate_ranks(members_df, 10)
    assert ranks_df.distinct().count() == ranks_df.count() == 10_025
    assert max_partition_size(ranks_df) < 10_000 / 3


def test_candidate_pairs_for_common_pattern_are_split_across_partitions(
    spark, as_if_large
):
    names_df = make_df(
        spark, "id long, text string", [(n, chr(0x4E00 + n)) for n in range(200)]
    )
    assert max_partition_size(find_edit_candidates(names_df)) < 200 * 199 / 2 / 3


def test_timeline_matches_standard_window_functions(skewed, as_if_large):
    timeline = Timeline(skewed, ["key"], ["id"])
    value = F.col("value")
    actual_df = timeline.following(
        timeline.previous(skewed, "before", value), "after", value
    )
    actual_df = timeline.running_total(actual_df, "total", F.col("id"))
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "id",
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.sum("id").over(window),
    )
    assert to_multiset(
        actual_df.select("id", "before", "after", "total")
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_code_point_order_for_any_partitioning(
    spark, as_if_large, partitions
):
    names = [
        f"{prefix}{number}"
        for prefix in ("", " ", "Z", "a", "\uffff", "😀")
        for number in range(40)
    ]
    df = make_df(spark, "name string", [(name,) for name in names]).repartition(
        partitions
    )
    numbered_df = Timeline(df, (), ["name"]).number(df, "id", after=2**40)
    assert to_multiset(numbered_df.select("id", "name")) == to_multiset(
        enumerate(sorted(names), start=2**40 + 1)
    )


def test_row_numbering_supports_many_shuffle_partitions(spark, skewed, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        timeline = Timeline(skewed, (), ["id"])
    assert timeline.number(skewed, "number").filter("number != id + 1").isEmpty()


def test_first_per_key_sorts_nulls_last(spark):
    df = make_df(
        spark, "k int, a string, b int", [(1, None, 0), (1, "x", None), (1, "x", 5)]
    )
    assert to_multiset(first_per_key(df, ["k"], ["a", "b"])) == to_multiset(
        [(1, "x", 5)]
    )


def test_report_date_filter_is_pushed_down_to_rentals_scan(spark, small_dir, capsys):
    december_df = report.rental_report(spark, small_dir).filter(
        "rental_date >= DATE '2025-12-01'"
    )
    december_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(rental_date,2025-12-01)" in plan
    assert not any(
        term in plan for term in ("Python", "Cartesian", "NestedLoop", "email")
    )


@pytest.fixture(scope="module")
def rental_model(spark, tmp_path_factory):
    """Build skewed rentals (half for one movie, a third for one customer), one per report row."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("rental_model")))
    ids_df = spark.range(500, numPartitions=1)
    store(
        warehouse,
        rentals=spark.range(ROW_COUNT, numPartitions=1).selectExpr(
            "id AS rental_id",
            "if(id % 3 = 0, 3, id % 499) AS customer_id",
            "if(id % 2 = 0, 7, id % 500) AS movie_id",
            "date_from_unix_date(int(id)) AS rental_date",
            "date(NULL) AS return_date",
        ),
        rental_customers=ids_df.selectExpr(
            "id customer_id", "string(id) customer_name", "30 age"
        ),
        movies=ids_df.selectExpr(
            "id movie_id", "string(id) title", "date(NULL) release_date"
        ),
        genres=ids_df.selectExpr("id genre_id", "string(id) name"),
        directors=ids_df.selectExpr("id director_id", "string(id) name"),
        movie_genres=ids_df.selectExpr("id movie_id", "id genre_id"),
        movie_directors=ids_df.selectExpr("id movie_id", "id director_id"),
    )
    return warehouse


def assert_small_partitions(df):
    partition_sizes = to_multiset(
        df.select(F.spark_partition_id(), F.hash("*")).toArrow().select([0])
    )
    assert (
        partition_sizes.total() == ROW_COUNT
        and max(partition_sizes.values()) < ROW_COUNT / 5
    )


def test_build_report_produces_small_partitions(spark, rental_model):
    with settings(spark, SMALL_PARTITION_CONF):
        assert_small_partitions(report.build_report(rental_model.snapshot()))


def test_export_report_writes_small_files(spark, rental_model, tmp_path):
    with settings(spark, SMALL_PARTITION_CONF):
        output_dir = report.export_report(rental_model.snapshot(), str(tmp_path))
    rows_per_file = to_multiset(
        report.read_report_files(spark, output_dir).select(F.input_file_name())
    )
    assert (
        rows_per_file.total() == ROW_COUNT
        and max(rows_per_file.values()) < ROW_COUNT / 5
    )


def test_export_splits_hot_movie_into_small_files_with_one_shuffle_partition(
    spark, rental_model, tmp_path
):
    with settings(spark, {**SMALL_PARTITION_CONF, "spark.sql.shuffle.partitions": "1"}):
        output_dir = report.export_report(rental_model.snapshot(), str(tmp_path))
    rows_per_file = to_multiset(
        report.read_report_files(spark, output_dir).select(F.input_file_name())
    )
    assert (
        rows_per_file.total() == ROW_COUNT
        and max(rows_per_file.values()) < ROW_COUNT / 10
    )


def test_report_uses_shuffled_hash_joins(spark, rental_model, capsys):
    with settings(spark, SMALL_PARTITION_CONF):
        report.build_report(rental_model.snapshot()).explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_lookup_falls_back_to_sort_merge_join_for_large_dimension(
    spark, skewed, capsys
):
    dim_df = spark.range(10**8).selectExpr("id AS key")
    lookup(skewed, dim_df, "key", "left", tasks=4).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_stored_view_sizes_partitions_at_read_time(spark, rental_model):
    with rental_model.publish() as txn:
        live_report.define_report_view(txn)
    with settings(spark, SMALL_PARTITION_CONF):
        view_df = rental_model.read(live_report.REPORT_VIEW)
        partition_sizes = to_multiset(
            view_df.select(F.spark_partition_id(), F.hash("*")).toArrow().select([0])
        )
    assert partition_sizes.total() == ROW_COUNT and len(partition_sizes) > 20
