"""Streaming jobs process records exactly once across failures and restarts."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.operators import layout, writes
from tablewright.plans.model import CUSTOMER_CHANGES, MOVIE_FILE, RENTALS
from tablewright.streaming import change_feed, files, rentals, results_sql
from tablewright.streaming.batches import run_available_now, publish_batches
from tests.awkward_tables import DST_GAP_TIMESTAMP, make_customer, make_movie
from tests.feeds import (
    FEED_SCHEMA,
    SPEC,
    INITIAL_ROWS,
    TABLE,
    apply_changes_reference,
    entries,
    make_random_feed,
)
from tests.support import to_multiset, make_df, run_sql, store, write_text_file


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return str(tmp_path / "arrivals")


def delete_last_checkpoint_commit(warehouse, job_name):
    """Simulate a crash between the warehouse commit and Spark's checkpoint commit."""
    commits_dir = (
        Path(warehouse.root.removeprefix("file:")) / "_streams" / job_name / "commits"
    )
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_batch_replay_is_idempotent(spark, warehouse, arrivals):
    attempts = []

    def write_batch(txn, batch_df):
        txn.append("t", batch_df)
        attempts.append(batch_df.count())
        if len(attempts) == 1:
            raise RuntimeError("made to fail")

    writer = publish_batches(
        spark.readStream.schema("id long").parquet(arrivals),
        warehouse,
        "t",
        write_batch,
    )
    spark.range(3).write.mode("append").parquet(arrivals)
    with pytest.raises(StreamingQueryException):
        run_available_now(writer)
    assert warehouse.version() == 0
    run_available_now(writer)
    delete_last_checkpoint_commit(warehouse, "t")
    spark.range(3, 5).write.mode("append").parquet(arrivals)
    run_available_now(writer)
    run_available_now(writer)
    assert attempts == [3, 3, 2]
    assert to_multiset(warehouse.read("t")) == to_multiset((n,) for n in range(5))


def test_concurrent_streams_commit_and_mismatched_checkpoint_is_rejected(
    spark, warehouse, arrivals
):
    def make_writer(table):
        stream_df = spark.readStream.schema("id long").parquet(arrivals)
        return publish_batches(
            stream_df, warehouse, table, lambda txn, df: txn.append(table, df)
        )

    spark.range(3).write.mode("append").parquet(arrivals)
    for query in [
        make_writer(table).trigger(availableNow=True).start() for table in "ab"
    ]:
        query.awaitTermination()
    assert [warehouse.read(table).count() for table in "ab"] == [3, 3]

    with warehouse.publish() as txn:
        txn.marks["stream.a"] = txn.marks["stream.b"]
    spark.range(1).write.mode("append").parquet(arrivals)
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        run_available_now(make_writer("a"))


def test_table_and_audit_log_are_updated_after_each_batch(spark, warehouse, arrivals):
    store(warehouse, people=make_df(spark, SPEC.schema, INITIAL_ROWS))
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(arrivals)
    feed = make_random_feed(40)
    for start, end in ((0, 15), (10, 40)):
        make_df(spark, FEED_SCHEMA, feed[start:end]).write.mode("append").parquet(
            arrivals
        )
        run_available_now(
            change_feed.maintain_audited_table(stream_df, warehouse, TABLE)
        )
        expected_rows, expected_log = apply_changes_reference(feed[:end])
        assert (
            to_multiset(warehouse.read("people")) == to_multiset(expected_rows)
            and entries(warehouse) == expected_log
        )


def test_hourly_count_state_survives_batch_replay(spark, warehouse, arrivals):
    def write_changes(*changes):
        rows = [
            (change_id, DST_GAP_TIMESTAMP, "INSERT", *make_customer(key))
            for change_id, key in changes
        ]
        make_df(spark, CUSTOMER_CHANGES.schema, rows).write.mode("append").parquet(
            arrivals
        )

    stream_df = spark.readStream.schema(CUSTOMER_CHANGES.schema).parquet(arrivals)
    writer = change_feed.maintain_hourly_counts(stream_df, warehouse)
    write_changes((1, "1"), (2, None))
    run_available_now(writer)
    delete_last_checkpoint_commit(warehouse, change_feed.HOURLY_COUNTS)
    run_available_now(writer)
    write_changes((1, "1"), (3, "1"), (4, "2"))
    run_available_now(writer)
    counts_df = warehouse.read(change_feed.HOURLY_COUNTS).select(
        "change_count", "customer_count"
    )
    assert to_multiset(counts_df) == to_multiset([(4, 2)])


def test_incoming_files_are_staged_atomically_or_quarantined(
    spark, warehouse, arrivals
):
    # The second file is intentionally truncated.
    contents = ["h\n1,2,3,x,\n", "h\n4,5,6,x,\n7\n"]
    for index, content in enumerate(contents):
        write_text_file(Path(arrivals) / "rentals", f"{index}.csv", content)
        run_available_now(files.watch_folder(arrivals, warehouse))
    staged_df = warehouse.read("staged_rentals").join(
        warehouse.read(files.LEDGER_TABLE), "file_id"
    )
    assert to_multiset(staged_df.drop("file_id")) == to_multiset(
        [("1", "2", "3", "x", None, "rentals", "loaded", 1)]
    )
    assert to_multiset(
        warehouse.read("csv_files_quarantine").select("content")
    ) == to_multiset([contents[1:]])


def test_watch_folder_tracks_old_empty_hidden_and_redelivered_files(
    warehouse, arrivals
):
    def write_file(name, content, mtime):
        os.utime(
            write_text_file(Path(arrivals) / "rentals", name, content), (mtime, mtime)
        )

    writer = files.watch_folder(arrivals, warehouse, files_per_publication=3)
    write_file("a [1].csv", "h\n1,,,,\n", 1.7e9)
    run_available_now(writer)
    write_file("a [1].csv", "h\n2,,,,\n", 1.7e9 + 1)
    write_file("old.csv", "h\n3,,,,\n", 1e9)
    write_file("empty.csv", "", 1e9)
    write_file("_hidden.csv", "h\n4,,,,\n", 1e9)
    run_available_now(writer)
    run_available_now(files.watch_folder(arrivals, warehouse))
    statuses = ["loaded"] * 3 + ["empty", "malformed"]
    assert to_multiset(
        warehouse.read(files.LEDGER_TABLE).select("status")
    ) == to_multiset(zip(statuses))
    assert to_multiset(
        warehouse.read("staged_rentals").select("rental_id")
    ) == to_multiset(zip("123"))


def test_streaming_appends_are_compacted(spark, warehouse, arrivals, monkeypatch):
    monkeypatch.setattr(layout, "FOLDERS_PER_MERGE", 3)
    spark.range(0, 5, 1, 5).write.mode("append").parquet(arrivals)
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(arrivals)
    )
    run_available_now(
        publish_batches(stream_df, warehouse, "t", lambda txn, df: txn.append("t", df))
    )
    assert len(warehouse.snapshot().stored("t").paths) == 1
    assert to_multiset(warehouse.read("t")) == to_multiset(zip(range(5)))


def test_surrogate_keys_are_stable_across_batches(spark, warehouse, arrivals):
    stream_df = spark.readStream.schema(MOVIE_FILE.schema).parquet(arrivals)
    for rows in (
        [make_movie("1", genre="Drama")],
        [make_movie("1", genre="Comedy,Drama"), make_movie("x")],
    ):
        make_df(spark, MOVIE_FILE.schema, rows).write.mode("append").parquet(arrivals)
        run_available_now(files.maintain_movie_lists(stream_df, warehouse))
    assert to_multiset(warehouse.read("genres")) == to_multiset(
        [(1, "Drama"), (2, "Comedy")]
    )
    assert to_multiset(warehouse.read("movie_genres")) == to_multiset([(1, 1), (1, 2)])
    rejected_df = warehouse.read("movies_raw_quarantine").select(
        "movie_id", "refused_for"
    )
    assert to_multiset(rejected_df) == to_multiset([("x", "bad_value")])


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_streamed_links_match_batch_query(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    links = files.replay_movie_file(spark, data_dir).collect()
    assert to_multiset(link[:3] for link in links) == to_multiset(
        run_sql(data_dir, results_sql.LINKED_NAMES_SQL)
    )
    dim_rows = {(link.kind, link.name, link.name_id) for link in links}
    assert (
        len(dim_rows)
        == len({row[:2] for row in dim_rows})
        == len({row[::2] for row in dim_rows})
    )


def test_sparse_changes_defer_large_table_rewrite_until_removal_limit(
    spark, warehouse, arrivals, as_if_large, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_REMOVALS", 2)
    schema, expected = "id long, edition int", dict.fromkeys([None, *range(1_000)], 0)
    store(warehouse, t=make_df(spark, schema, expected.items()).coalesce(1))

    def write_batch(txn, batch_df):
        writes.replace_rows(
            txn, "t", batch_df.select("id"), batch_df.filter("edition > 0")
        )

    stream_df = spark.readStream.schema(schema).parquet(arrivals)
    writer = publish_batches(stream_df, warehouse, "t", write_batch)
    for version, expect_files_retained in enumerate([True, True, False, True], start=1):
        paths_before = set(warehouse.snapshot().stored("t").paths)
        changes = dict.fromkeys([None, 1, 999, 99 + version, 2_000 + version], version)
        changes[100 + version] = -1
        make_df(spark, schema, changes.items()).coalesce(1).write.mode(
            "append"
        ).parquet(arrivals)
        run_available_now(writer)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        table = warehouse.snapshot().stored("t")
        assert (
            (paths_before <= set(table.paths))
            == expect_files_retained
            == bool(table.removals)
        )
        assert to_multiset(warehouse.read("t")) == to_multiset(expected.items())
    assert table.removals[0]["path"] not in warehouse.unused_folders()


def test_late_arriving_rental_updates_row_without_rewriting_report(
    spark, warehouse, arrivals, as_if_large
):
    accounts_df = make_df(
        spark, "customer_id long, customer_name string, age int", [(1, "Ann", None)]
    )
    store(warehouse, rental_customers=accounts_df)
    credits_df = spark.sql(
        "SELECT 1L movie_id, 'A' movie_title, date(NULL) release_date, array('Drama') genres,"
        " 'Bo' director_name, 1L director_links"
    )
    stream_df = spark.readStream.schema(RENTALS.schema).parquet(arrivals)
    writer = publish_batches(
        stream_df,
        warehouse,
        "t",
        lambda txn, df: rentals.apply_report_delta(txn, credits_df, df),
    )
    paths_by_batch = []
    for days in (range(50), [0, 49, 50]):
        rows = [(day, 1, 1, date.fromordinal(739_000 + day), None) for day in days]
        make_df(spark, RENTALS.schema, rows).coalesce(1).write.mode("append").parquet(
            arrivals
        )
        run_available_now(writer)
        paths_by_batch.append(set(warehouse.snapshot().stored(rentals.REPORT).paths))
    assert paths_by_batch[0] < paths_by_batch[1]
    genre_counts = to_multiset(warehouse.read(rentals.REPORT).select("genre_names"))
    assert genre_counts == {("Drama",): 49, ("Drama, Drama",): 2}
