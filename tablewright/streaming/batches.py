"""Exactly-once streaming writes to a warehouse, and replay of stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.errors import TablewrightError
from tablewright.functions.columns import named, quote_identifier
from tablewright.operators.layout import compact_small_appends
from tablewright.sources.filesystem import literal_path
from tablewright.sources.scratch import (
    register_cleanup,
    materialize,
    new_scratch_folder,
    scratch_scope,
)
from tablewright.sources.warehouse import Publication, Warehouse, list_partition_folders

REPLAY_BATCHES = 3

# Spark ignores folders whose names start with a dot, so a batch stays hidden until it is renamed.
_HIDDEN_BATCH = ".batch"


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    write_batch: Callable[[Publication, DataFrame], None],
    stateful: bool = False,
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch as one publication.

    The caller sets the trigger and starts the query. Each publication records its batch ID, so if
    the job stops between publishing and Spark's checkpoint, the retried batch is skipped. Set
    ``stateful`` for stateful queries, whose state must be updated exactly once per batch, even when
    the batch is skipped.
    """
    progress_key = f"stream.{job}"
    checkpoint = f"{warehouse.root}/_streams/{job}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.publish() as publication:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            last_query_id, last_batch_id = publication.marks.get(
                progress_key, (query_id, -1)
            )
            if query_id != last_query_id:
                raise TablewrightError(
                    f"{checkpoint} is not the checkpoint that {job} began with."
                )
            df = materialize(batch_df) if stateful else batch_df
            if batch_id > last_batch_id:
                publication.defers_removals = True
                write_batch(publication, df)
                compact_small_appends(publication)
                publication.marks[progress_key] = (query_id, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(publish_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    order_by: str | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill by replaying a stored table through a streaming job in multi-file batches.

    If ``order_by`` names a numeric column, batches cover ascending ranges of it. The job stops
    after each batch and resumes from its checkpoint, as a scheduled run would.
    """
    spark = df.sparkSession
    inbox = new_scratch_folder(spark, "replay")
    try:
        batched_df = df.withColumn(_HIDDEN_BATCH, _batch_no(df, order_by, num_batches))
        batched_df.write.partitionBy(_HIDDEN_BATCH).parquet(inbox.path)
        batch_numbers = sorted(list_partition_folders(inbox, _HIDDEN_BATCH), key=int)
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        writer = build_writer(reader.parquet(literal_path(inbox.path)))
        for batch_no in batch_numbers:
            inbox.rename_entry(f"{_HIDDEN_BATCH}={batch_no}", f"batch-{batch_no}")
            run_available_now(writer)
        if not batch_numbers:
            # Run one batch even for empty input, so that the job creates its output tables.
            df.write.parquet(inbox.path_of("empty"))
            run_available_now(writer)
    finally:
        register_cleanup(inbox)


def _batch_no(df: DataFrame, order_by: str | None, num_batches: int) -> Column:
    if order_by is None:
        return F.pmod(F.xxhash64("*"), F.lit(num_batches))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = df.approxQuantile(quote_identifier(order_by), probabilities, 0.01)
    return sum(((named(order_by) > bound).cast("int") for bound in bounds), F.lit(0))
