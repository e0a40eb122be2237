"""Tests that long texts are sent to Python workers in Arrow batches of a few megabytes."""

from tablewright.llm.frames import map_slices
from tests.support import settings


def test_slice_does_not_retain_whole_partition_buffer(spark):
    texts = spark.range(3_000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )

    def measure_slice(text_slice):
        return [[len(text_slice)], [text_slice.get_total_buffer_size()]]

    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        slice_stats = map_slices(
            texts, measure_slice, "texts long, held long"
        ).collect()
    assert sum(row.texts for row in slice_stats) == 3_000
    assert max(row.held for row in slice_stats) < 5_000_000
