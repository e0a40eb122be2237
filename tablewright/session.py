"""Helpers for creating Spark sessions, reading their configuration and running concurrent jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_BYTES_PER_STATE_PARTITION = 2**19
_ROCKSDB_STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. The library itself works with any classic session."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_streaming_session(df: DataFrame) -> SparkSession:
    """Clone the session for a streaming query whose state grows to about the size of ``df``.

    RocksDB keeps the state on disk instead of on the executor heap. State partitions are fixed on
    the first run and each costs a commit per micro-batch, so small inputs get fewer partitions.
    """
    spark = df.sparkSession
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    partitions = 2 + estimated_bytes(df) // _BYTES_PER_STATE_PARTITION
    session.conf.set(
        SHUFFLE_PARTITIONS, min(partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )
    session.conf.set(*_ROCKSDB_STATE_STORE)
    return session


def submit(
    spark: SparkSession, pool: Executor, job: Callable[[], Result]
) -> Future[Result]:
    """Submit ``job`` to a thread that inherits the caller's job group, tags and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(job)
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [submit(spark, pool, job) for job in jobs]
        return [future.result() for future in futures]


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df`` across evaluations, even if the cluster is resized."""
    spark = df.sparkSession
    jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(jdf, spark)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, expansion: int = 1) -> bool:
    """Whether ``rows``, times ``expansion``, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df) * expansion
        <= _sql_settings(df).autoBroadcastJoinThreshold()
    )


def fits_one_split(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.files.maxPartitionBytes``."""
    return estimated_bytes(df) <= split_bytes(df)


def split_bytes(df: DataFrame) -> int:
    """How much of a stored table one task reads: ``spark.sql.files.maxPartitionBytes``."""
    return _sql_settings(df).filesMaxPartitionBytes()


def arrow_batch_bytes(df: DataFrame) -> int:
    """How much goes to a Python worker at once: ``spark.sql.execution.arrow.maxBytesPerBatch``."""
    return _sql_settings(df).arrowMaxBytesPerBatch()


def _sql_settings(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
