"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewright.errors import TablewrightError
from tablewright.sources.filesystem import UniqueFolder, literal_path

LOCAL_FOLDER_VARIABLE = "TABLEWRIGHT_LOCAL_DIR"

_scope_folders: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then uses the folder in the environment variable
    ``TABLEWRIGHT_LOCAL_DIR``, or else ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TablewrightError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    return UniqueFolder(spark, f"{get_scratch_root(spark)}/tablewright", label)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return the result as a Parquet scan.

    Unlike caching, this truncates the lineage and survives executor loss. Downstream steps benefit
    from column pruning, and the optimiser knows the actual size when choosing a join strategy.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    try:
        df.write.parquet(folder.path)
    finally:
        register_cleanup(folder)
    return spark.read.schema(df.schema).parquet(literal_path(folder.path))


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the `materialize` result, followed by the ``aggregates`` observed during the write."""
    observation = Observation()
    metrics = (
        aggregate.alias(f"figure_{index}") for index, aggregate in enumerate(aggregates)
    )
    return materialize(df.observe(observation, *metrics)), *observation.get.values()


def register_cleanup(folder: UniqueFolder) -> None:
    """Delete the folder when the enclosing `scratch_scope` exits, or else on application exit."""
    scope = _scope_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Its DataFrames must not be used afterwards."""
    folders: list[UniqueFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()
