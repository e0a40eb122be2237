"""Test helpers for building small inputs and comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, Phase
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright import Warehouse
from tablewright.operators.skew import MIN_SLICE_ROWS_SETTING
from tablewright.plans.model import ALL_TABLES, INBOX

# Each example runs a Spark job, so use a few examples that each cover many cases.
FEW_LARGE_EXAMPLES = hypothesis_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

LARGE_INPUT_CONF = {
    MIN_SLICE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "1500",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_inbox(
    spark: SparkSession, contents: Sequence[str], feed: str = "customers"
) -> DataFrame:
    """Build an inbox DataFrame of CSV files, with IDs numbered from 1 in arrival order."""
    start = datetime(2026, 1, 1)
    files = [
        (
            file_id,
            f"/in/{feed}.csv",
            feed,
            start + timedelta(hours=file_id),
            None,
            ",",
            True,
            content,
        )
        for file_id, content in enumerate(contents, start=1)
    ]
    return make_df(spark, INBOX.schema, files)


def store(warehouse: Warehouse, **tables: DataFrame) -> None:
    with warehouse.publish() as publication:
        for name, df in tables.items():
            publication.replace(name, df)


def write_text_file(directory: Path, name: str, content: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(content.encode())
    return str(directory / name)


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_to_hashable, rows))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for spec in ALL_TABLES:
            conn.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"extra: {extra[:3]!s:.900}; missing: {missing[:3]!s:.900}"


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value
