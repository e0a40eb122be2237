"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Rows that every operator must handle: nulls, blanks, unusual whitespace, duplicate ids and rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "one"),
    (9005, "caf\xe9\xa0cr\xe8me \U0001f600 \x00\x1c end\x0b"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9007, "one id with a first text"),
    (9007, "one id with a second text"),
    (None, "no id at all"),
    (None, None),
]

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = [
    "variant",
    "spans",
    "row",
    "blob",
    "path",
    "rules",
    "size",
    "score",
    "n_words",
    "others",
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    literal_columns = {name: F.lit(name) for name in [*CLASHING_COLUMNS, *extra_names]}
    return docs.withColumns(
        {**literal_columns, "a.map": F.create_map(F.lit(1), F.lit(2))}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.choice([2, 4, 8, 9, 17])))
        for _ in range(count)
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
