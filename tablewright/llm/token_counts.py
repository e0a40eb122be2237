"""Token totals by source, language and tokenizer version, maintained from signed deltas.

Every change to a document's count is stored as additive rows: +1 document with its tokens for an
insert, the same negated for a delete, and both for an update. A batch's deltas are summed into the
totals, so only the batch is tokenized. Deltas, totals and the batch id are published atomically,
so replaying a batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.bpe import ENCODING_SLICE_SIZE
from tablewright.llm.frames import with_computed_columns
from tablewright.llm.vocabulary import Vocabulary
from tablewright.operators.layout import compact_small_appends
from tablewright.schema import TableSpec
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.warehouse import Warehouse

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count the tokens in each document's full text, once per vocabulary.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. A null text has 0
    tokens. Other columns are ignored.
    """

    def compute_counts(texts: pa.Array) -> list:
        return [
            pc.list_value_length(vocabulary.encode(texts))
            for vocabulary in vocabularies
        ]

    column_versions = {
        f"count_{i}": vocab.version for i, vocab in enumerate(vocabularies)
    }
    schema = ", ".join(f"{name} long" for name in column_versions)
    keep_columns = ["doc_id", "source", "lang"]
    count_structs = [
        F.struct(F.lit(version).alias("tokenizer"), F.col(name).alias("n_tokens"))
        for name, version in column_versions.items()
    ]
    counts = with_computed_columns(
        docs, compute_counts, schema, keep_columns, slice_size=ENCODING_SLICE_SIZE
    )
    return counts.select(*keep_columns, F.inline(F.array(*count_structs)))


class TokenRollup:
    """Maintains a warehouse's ``<name>_totals``, ``<name>_deltas`` and ``<name>_batches``."""

    def __init__(self, warehouse: Warehouse, name: str = "token") -> None:
        self._warehouse = warehouse
        self._totals, self._deltas, self._batches = (
            TableSpec.like(f"{name}_{suffix}", StructType.fromDDL(schema))
            for suffix, schema in (
                ("totals", _TOTALS_SCHEMA),
                ("deltas", f"doc_id long, {_TOTALS_SCHEMA}, batch_id string"),
                ("batches", "batch_id string"),
            )
        )

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty group, including null keys."""
        return self._warehouse.read(self._totals.name)

    def deltas(self) -> DataFrame:
        """Return all signed deltas, each with its ``doc_id`` and ``batch_id``."""
        return self._warehouse.read(self._deltas.name)

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently, and return whether ``batch_id`` was new.

        ``counts``, the output of `count_tokens`, is upserted by document and tokenizer, even if the
        source or language changed. ``deleted`` holds the ``doc_id`` of documents to delete for all
        tokenizers; unknown ids are ignored, and one that is also in ``counts`` is reinserted.
        Counts are deduplicated by document and tokenizer, keeping the highest. Rows with a null id
        are always inserted and cannot be updated. A null count is treated as 0.
        """
        batch_id_col = F.lit(str(batch_id)).alias("batch_id")
        with scratch_scope(), self._warehouse.publish() as publication:
            for table in (self._totals, self._deltas, self._batches):
                publication.declare(table)
            if (
                not publication.read(self._batches.name)
                .filter(F.col("batch_id") == batch_id_col)
                .isEmpty()
            ):
                return False
            history = publication.read(self._deltas.name).drop("batch_id")
            deltas = _compute_deltas(history, counts, deleted)
            publication.append(self._deltas.name, deltas.select("*", batch_id_col))
            publication.append(
                self._batches.name,
                publication.spark.range(0, 1, 1, 1).select(batch_id_col),
            )
            previous_totals = publication.read(self._totals.name)
            batch_deltas = publication.added(self._deltas.name).select(
                previous_totals.columns
            )
            publication.replace(
                self._totals.name,
                _sum_deltas(previous_totals.union(batch_deltas), _GROUP_COLUMNS),
            )
            compact_small_appends(publication)
        return True


def _compute_deltas(
    history: DataFrame, counts: DataFrame | None, deleted: DataFrame | None
) -> DataFrame:
    """Return the new counts net of the previous deltas of updated and deleted documents."""
    new_counts = (
        history.limit(0) if counts is None else materialize(_deduplicate_counts(counts))
    )
    superseded = history.join(new_counts, ["doc_id", "tokenizer"], "left_semi").select(
        history.columns
    )
    deleted_ids = (
        (history.limit(0) if deleted is None else deleted).select("doc_id").distinct()
    )
    deleted_history = history.join(deleted_ids, "doc_id", "left_semi")
    to_retract = superseded.join(deleted_ids, "doc_id", "left_anti").union(
        deleted_history
    )
    retractions = to_retract.withColumns(
        {name: -F.col(name) for name in ("n_documents", "n_tokens")}
    )
    return _sum_deltas(new_counts.unionByName(retractions), ["doc_id", *_GROUP_COLUMNS])


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    entry = F.struct(
        F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"),
        *(F.col(name).cast("string").alias(name) for name in ("source", "lang")),
    )
    doc_id = F.col("doc_id").cast("long")
    grouped = counts.groupBy(
        doc_id.alias("doc_id"), "tokenizer", F.when(doc_id.isNull(), entry)
    )
    n_documents = F.when(doc_id.isNull(), F.col("rows")).otherwise(1)
    return grouped.agg(F.max(entry).alias("entry"), F.count("*").alias("rows")).select(
        "doc_id",
        "entry.source",
        "entry.lang",
        "tokenizer",
        n_documents.alias("n_documents"),
        (n_documents * F.col("entry.n_tokens")).alias("n_tokens"),
    )


def _sum_deltas(deltas: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return (
        deltas.groupBy(*group_columns)
        .agg(*totals)
        .filter("n_documents != 0 OR n_tokens != 0")
    )
