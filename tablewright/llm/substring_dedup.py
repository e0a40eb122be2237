"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each window of k words (a k-mer) is an edge from its first k - 1 words to its last k - 1, and a
document is a walk along these edges. Only the subgraph shared by multiple documents is built:

1. Adjacent edges usually have the same minimizer (the minimum hash of their shorter n-grams), so
   walks are shuffled as runs of about twenty edges. Minimizers that occur in only one document are
   dropped.
2. A run that occurs in full in an earlier document is left intact. The graph can branch only where
   runs with the same minimizer differ, so only those are expanded into single edges. Runs and
   single edges are both called *segments*.
3. Repeated segments are joined end to start. If exactly the same walks leave one segment and enter
   the next, the path is non-branching and the segments are compacted into a *unitig*.
4. Each unitig is mapped back to the text of its earliest document. A later occurrence is removed
   only if its SHA-256 digest matches, so an n-gram hash collision can never remove a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import named, union_all
from tablewright.llm.arrays import (
    run_start_mask,
    range_mask,
    from_list_array,
    parent_indices,
    ranges,
)
from tablewright.llm.frames import (
    with_computed_columns,
    get_passthrough_columns,
    map_slices,
    join_with_prefilter,
    prefilter_by_keys,
    store,
    materialize_and_cleanup,
)
from tablewright.llm.words import NgramHasher, Words
from tablewright.operators.skew import lookup

# `variant` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_OCCURRENCE_COLUMNS = ["segment", *_DOCUMENT_KEY, "start", "edges"]
_OCCURRENCE_SCHEMA = "segment long, doc_id long, variant int, start int, edges int"
_RESULT_TYPES = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start: int, end: int>>",
}


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, keep: Sequence[str] | None = None
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input and
    ignores repeats within a document. Rows with the same id are not matched against each other.

    ``text`` is replaced by the remaining text, with its whitespace preserved. Adds ``n_words``,
    ``n_removed`` and ``removed`` (word index ranges), overwriting columns of the same name. All
    rows are returned with the ``keep`` columns (all by default). Text is unchanged if it is null,
    empty or shorter than ``window`` words, or if the row has a null id.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    passthrough_cols = get_passthrough_columns(docs, keep, _RESULT_TYPES)
    temp_names = [f"kept_{i}" for i in range(len(passthrough_cols))]
    texts = docs.select(
        "text",
        F.col("doc_id").cast("long"),
        F.hash("text"),
        *map(named, passthrough_cols),
    ).toDF("text", *_DOCUMENT_KEY, *temp_names)
    candidate_spans = materialize_and_cleanup(
        partial(
            _find_candidate_spans, texts.select("text", *_DOCUMENT_KEY).dropna(), window
        )
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    candidate_docs, unmatched_docs = prefilter_by_keys(
        texts, candidate_spans, _DOCUMENT_KEY
    )
    docs_with_spans = union_all(
        [candidate_docs.join(candidate_spans, _DOCUMENT_KEY, "left"), unmatched_docs]
    )
    return with_computed_columns(
        docs_with_spans, _remove_verified_spans, schema, temp_names, ["text", "spans"]
    ).toDF(*passthrough_cols, *_RESULT_TYPES)


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate duplicate spans, with the digests of their source spans."""
    occurrences = materialize_and_cleanup(
        partial(_find_segment_occurrences, texts, window)
    )
    unitigs = store(
        _with_source_digests(
            _build_unitigs(_find_repeated_segments(occurrences)), texts, window
        )
    )
    later_occurrences = lookup(occurrences, unitigs, "segment").filter(
        "doc_id > source_id"
    )
    span = F.struct("start", "words", "digest")
    return later_occurrences.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(span).alias("spans")
    )


def _find_segment_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per occurrence of a segment that may be shared with another document."""
    runs = materialize_and_cleanup(partial(_find_shared_runs, texts, window))
    branching_runs = runs.filter("branching")
    earliest_docs = branching_runs.groupBy("segment").agg(
        F.min("doc_id").alias("doc_id")
    )
    runs_to_split = branching_runs.join(
        earliest_docs, ["segment", "doc_id"], "left_semi"
    )
    runs_agg = F.collect_set(F.struct("start", "edges")).alias("runs")
    runs_by_doc = store(runs_to_split.groupBy(*_DOCUMENT_KEY).agg(runs_agg))
    texts_with_runs = join_with_prefilter(texts, runs_by_doc, _DOCUMENT_KEY).select(
        "text", *_DOCUMENT_KEY, "runs"
    )
    edges = map_slices(
        texts_with_runs, partial(_split_runs_into_edges, window), _OCCURRENCE_SCHEMA
    )
    return runs.select(*_OCCURRENCE_COLUMNS, F.lit(True).alias("whole")).union(
        edges.select("*", F.lit(False))
    )


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    runs = store(
        map_slices(
            texts,
            partial(_extract_minimizer_runs, window),
            f"{_OCCURRENCE_SCHEMA}, minimizer long",
        )
    )
    minimizers = runs.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("segment") < F.max("segment")).alias("branching"),
    )
    shared_minimizers = store(minimizers.filter("shared"))
    return lookup(runs, shared_minimizers, "minimizer").select(
        *_OCCURRENCE_COLUMNS, "branching"
    )


def _find_repeated_segments(occurrences: DataFrame) -> DataFrame:
    """Return segments found in at least two documents, with the position of the first occurrence.

    ``entry`` and ``exit`` fingerprint the start and end nodes by hashing the positions of all
    occurrences. The hashes are summed so that duplicate rows cannot cancel out.
    """
    segments = occurrences.groupBy("segment", "whole", "edges").agg(
        F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("source"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("visits"),
        F.sum(F.hash(*_DOCUMENT_KEY, "start")).alias("entry"),
        F.sum(F.hash(*_DOCUMENT_KEY, F.expr("start + edges"))).alias("exit"),
    )
    return store(
        segments.filter("source.doc_id < last_id")
        .select("*", "source.*")
        .drop("source")
    )


def _build_unitigs(segments: DataFrame) -> DataFrame:
    """Return each unitig's first ``segment``, source position and number of ``edges``."""
    walk_keys = [*_DOCUMENT_KEY, "whole"]
    join_keys = [*walk_keys, "last_id", "visits"]
    predecessors = segments.selectExpr(
        *join_keys, "start + edges AS start", "exit AS entry", "true AS glued"
    )
    linked = segments.join(predecessors, [*join_keys, "start", "entry"], "left")
    head_marker = F.when(F.col("glued").isNull(), F.struct("start", "segment"))
    head = F.max(head_marker).over(Window.partitionBy(*walk_keys).orderBy("start"))
    unitigs = linked.withColumn("head", head).groupBy(*walk_keys, "head")
    return unitigs.agg(F.sum("edges").cast("int").alias("edges")).select("*", "head.*")


def _with_source_digests(
    unitigs: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    span = F.struct("segment", "start", (F.col("edges") + window - 1).alias("words"))
    spans_by_doc = store(
        unitigs.groupBy(*_DOCUMENT_KEY).agg(F.collect_list(span).alias("spans"))
    )
    source_docs = join_with_prefilter(
        texts, spans_by_doc, _DOCUMENT_KEY
    ).dropDuplicates(_DOCUMENT_KEY)
    schema = "segment long, source_id long, words int, digest string"
    return map_slices(
        source_docs.select("text", "doc_id", "spans"), _compute_source_digests, schema
    )


def _extract_minimizer_runs(window: int, part: pa.RecordBatch) -> list:
    words = Words(part["text"])
    hasher = NgramHasher(words)
    ngram_size = max(1, window // 4)
    ngram_hashes = hasher.at(
        np.arange(max(len(words.starts) - ngram_size + 1, 0)), ngram_size
    )
    starts, counts = words.windows(window)
    minimizers = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts]
    rows = parent_indices(counts)
    run_starts = np.flatnonzero(run_start_mask(minimizers) | run_start_mask(rows))
    edge_counts = np.diff(run_starts, append=len(starts))
    # Invert the hash so a one-edge run and the same standalone edge get different segment ids.
    segments = ~hasher.at(starts[run_starts], edge_counts + window - 1)
    occurrences = _build_occurrence_columns(
        part, words, segments, rows[run_starts], starts[run_starts], edge_counts
    )
    return [*occurrences, minimizers[run_starts].view(np.int64)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _split_runs_into_edges(window: int, part: pa.RecordBatch) -> list:
    words = Words(part["text"])
    runs, offsets = from_list_array(part["runs"])
    rows = parent_indices(np.diff(offsets))
    lengths = runs.field("edges").to_numpy()
    starts = ranges(words.bounds[rows] + runs.field("start").to_numpy(), lengths)
    segments = NgramHasher(words).at(starts, window)
    return _build_occurrence_columns(
        part, words, segments, rows.repeat(lengths), starts, np.ones_like(starts)
    )


def _build_occurrence_columns(
    part: pa.RecordBatch,
    words: Words,
    segments: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    edge_counts: np.ndarray,
) -> list:
    key_columns = (part[name].take(rows) for name in _DOCUMENT_KEY)
    return [
        segments.view(np.int64),
        *key_columns,
        starts - words.bounds[rows],
        edge_counts,
    ]


def _hash_span(words: list[bytes], span: dict) -> str:
    span_bytes = b" ".join(words[span["start"] : span["start"] + span["words"]])
    return hashlib.sha256(span_bytes).hexdigest()[:32]


def _compute_source_digests(part: pa.RecordBatch) -> list:
    spans, offsets = from_list_array(part["spans"])
    words_by_doc = map(bytes.split, part["text"].cast(pa.binary()).to_pylist())
    digests = [
        _hash_span(words, span)
        for words, doc_spans in zip(words_by_doc, part["spans"].to_pylist())
        for span in doc_spans
    ]
    source_ids = part["doc_id"].take(parent_indices(np.diff(offsets)))
    return [spans.field("segment"), source_ids, spans.field("words"), digests]


def _remove_verified_spans(texts: pa.Array, claims: pa.Array) -> list:
    """Remove candidate spans whose digests match, along with their trailing whitespace."""
    words = Words(texts)
    contents = texts.cast(pa.binary()).to_pylist()
    removed_ranges: list[list[tuple[int, int]]] = [[] for _ in contents]
    for row, spans in enumerate(claims.to_pylist()):
        if spans:
            content, word_slice = contents[row], slice(*words.bounds[row : row + 2])
            boundaries = _get_verified_ranges(content.split(), spans)
            byte_offsets = np.append(
                words.starts[word_slice] - words.text_starts[row], len(content)
            )
            cut_points = [0, *byte_offsets[boundaries], len(content)]
            contents[row] = b"".join(
                content[start:end] for start, end in batched(cut_points, 2)
            )
            removed_ranges[row] = list(batched(boundaries.tolist(), 2))
    removed_counts = [
        sum(end - start for start, end in doc_ranges) for doc_ranges in removed_ranges
    ]
    return [contents, words.counts, removed_counts, removed_ranges]


def _get_verified_ranges(words: list[bytes], spans: list[dict]) -> np.ndarray:
    """Merge spans whose digests match and return alternating start and end word indices."""
    verified_spans = [
        span for span in spans if _hash_span(words, span) == span["digest"]
    ]
    starts, lengths = (
        np.array([span[name] for span in verified_spans], int)
        for name in ("start", "words")
    )
    span_mask = range_mask(len(words), starts, starts + lengths)
    return np.flatnonzero(np.diff(span_mask, prepend=False, append=False))
