"""Tests that sequence packing keeps all tokens, is contiguous and follows the sum-of-squares rule."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import jobs, packing
from tablewright.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_words,
    run_sql,
    with_clashing_columns,
)
from tests.support import to_multiset


def chunk_reference(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def test_every_chunk_round_trips_through_its_sequence(spark):
    rng = random.Random(8)
    rows = [
        (n, " ".join(make_random_words(rng, rng.randrange(40)))) for n in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, " a" * 63),
        (301, " a" * 64),
        (302, "long text " * 20_000),
    ]
    vocabulary = Vocabulary(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    chunks = packing.chunk_documents(
        with_clashing_columns(make_documents(spark, rows), "piece"), vocabulary, 64
    )
    packed = packing.pack_chunks(
        with_clashing_columns(chunks, "number", "offset"), 64, shard_pieces=300
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert to_multiset(actual) == to_multiset(chunk_reference(rows, 64))
    assert sum(map(len, sequences.values())) == sum(len(row[-1]) for row in actual)
    assert max(map(len, sequences.values())) == 4 * 64


def test_skewed_doc_id_is_spread_across_shards(spark):
    num_rows, num_shards = 3_000, 30
    doc_id_expr = "if(id % 2 = 0, 7, id) AS doc_id"
    chunks = spark.range(num_rows).selectExpr(doc_id_expr, "0 AS piece", "8L AS length")
    packed = packing.pack_chunks(
        chunks, 64, shard_pieces=num_rows // num_shards
    ).collect()
    assert (
        len({(row.sequence_id, row.offset) for row in packed})
        == len(packed)
        == num_rows
    )
    assert (
        max(Counter(row.sequence_id % num_shards for row in packed).values())
        < 2 * num_rows / num_shards
    )


def test_each_item_is_assigned_to_open_bin_minimizing_sum_of_squares():
    lengths = random.Random(9).choices(range(1, 21), k=300)
    gaps = {}

    def sum_of_squares(target_bin, length):
        counts = Counter(
            gap - length * (bin_id == target_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for length, chosen_bin, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20)
    ):
        candidates = [bin_id for bin_id, gap in gaps.items() if gap >= length]
        assert chosen_bin in candidates if candidates else chosen_bin not in gaps
        assert all(
            sum_of_squares(chosen_bin, length) <= sum_of_squares(other, length)
            for other in candidates
        )
        assert offset == 20 - gaps.get(chosen_bin, 20)
        gaps[chosen_bin] = 20 - offset - length


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="between 1 and 20"):
        packing.pack_sum_of_squares([length], 20)


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_packing_plan(make_documents(spark, [])).isEmpty()


def test_job_sequence_count_is_within_one_percent_of_lower_bound(spark, medium_dir):
    actual = jobs.packed_pieces(spark, medium_dir).collect()
    chunks = chunk_reference(
        to_multiset(run_sql(medium_dir, "SELECT doc_id, text FROM documents")), 2048
    )
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in chunks
    )
    min_sequences = math.ceil(sum(row.length for row in actual) / 2048)
    assert len({row.sequence_id for row in actual}) <= 1.01 * min_sequences
