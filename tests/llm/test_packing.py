"""Tests for histogram-based sequence packing against a reference best-fit decreasing implementation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm import queries
from caseflow.llm.packing import (
    assemble_sequences,
    chunk_documents,
    place_pieces,
    plan_slots,
)
from caseflow.llm.tokenizing import tokenizer_file
from tests.llm.support import (
    create_corpus_df,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import data_dir

TOKENIZER = "byte_bpe_50k.json"


def compute_best_fit_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def compute_contiguous_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def expected_pieces(documents, capacity):
    for (doc_id, _), ids in zip(
        documents,
        encode_with_reference_tokenizer(TOKENIZER, (text for _, text in documents)),
    ):
        ids = np.array([*ids, 0], "<u4")
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, stop - capacity)
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def assert_best_fit(rows, capacity):
    fills = compute_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fills == compute_best_fit_fills([row.length for row in rows], capacity)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            entry.first_sequence + sequence_index,
            entry.first_offset + position * entry.length,
            entry.length,
        )
        for entry in plan_slots(Counter(lengths), 20)
        for sequence_index, position in (
            divmod(slot, entry.per_sequence) for slot in range(entry.n_pieces)
        )
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert compute_contiguous_fills(placements) == compute_best_fit_fills(lengths, 20)


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="1 to 20"):
        plan_slots({length: 1}, 20)


def test_packs_edge_case_rows_and_skewed_lengths_without_data_loss(spark, either_plan):
    boundary_docs = [(70, " a" * 511), (71, " a" * 512), (72, " a" * 1023)]
    documents = [
        *make_edge_case_documents(),
        *boundary_docs,
        *((100 + i, "all of one length") for i in range(300)),
    ]
    placed = place_pieces(
        chunk_documents(
            create_corpus_df(spark, documents), tokenizer_file(TOKENIZER), 0, 512
        ),
        512,
    )
    rows = placed.collect()
    assert Counter(tuple(row)[:5] for row in rows) == Counter(
        expected_pieces(documents, 512)
    )
    assert_best_fit(rows, 512)
    sequences = {row.sequence_id: row for row in assemble_sequences(placed).collect()}
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        place_pieces(
            chunk_documents(create_corpus_df(spark, []), tokenizer_file(TOKENIZER), 0)
        ).count()
        == 0
    )


def test_query_packs_same_token_ids_as_reference_tokenizer(spark):
    rows = queries.packed_pieces(spark, data_dir("sf0.001")).collect()
    expected = expected_pieces(load_sample_documents("sf0.001"), 2048)
    assert sorted(tuple(row)[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert_best_fit(rows, 2048)
