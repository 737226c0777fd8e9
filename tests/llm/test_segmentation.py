"""Test n-best segmentation against a full lattice search, and decoding against the SentencePiece library."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from caseflow.llm import queries, segmentation
from caseflow.llm.tokenizing import tokenizer_file
from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import data_dir


def get_model_path():
    return tokenizer_file(queries.PIECE_MODEL)


@cache
def library():
    return SentencePieceProcessor(model_file=get_model_path())


@cache
def segmenter():
    return segmentation.Segmenter(Path(get_model_path()).read_bytes())


def get_lattice_edges(text, start):
    """Yield the end offset and token IDs of each lattice edge that begins at ``start``."""
    for stop in range(start + 1, min(len(text), start + 16) + 1):
        piece_id = library().piece_to_id(text[start:stop])
        if not (library().is_unknown(piece_id) or library().is_control(piece_id)):
            yield stop, (piece_id,)
        elif stop == start + 1:
            yield stop, tuple(
                library().piece_to_id(f"<0x{byte:02X}>")
                for byte in text[start].encode()
            )


def compute_n_best_scores(text, n_best):
    """Compute the n-best segmentation scores by keeping the top ``n_best`` at every offset of the full text."""
    text = library().normalize(text)
    scores = [[0.0], *([] for _ in text)]
    for start in range(len(text)):
        for stop, ids in get_lattice_edges(text, start):
            candidate_scores = [score + score_token_ids(ids) for score in scores[start]]
            scores[stop] = sorted(scores[stop] + candidate_scores, reverse=True)[
                :n_best
            ]
    return scores[-1]


def score_token_ids(ids):
    return sum(map(library().get_score, ids))


def assert_n_best(texts, n_best):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = pa.Table.from_batches(segmenter().segment(batch, n_best)).to_pylist()
    for doc_id, text in enumerate(texts):
        rows = [row for row in actual if row["doc_id"] == doc_id]
        paths = [np.frombuffer(row["ids"], "<u4").tolist() for row in rows]
        assert (
            [row["score"] for row in rows]
            == [score_token_ids(path) for path in paths]
            == compute_n_best_scores(text, n_best)
        )
        assert len(set(map(tuple, paths))) == len(paths)
        assert all(
            row["lossless"] and (library().decode(path) or "") == text
            for row, path in zip(rows, paths)
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("theing  \n.é漢🦩", max_size=14), min_size=1, max_size=4),
    st.sampled_from([1, 2, 5, 300]),
)
def test_n_best_matches_reference_for_short_texts(texts, n_best):
    assert_n_best(texts, n_best)


def test_n_best_matches_reference_for_full_documents():
    assert_n_best(
        [text for _, text in load_sample_documents("sf0.001")[:12]]
        + ["a" * 500, " " * 100],
        8,
    )


def test_edge_case_documents_round_trip(spark):
    encoded_df = segmentation.encode(
        create_corpus_df(spark, make_edge_case_documents()), get_model_path(), 3
    )
    rows = segmentation.decode(encoded_df, get_model_path()).collect()
    assert {(row.doc_id, row.text) for row in rows} == {
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    }
    assert sum(row.rank == 0 for row in rows) == len(make_edge_case_documents())
    assert (
        segmentation.decode(
            segmentation.encode(create_corpus_df(spark, []), get_model_path()),
            get_model_path(),
        ).count()
        == 0
    )


def test_decode_matches_sentencepiece(spark):
    invalid_byte_id = library().piece_to_id("<0xFF>")
    sequences = [
        library().encode("  Hello, wörld 🦩\n", add_bos=True, add_eos=True),
        [300, 0, 300],
        [300, invalid_byte_id],
    ]
    rows = [(np.array(ids, "<u4").tobytes(), "replaced") for ids in sequences] + [
        (None, "replaced")
    ]
    decoded_df = segmentation.decode(
        spark.createDataFrame(rows, "ids binary, text string"), get_model_path()
    )
    assert [row.text for row in decoded_df.collect()] == [
        *library().decode(sequences),
        None,
    ]


def test_best_segmentations_returns_up_to_four_lossless_results_per_document(spark):
    rows = queries.best_segmentations(spark, data_dir("sf0.001")).collect()
    assert all(row.lossless and row.rank < 4 for row in rows)
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id, _ in load_sample_documents("sf0.001")
    }
