"""End-to-end tests for the corpus pipeline. All documents and PII are synthetic."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from caseflow.llm import packing
from caseflow.llm.corpus import DOCUMENT_SCHEMA, LABEL_SCHEMA
from tests.llm.support import encode_with_reference_tokenizer, generate_text
from tests.support import get_file_mtimes, read_json, stopping_at, write_table


def write_corpus_folder(folder, texts, labels):
    folder.mkdir()
    write_table(
        folder / "documents.parquet",
        ({"doc_id": doc_id, "text": text} for doc_id, text in texts),
        DOCUMENT_SCHEMA,
    )
    write_table(
        folder / "labels.parquet",
        ({"doc_id": doc_id, "quality": label} for doc_id, label in labels),
        LABEL_SCHEMA,
    )
    return str(folder)


def test_applies_all_stages_and_resumes_after_interruption(spark, tmp_path):
    clean = {
        doc_id: generate_text(doc_id, 100 if doc_id else 9000) for doc_id in range(100)
    }
    with_pii = {
        100: f"{generate_text(100, 50)} kim@example.org {generate_text(101, 50)}"
    }
    near_dups = {101: f"{clean[1]} and more"}
    exact_dups = {102: clean[2].replace(" ", "\n")}
    low_quality = {
        103: generate_text(103, 100).replace(" ", "$$$ "),
        104: "too short",
        105: None,
    }
    texts = [
        *(clean | with_pii | near_dups | exact_dups | low_quality).items(),
        (3, clean[3]),
        (None, generate_text(200, 100)),
    ]
    folder = write_corpus_folder(
        tmp_path / "data", texts, [(doc_id, 1) for doc_id in clean]
    )
    output = tmp_path / "out"
    with stopping_at(packing, "place_pieces"):
        corpus_pipeline.run(spark, folder, str(output))
    mtimes_before_resume = get_file_mtimes(output)
    chunks = corpus_pipeline.run(spark, folder, str(output)).orderBy("piece").collect()
    assert mtimes_before_resume.items() < get_file_mtimes(output).items()

    markers = [
        read_json(output / f"{name}.json") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    results = [pq.read_table(marker["summary"]["folder"]) for marker in markers]
    assert all(result.column_names == DOCUMENT_SCHEMA.names for result in results)
    assert [len(result) for result in results] == [105, 103, 102, 102]
    expected = clean | {
        100: with_pii[100].replace("kim@example.org", "[EMAIL]"),
        None: generate_text(200, 100),
    }
    assert {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in results[-1].to_pylist()
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    for doc_id, ids in zip(
        expected,
        encode_with_reference_tokenizer("byte_bpe_50k.json", expected.values()),
    ):
        assert (
            b"".join(row.ids for row in chunks if row.doc_id == doc_id)
            == np.array([*ids, 0], "<u4").tobytes()
        )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_folder(tmp_path / "data", [], [])
        ).count()
        == 0
    )
