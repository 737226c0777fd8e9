"""Test binary token records: round trips, on-disk format, shuffled reads and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from caseflow.llm import queries, records
from caseflow.llm.tokenizing import tokenizer_file
from caseflow.sources import files
from tests.llm.support import (
    create_corpus_df,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    collect_tuples,
)
from tests.support import LARGE_SCALE_CONF, data_dir, settings, stopping_at

TOKENIZER = "word_bpe_49k.json"
DOCUMENTS = [(doc_id, generate_text(doc_id, 3 + doc_id)) for doc_id in range(40)]


def write(spark, documents, folder, end_id=1):
    return records.write_records(
        create_corpus_df(spark, documents),
        str(folder),
        tokenizer_file(TOKENIZER),
        end_id,
    )


def read(spark, folder):
    records_df = records.read_records(
        records.read_index(spark, str(folder)), str(folder)
    )
    return sorted(collect_tuples(records_df), key=lambda row: row[1])


def expected_records(documents, end_id=1):
    sorted_docs = sorted(
        documents, key=lambda doc: (doc[0] is None, doc[0] or 0, doc[1] or "")
    )
    sequences = [
        [*ids, end_id]
        for ids in encode_with_reference_tokenizer(
            TOKENIZER, (text for _, text in sorted_docs)
        )
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc[0], offset, np.array(ids, "<u4").tobytes())
        for doc, offset, ids in zip(sorted_docs, offsets, sequences)
    ]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_documents_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    with settings(spark, LARGE_SCALE_CONF):
        manifest = write(
            spark, make_edge_case_documents(), tmp_path / "with space", end_id
        )
        assert read(spark, tmp_path / "with space") == expected_records(
            make_edge_case_documents(), end_id
        )
    assert manifest["records"] == len(make_edge_case_documents())
    assert len(list(tmp_path.rglob("*.rec"))) > 1


def test_shards_are_readable_without_index(spark, tmp_path):
    def compute_masked_crc32(content):
        checksum = zlib.crc32(content)
        return ((checksum >> 15) + (checksum % 2**15 << 17) + 0xA282EAD8) % 2**32

    write(spark, DOCUMENTS, tmp_path)
    content, actual = (
        b"".join(path.read_bytes() for path in sorted(tmp_path.rglob("*.rec"))),
        [],
    )
    while content:
        length, length_crc = struct.unpack_from("<QI", content)
        payload, payload_crc = struct.unpack_from(f"<{length}sI", content, 12)
        assert (length_crc, payload_crc) == (
            compute_masked_crc32(content[:8]),
            compute_masked_crc32(payload),
        )
        actual.append(
            (
                struct.unpack_from("<q", payload)[0],
                np.frombuffer(payload[10:], "<u2").astype("<u4").tobytes(),
            )
        )
        content = content[16 + length :]
    assert actual == [(doc_id, ids) for doc_id, _, ids in expected_records(DOCUMENTS)]


def test_shuffled_read_returns_each_record_once_in_seeded_order(spark, tmp_path):
    write(spark, DOCUMENTS, tmp_path)
    first, same_seed, other_seed = (
        collect_tuples(records.read_shuffled(spark, str(tmp_path), seed))
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert first != sorted(first) == sorted(other_seed) == expected_records(DOCUMENTS)


def test_unframe_record_detects_bit_flips_and_truncation():
    record = records.frame_record(b"payload")
    bit_flipped = [
        record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]
        for i in range(len(record))
    ]
    for corrupt_record in [*bit_flipped, record[:-1], b""]:
        with pytest.raises(records.CorruptRecordError):
            records.unframe_record(corrupt_record)


def test_reading_corrupt_shard_fails(spark, tmp_path):
    write(spark, DOCUMENTS, tmp_path)
    shard = next(tmp_path.rglob("*.rec"))
    shard.write_bytes(shard.read_bytes()[:-3])
    with pytest.raises(Exception, match=f"of {shard.name} is damaged"):
        read(spark, tmp_path)


def test_interrupted_write_is_unreadable_until_retried(spark, tmp_path):
    with stopping_at(files, "write_json"):
        write(spark, DOCUMENTS, tmp_path)
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path)
    write(spark, DOCUMENTS, tmp_path)
    assert read(spark, tmp_path) == expected_records(DOCUMENTS)
    with pytest.raises(FileExistsError):
        write(spark, [], tmp_path)


def test_empty_corpus_writes_no_records(spark, tmp_path):
    assert write(spark, [], tmp_path)["tokens"] == 0
    assert read(spark, tmp_path) == []


def test_token_records_query_matches_reference_tokenizer(spark):
    expected = expected_records(load_sample_documents("sf0.001"))
    assert sorted(
        collect_tuples(queries.token_records(spark, data_dir("sf0.001")))
    ) == [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in expected
    ]
