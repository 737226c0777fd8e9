"""Store token ids as length-delimited, checksummed records with an offset index for random access.

A folder contains ``shards/*.rec``, a Parquet index, and ``manifest.json``, which is written last and points to
the index. The record layout is as follows, with all numbers little-endian:

    uint64   payload length
    uint32   masked CRC-32 of the length
    payload  int64 doc_id, one validity byte (0 if doc_id is null), one byte for the token id width, the token ids
    uint32   masked CRC-32 of the payload

Executors access shards through Arrow, which supports mounted file systems, HDFS, S3 and GCS.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.arrays import lengths_to_offsets
from caseflow.llm.corpus import materialize_table, select_texts
from caseflow.llm.tasks import (
    BATCH_BYTES,
    Batches,
    even_slices,
    map_partitions,
    text_batches,
)
from caseflow.llm.tokenizing import ID_TYPE, TOKENIZER_BATCH_BYTES, SharedTokenizer
from caseflow.operators.skew import join_lookup
from caseflow.sources import files

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
# Added to the rotated CRC to mask it, so checksums stay reliable over data with embedded CRCs.
_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, size long, n_tokens long, start_in_shard long"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def frame_record(payload: bytes) -> bytes:
    """Wrap ``payload`` with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Return a record's payload. Raises ``CorruptRecordError`` if the length or either checksum is invalid."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if frame_record(payload) != record:
        raise CorruptRecordError("its length or a checksum is wrong")
    return payload


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> dict:
    """Tokenize each document, append ``end_id``, and write one record per row in ascending ``doc_id`` order.

    Each shuffle partition becomes one shard. An empty text produces a record containing only ``end_id``.
    Rows with duplicate ids are ordered by text, and rows with null ids are written last.

    Each task attempt writes to a unique file, and the index references only attempts that Spark commits, so a
    failed or duplicate attempt leaves at most an orphaned file. An interrupted run can be retried; a completed
    folder is never modified. Returns the manifest.
    """
    spark = docs.sparkSession
    if files.read_json(spark, f"{folder}/manifest.json"):
        raise FileExistsError(
            f"{folder} already holds finished records; choose a new folder."
        )
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    sort_key = F.asc_nulls_last("doc_id")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    write_shard = partial(
        _write_shard,
        folder=files.qualify_path(spark, folder),
        tokenizer=tokenizer,
        end_id=end_id,
    )
    manifest = {
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "index": f"index-{uuid.uuid4().hex[:12]}",
    }
    map_partitions(sorted_docs, write_shard, _INDEX_SCHEMA).write.parquet(
        f"{folder}/{manifest['index']}"
    )
    n_records, n_tokens = (
        _read_stored_index(spark, folder, manifest)
        .agg(F.count("*"), F.sum("n_tokens"))
        .first()
    )
    manifest |= {"records": n_records, "tokens": n_tokens or 0}
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    return manifest


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``doc_id``, ``n_tokens``, ``start`` (global token offset), ``file``, ``offset``, ``size``."""
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    if not manifest:
        raise FileNotFoundError(f"{folder} holds no finished records.")
    index = _read_stored_index(spark, folder, manifest)
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    joined = join_lookup(
        index,
        materialize_table(
            shard_totals.select("shard", shard_start.alias("before")), "shard-starts"
        ),
        ["shard"],
    )
    start = F.col("before") + F.col("start_in_shard")
    return joined.select(
        "doc_id", "n_tokens", start.alias("start"), "file", "offset", "size"
    )


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch and verify the records for ``read_index`` rows. Returns ``doc_id``, ``start``, ``ids`` in input order."""
    fetch = partial(
        _fetch_records, folder=files.qualify_path(entries.sparkSession, folder)
    )
    locations = entries.select("start", "file", "offset", "size")
    return map_partitions(locations, fetch, "doc_id long, start long, ids binary")


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a random order determined by ``seed``. Only the index is shuffled, not the token ids."""
    return read_records(
        read_index(spark, folder).orderBy(F.xxhash64(F.lit(seed), "start"), "start"),
        folder,
    )


def _read_stored_index(spark: SparkSession, folder: str, manifest: dict) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{manifest['index']}")


def _masked_checksum(content: bytes) -> bytes:
    checksum = zlib.crc32(content)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 2**16 else 4
    return (
        _HEAD.pack(doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, width = _HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEAD.size
    ).astype(ID_TYPE).tobytes()


def _shards_folder(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), f"{folder.removeprefix('file:')}/shards"
    return FileSystem.from_uri(f"{re.sub('^s3[an]:', 's3:', folder)}/shards")


def _write_shard(
    batches: Batches, folder: str, tokenizer: SharedTokenizer, end_id: int
) -> Batches:
    batches = text_batches(batches, TOKENIZER_BATCH_BYTES)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"{shard_id:06d}-{uuid.uuid4().hex[:12]}.rec"
    file_system, shards_dir = _shards_folder(folder)
    file_system.create_dir(shards_dir)
    tokens_written = 0
    with file_system.open_output_stream(f"{shards_dir}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            ids, token_offsets = tokenizer.encoder.encode(batch["text"], end_id)
            sequences = (
                ids[start:stop] for start, stop in pairwise(token_offsets.tolist())
            )
            records = [
                frame_record(_serialize(*doc))
                for doc in zip(batch["doc_id"].to_pylist(), sequences)
            ]
            sizes = np.array([len(record) for record in records], np.int64)
            entries = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(records), shard_id, np.int32),
                "file": pa.repeat(file_name, len(records)),
                "offset": file.tell() + lengths_to_offsets(sizes)[:-1],
                "size": sizes,
                "n_tokens": np.diff(token_offsets),
                "start_in_shard": tokens_written + token_offsets[:-1],
            }
            file.write(b"".join(records))
            tokens_written += len(ids)
            yield pa.record_batch(entries)


def _fetch_records(batches: Batches, folder: str) -> Batches:
    file_system, shards_dir = _shards_folder(folder)

    def read_in_file_order(
        entries: pa.RecordBatch,
    ) -> Iterator[tuple[int, int | None, bytes]]:
        locations = zip(
            *(entries[name].to_pylist() for name in ("file", "offset", "size")),
            range(len(entries)),
        )
        for name, file_locations in groupby(
            sorted(locations), key=lambda location: location[0]
        ):
            with file_system.open_input_file(f"{shards_dir}/{name}") as file:
                for _, offset, size, row_index in file_locations:
                    try:
                        yield row_index, *_deserialize(
                            unframe_record(file.read_at(size, offset))
                        )
                    except CorruptRecordError as error:
                        raise CorruptRecordError(
                            f"The record at byte {offset} of {name} is damaged."
                        ) from error

    for batch in batches:
        for row_slice in even_slices(batch["size"].to_numpy(), BATCH_BYTES):
            _, doc_ids, ids = zip(*sorted(read_in_file_order(batch[row_slice])))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch["start"][row_slice],
                    "ids": pa.array(ids),
                }
            )
