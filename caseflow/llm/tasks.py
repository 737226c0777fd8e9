"""Helpers for running vectorized kernels on size-bounded Arrow batches in Spark tasks."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import caseflow
from caseflow.llm.arrays import lengths_to_offsets, run_offsets
from caseflow.scratch import new_scratch_path
from caseflow.sources.files import write_bytes

# Kernels need tens of bytes of memory per byte of text.
BATCH_BYTES = 2 * 1024**2

Batches = Iterator[pa.RecordBatch]

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = "6000000"
_ARCHIVE_NAME = "caseflow-kernels.zip"
_SHIP_LOCK = threading.Lock()


def map_partitions(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches."""

    def apply_kernel(batches: Batches) -> Batches:
        yield from kernel(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches with about ``batch_bytes`` in their ``text`` column."""
    return map_partitions(
        df, lambda batches: map(kernel, text_batches(batches, batch_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a kernel that takes texts, plus any extra arrays, and returns one value per text."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = _text_slices(columns[0], BATCH_BYTES)
        results = pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )
        _release_memory()
        return results

    _prepare_session(spark)
    return F.arrow_udf(apply_kernel, result_type)


def text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each has at most ``batch_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _text_slices(batch["text"], batch_bytes)
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Batches]:
    """Group consecutive rows by an integer ``key``. Consume each group's batches before advancing to the next."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from (
                (keys[start], batch[start:stop])
                for start, stop in pairwise(run_offsets(keys).tolist())
            )

    return (
        (sub_batch for _, sub_batch in group)
        for _, group in groupby(split_by_key(), key=lambda item: item[0])
    )


def even_slices(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into slices of similar total size, each at most ``max_size`` excluding its last row."""
    offsets = lengths_to_offsets(sizes)
    total_size = max(1, int(offsets[-1]))
    slice_offsets = run_offsets(
        offsets[:-1] * math.ceil(total_size / max_size) // total_size
    )
    return [slice(start, stop) for start, stop in pairwise(slice_offsets.tolist())]


def _text_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    return even_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def _release_memory() -> None:
    """Release unused memory. Workers are reused across tasks and would otherwise retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Prepare a session to run kernels, limiting Arrow batches to a few megabytes unless already configured."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            return
        package_dir = Path(caseflow.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
