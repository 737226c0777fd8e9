"""Test how Arrow batches are sliced, grouped and sized before they are passed to kernels."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.llm import tasks


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 80))
def test_even_slices_cover_each_row_once_and_respect_size_limit(sizes, max_size):
    chunks = [
        sizes[row_slice]
        for row_slice in tasks.even_slices(np.array(sizes, int), max_size)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= max_size for chunk in chunks)


def test_key_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [
        pa.concat_batches(group)["key"].to_pylist()
        for group in tasks.group_batches_by_key(batches, "key")
    ] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]


def test_map_partitions_limits_batch_bytes_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 40, 1, 1).select(
        F.repeat(F.lit("x"), 10**6).alias("text")
    )
    assert (
        tasks.map_partitions(texts_df, get_batch_sizes, "size long")
        .agg(F.max("size"))
        .first()[0]
        < 8 * 10**6
    )
