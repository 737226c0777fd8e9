"""Selective joins that avoid shuffling the unmatched majority of a large table.

The other side is broadcast if it is small enough. Otherwise a Bloom filter of its keys is broadcast,
at about a tenth of the size. The filter has no false negatives and a false positive rate of about 1%,
and only rows that pass it go into the exact shuffle join.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.skew import get_broadcast_threshold, can_broadcast, join_lookup
from caseflow.scratch import materialize
from caseflow.sources.tables import quoted

# Maximum Bloom filter size in bytes. If unset, disabling broadcasts also disables the filter.
MAX_FILTER_BYTES_SETTING = "spark.caseflow.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 160 * 1024**2

# The Bloom filter is stored as a table of blocks. A key sets one bit in each 64-bit word of its block.
_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
_BLOCK_BYTES = 80
_KEYS_PER_BLOCK = 48
# A block with this many keys still rejects two thirds of non-matching rows.
_MAX_KEYS_PER_BLOCK = 128


class Split(NamedTuple):
    """A DataFrame split into rows that satisfy a key predicate (``inside``) and the rest (``outside``)."""

    inside: DataFrame
    outside: DataFrame


def split_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    *,
    small: bool | None = None,
    both_parts: bool = False,
    set_aside: bool = False,
) -> Split:
    """Split ``df`` into matched and unmatched rows, joining on all columns of ``keys_df``. Nulls never match.

    ``keys_df`` is read more than once. ``small`` accepts a precomputed ``can_broadcast`` result. Set
    ``both_parts`` if both outputs will be read, to run the shuffle join eagerly and only once. ``set_aside``
    materializes the rows that pass the Bloom filter before the join, so hot key detection doesn't rescan ``df``.
    """
    if small is None:
        small = can_broadcast(keys_df)
    if small:
        return Split(
            *(
                df.join(F.broadcast(keys_df), keys_df.columns, how)
                for how in ("semi", "anti")
            )
        )
    distinct_keys = keys_df.distinct().withColumn("_listed", F.lit(True))
    bloom_split = _try_bloom_split(df, distinct_keys.drop("_listed"))
    if bloom_split and set_aside:
        bloom_split = Split(materialize(bloom_split.inside), bloom_split.outside)
    joined = join_lookup(
        bloom_split.inside if bloom_split else df,
        distinct_keys,
        keys_df.columns,
        small=False,
    )
    if bloom_split and both_parts:
        joined = materialize(joined)
    is_matched = F.col("_listed").isNotNull()
    matched, unmatched = (
        joined.where(condition).drop("_listed")
        for condition in (is_matched, ~is_matched)
    )
    return Split(
        matched,
        unmatched.unionByName(bloom_split.outside) if bloom_split else unmatched,
    )


def join_sparse(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a materialized or saved ``lookup`` that has few rows per key and no match for most of ``df``."""
    if can_broadcast(lookup):
        return join_lookup(df, lookup, keys, small=True)
    bloom_split = _try_bloom_split(df, lookup.select(*keys))
    if bloom_split is None:
        return join_lookup(df, lookup, keys, small=False)
    return join_lookup(bloom_split.inside, lookup, keys, small=False).unionByName(
        bloom_split.outside, allowMissingColumns=True
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that may match ``keys_df``, without shuffling ``df``. The result can include false positives."""
    bloom_split = _try_bloom_split(df, keys_df)
    return bloom_split.inside if bloom_split else df


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame, n_keys: int) -> Split:
    """Split ``df`` without shuffling it, using a Bloom filter of ``keys_df`` sized for ``n_keys``."""
    n_blocks = max(1, math.ceil(n_keys / _KEYS_PER_BLOCK))
    hashes = {
        "_block": F.pmod(F.xxhash64(*keys_df.columns), n_blocks),
        "_bits": F.xxhash64(F.lit(1), *keys_df.columns),
    }
    masks = {
        word: F.expr(f"1L << int((_bits >>> {6 * i}) & 63)")
        for i, word in enumerate(_WORD_COLUMNS)
    }
    blocks = materialize(
        keys_df.withColumns(hashes)
        .groupBy("_block")
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    probed = df.withColumns(hashes).join(F.broadcast(blocks), "_block", "left")
    might_match = reduce(
        operator.and_,
        (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()),
    ).eqNullSafe(True)
    return Split(
        *(
            probed.where(condition).select(*map(quoted, df.columns))
            for condition in (might_match, ~might_match)
        )
    )


def _try_bloom_split(df: DataFrame, keys_df: DataFrame) -> Split | None:
    """Split ``df`` by a Bloom filter of ``keys_df``, or return None if no usable filter fits the size limit."""
    spark = df.sparkSession
    default_max_bytes = (
        DEFAULT_MAX_FILTER_BYTES if get_broadcast_threshold(spark) >= 0 else 0
    )
    max_blocks = (
        int(spark.conf.get(MAX_FILTER_BYTES_SETTING, str(default_max_bytes)))
        // _BLOCK_BYTES
    )
    # Key types must match because equal values of different types hash differently.
    if max_blocks == 0 or df.select(*keys_df.columns).dtypes != keys_df.dtypes:
        return None
    n_keys = keys_df.count()
    if n_keys > max_blocks * _MAX_KEYS_PER_BLOCK:
        return None
    return split_by_bloom_filter(df, keys_df, min(n_keys, max_blocks * _KEYS_PER_BLOCK))
