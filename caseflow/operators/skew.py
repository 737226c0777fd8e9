"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows.

Size and skew estimates never affect results: they only choose between equivalent query plans.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from caseflow.session import SHUFFLE_PARTITIONS_SETTING
from caseflow.sources.tables import quoted

# A key with more rows than this is split across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.caseflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_STREAM_SALT_BUCKETS = 16
_WORD_BYTES = 8


class HotKeys(NamedTuple):
    """A predicate matching hot keys, the number of buckets to split their rows into, and whether more may exist."""

    contains: Column
    pieces: int
    has_more: bool = False


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from a sample of ``rows``. Null is treated as a regular key.

    A streaming DataFrame can't be sampled up front, so every key is treated as hot.
    """
    conf = rows.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    max_buckets = int(conf.get(SHUFFLE_PARTITIONS_SETTING))
    if rows.isStreaming:
        return HotKeys(F.lit(True), min(_STREAM_SALT_BUCKETS, max_buckets))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(F.lit(0), *keys)
    hot_keys = (
        rows.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .agg((F.count("*") / fraction).alias("n_rows"))
        .where(F.col("n_rows") > threshold)
        .orderBy(F.desc("n_rows"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    n_buckets = math.ceil(sum(key.n_rows for key in hot_keys) / threshold)
    return HotKeys(
        contains=key_hash.isin([key.key_hash for key in hot_keys]),
        pieces=min(n_buckets, max_buckets),
        has_more=len(hot_keys) == _MAX_HOT_KEYS,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the columns in ``schema``."""
    return F.expr(f"coalesce(sum({_build_size_sql('', schema)}), 0)")


def can_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether its estimated size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return (
        threshold >= 0
        and table.agg(estimate_total_bytes(table.schema)).first()[0] <= threshold
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    small: bool | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` that has few rows per key.

    A small lookup is broadcast. Otherwise both sides are shuffled, with hot keys salted across
    multiple tasks and their lookup rows replicated for each salt value. Estimating the lookup's size scans
    it, so pass a materialized or saved one. ``small`` accepts a precomputed ``can_broadcast`` result.
    """
    keys = list(keys)
    if small is None:
        small = can_broadcast(lookup)
    if small:
        return rows.join(F.broadcast(lookup), keys, how)
    # Without the hint, Spark might still broadcast a side whose size it underestimates.
    lookup = lookup.hint("merge")
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    n_buckets = F.when(hot_keys.contains, hot_keys.pieces).otherwise(1)
    # Hash the partition ID too, so that exact duplicates don't all go to the same task.
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.hash(F.spark_partition_id(), *map(quoted, rows.columns)), n_buckets),
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _build_size_sql(path: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size in bytes of the value at ``path``."""
    if isinstance(data_type, StructType):
        prefix = f"{path}." if path else ""
        size_sql = " + ".join(
            _build_size_sql(f"{prefix}`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"coalesce(octet_length({path}), 0)"
    elif isinstance(data_type, (ArrayType, MapType)):
        size_sql = (
            f"coalesce(octet_length(to_json({path})) + {_WORD_BYTES} * size({path}), 0)"
        )
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + {size_sql}"
