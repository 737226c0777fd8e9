"""Skew-safe ordering and window operations that never send a large group to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caseflow.operators.skew import HotKeys, find_hot_keys
from caseflow.scratch import materialize
from caseflow.session import SHUFFLE_PARTITIONS_SETTING

_BUCKET_COLUMN = "_piece"
_UNSPLIT_BUCKET = -1


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` with nulls first. Each task emits at most one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must leave no ties between distinct rows.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _BUCKET_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    sizes = partitioned.groupBy(_BUCKET_COLUMN).agg(
        F.count("*").alias("size"), F.min(output_col).alias("first")
    )
    offset = (
        _sum_before(F.col("size"), Window.orderBy(_BUCKET_COLUMN)) - F.col("first") + 1
    )
    partition_offsets = sizes.select(_BUCKET_COLUMN, offset.alias("_shift"))
    with_offsets = partitioned.join(F.broadcast(partition_offsets), _BUCKET_COLUMN)
    return with_offsets.select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


class Scan(NamedTuple):
    """A window computation that can be evaluated per bucket and then merged.

    ``over`` evaluates it over a window, ``summarise`` aggregates a bucket to one value given the rows' sort
    keys, and ``merge`` combines the result within a bucket with the result over the bucket summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(_preceding_frame(window)), F.lit(0))


def _sum_overall(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def lag(value: Column) -> Scan:
    """Build a scan for ``value`` in the key's previous row. Wrap nullable values in a struct."""
    return Scan(
        value, lambda col, window: F.lag(col).over(window), F.max_by, F.coalesce
    )


def lead(value: Column) -> Scan:
    """Build a scan for ``value`` in the key's next row. Wrap nullable values in a struct."""
    return Scan(
        value, lambda col, window: F.lead(col).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum of ``value`` over the key's preceding rows (null for the first row)."""
    return Scan(
        value,
        lambda col, window: F.max(col).over(_preceding_frame(window)),
        lambda col, _: F.max(col),
        F.greatest,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over the key's preceding rows (0 for the first row)."""
    return Scan(
        value,
        _sum_before,
        lambda col, _: F.sum(col),
        lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def sum_overall(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over all rows of the key."""
    return Scan(
        value,
        _sum_overall,
        lambda col, _: F.sum(col),
        lambda local, total: F.coalesce(total, local),
    )


@dataclass(frozen=True)
class SplitWindow:
    """A skew-safe window over each key's rows in ascending order (nulls first).

    Non-skewed keys use a regular window. Hot keys are range-partitioned into buckets that are
    windowed independently, and state is shared between them through one summary row per bucket.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_cut: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "SplitWindow":
        """Create a window over ``df``, which is read more than once. ``order_by`` must be unique within a key."""
        hot_keys = find_hot_keys(df, keys)
        if hot_keys and hot_keys.has_more:
            # There are too many hot keys to list, so range-partition all rows.
            hot_keys = HotKeys(
                F.lit(True), int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
            )
        if hot_keys:
            partitioned = df.where(hot_keys.contains).repartitionByRange(
                hot_keys.pieces, *keys, *order_by
            )
            bucketed = materialize(
                partitioned.withColumn(_BUCKET_COLUMN, F.spark_partition_id())
            )
            df = (
                df.where(~hot_keys.contains)
                .withColumn(_BUCKET_COLUMN, F.lit(_UNSPLIT_BUCKET))
                .unionByName(bucketed)
            )
        return cls(df, tuple(keys), tuple(order_by), hot_keys is not None)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added by scans."""
        return self._rows.drop(_BUCKET_COLUMN)

    def where(self, condition: Column) -> "SplitWindow":
        """Filter rows by ``condition``. Subsequent scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> "SplitWindow":
        """Add one column per scan. Successive scans share one shuffle."""
        partition_keys = (*self._keys, _BUCKET_COLUMN) if self._is_cut else self._keys
        window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        if self._is_cut:
            merged = {
                name: scan.merge(F.col(name), F.col("_carried")[name])
                for name, scan in scans.items()
            }
            df = (
                df.withColumn("_group", F.struct(*partition_keys))
                .join(F.broadcast(self._carried(scans)), "_group", "left")
                .withColumns(merged)
                .drop("_group", "_carried")
            )
        return replace(self, _rows=df)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each bucket's carry-over from its key's other buckets (at most two rows per partition boundary)."""
        sort_key = F.struct(*self._order)
        summaries = (
            self._rows.where(F.col(_BUCKET_COLUMN) != _UNSPLIT_BUCKET)
            .groupBy(*self._keys, _BUCKET_COLUMN)
            .agg(
                *(
                    scan.summarise(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self._keys).orderBy(_BUCKET_COLUMN)
        carried = F.struct(
            *(
                scan.over(F.col(name), summary_window).alias(name)
                for name, scan in scans.items()
            )
        )
        n_buckets = (
            F.count("*").over(Window.partitionBy(*self._keys)).alias("_n_pieces")
        )
        per_bucket = summaries.select(
            F.struct(*self._keys, _BUCKET_COLUMN).alias("_group"),
            carried.alias("_carried"),
            n_buckets,
        )
        return per_bucket.where(F.col("_n_pieces") > 1).drop("_n_pieces")
