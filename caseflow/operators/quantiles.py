"""Exact and approximate percentiles that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.numbers import integer_divide
from caseflow.operators.ordering import SplitWindow, sum_before, sum_overall
from caseflow.scratch import materialize

# The KLL sketch is exact up to this many values. Beyond that, its rank error is about 0.01 percent.
_SKETCH_SIZE = 8192
_MERGE_GROUPS = 256


def merge_salt() -> Column:
    """Return a salt key for two-stage sketch aggregation, so that no task merges sketches from every other task."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def quantile_sketch(value: Column) -> Column:
    """Aggregate a double column into a bounded-size KLL sketch named ``sketch``."""
    return F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch")


def sketched_percentiles(percents: Sequence[int]) -> list[Column]:
    """Build ``p<percent>`` aggregates over a group's ``sketch`` rows. Each is an observed value, or null if empty."""
    merged = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    ranks = F.lit([percent / 100 for percent in percents])
    quantiles = F.when(
        F.kll_sketch_get_n_double(merged) > 0,
        F.kll_sketch_get_quantile_double(merged, ranks),
    )
    return [
        F.get(quantiles, i).alias(f"p{percent}") for i, percent in enumerate(percents)
    ]


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percents: Sequence[int]
) -> DataFrame:
    """Compute ``n_rows`` and a ``p<percent>`` column for each exact percentile of the non-null values, per key.

    Percentiles between two values are linearly interpolated. Spark's built-in ``percentile`` collects a
    group's values in a single task, whereas this keeps the counting and ranking distributed.
    """
    counts = materialize(
        df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("n_rows"))
    )
    weight = F.when(F.col("value").isNotNull(), F.col("n_rows")).otherwise(0)
    ranked = SplitWindow.of(counts, keys, ["value"]).scan(
        rank=sum_before(weight), n_values=sum_overall(weight)
    )
    return ranked.rows.groupBy(*keys).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(
            _interpolate_percentile(percent).alias(f"p{percent}")
            for percent in percents
        ),
    )


def _interpolate_percentile(percent: int) -> Column:
    scaled_rank = (F.col("n_values") - 1) * percent
    lower, upper = (
        F.max(
            F.when(
                F.col("rank") <= integer_divide(scaled_rank + offset, 100),
                F.col("value"),
            )
        )
        for offset in (0, 99)
    )
    return lower + (upper - lower) * (F.max(scaled_rank) % 100 / 100)
