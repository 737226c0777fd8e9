"""Reports whose partial aggregates stay small regardless of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.times import hours_to_close
from caseflow.operators.quantiles import (
    merge_salt,
    quantile_sketch,
    sketched_percentiles,
)

# 2^14 registers give a standard error of 0.8 percent, and near-exact counts at low cardinality.
_HLL_REGISTER_BITS = 14


def _add_all_years_rows(df: DataFrame) -> DataFrame:
    """Add a copy of each row with a null ``opened_year`` for the all-years rollup."""
    return df.withColumn("opened_year", F.explode(F.array("opened_year", F.lit(None))))


def estimate_resolution_percentiles(cases: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close per category, by year and across all years."""
    yearly_sketches = (
        cases.withColumn("hours", hours_to_close())
        .where(F.col("hours") > 0)
        .groupBy("category", F.year("opened").alias("opened_year"), merge_salt())
        .agg(F.count("*").alias("n_rows"), quantile_sketch(F.col("hours")))
    )
    return (
        _add_all_years_rows(yearly_sketches)
        .groupBy("category", "opened_year")
        .agg(F.sum("n_rows").alias("n_rows"), *sketched_percentiles((50, 90, 99)))
    )


def estimate_distinct_addresses(cases: DataFrame) -> DataFrame:
    """Estimate the distinct address count per neighborhood, by year and across all years.

    The all-years estimate merges the yearly HyperLogLog sketches. Addresses are hashed first because
    the sketch would skip empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("address"), _HLL_REGISTER_BITS)
    has_required_fields = (
        F.col("opened").isNotNull()
        & F.col("neighborhood").isNotNull()
        & F.col("address").isNotNull()
    )
    yearly_sketches = (
        cases.where(has_required_fields)
        .groupBy("neighborhood", F.year("opened").alias("opened_year"), merge_salt())
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    return (
        _add_all_years_rows(yearly_sketches)
        .groupBy("neighborhood", "opened_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
        )
    )


def find_frequent_addresses(cases: DataFrame, k: int = 1000) -> DataFrame:
    """Find heavy hitters: addresses that account for at least ``1 / k`` of the cases with an address.

    At most ``k`` addresses can reach that frequency, so only the top ``k`` counts and the grand total
    are kept after the aggregation. The counts are exact.
    """
    top_counts = (
        cases.where(F.col("address").isNotNull())
        .rollup("address")
        .agg(F.count("*").alias("estimated_rows"))
        .orderBy(F.desc("estimated_rows"))
        .limit(k + 1)
    )
    with_total = top_counts.withColumn(
        "total_rows", F.max("estimated_rows").over(Window.partitionBy())
    )
    is_frequent = F.col("estimated_rows") * k >= F.col("total_rows")
    return with_total.where(F.col("address").isNotNull() & is_frequent)
