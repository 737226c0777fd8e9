"""Profiling, validation and drift detection for feature tables."""

from collections.abc import Sequence
from itertools import combinations
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.numbers import all_finite, is_finite
from caseflow.operators import splits
from caseflow.operators.ordering import SplitWindow, sum_before, sum_overall
from caseflow.operators.quality import find_duplicate_ids
from caseflow.operators.quantiles import (
    compute_exact_percentiles,
    merge_salt,
    quantile_sketch,
    sketched_percentiles,
)
from caseflow.operators.splits import SPLITS, TRAIN, slot
from caseflow.schema import BIGINT, DOUBLE, FEATURE_NAMES, STRING, build_schema
from caseflow.scratch import materialize
from caseflow.sources.tables import from_records

PERCENTS = (10, 25, 50, 75, 90, 95, 99)

_VARIABLES = (*FEATURE_NAMES, "label")
_CORRELATION_SCHEMA = build_schema(
    variable_a=STRING, variable_b=STRING, n_rows=BIGINT, correlation=DOUBLE
)


def expand_feature_array(feature_rows: DataFrame) -> DataFrame:
    """Expand the feature array into one named column per feature."""
    return feature_rows.select(
        "case_id",
        *(slot(name).alias(name) for name in FEATURE_NAMES),
        "resolution_hours",
    )


def profile_features(feature_rows: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev, min, max and approximate percentiles of each variable's finite values."""
    names = ["resolution_hours", *FEATURE_NAMES]
    value = F.col("value")
    size = F.col("size")
    values = expand_feature_array(feature_rows).select(
        F.posexplode(F.array(*names)).alias("place", "value")
    )
    placeholder_rows = feature_rows.sparkSession.range(
        0, len(names), numPartitions=1
    ).select(F.col("id").cast("int"), F.lit(None))
    partial_stats = (
        values.where(is_finite(value))
        .union(placeholder_rows)
        .groupBy("place", merge_salt())
        .agg(
            F.count(value).alias("size"),
            F.avg(value).alias("part_mean"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            quantile_sketch(value),
        )
    )
    window = Window.partitionBy("place")
    mean = F.try_divide(
        F.sum(size * F.col("part_mean")).over(window), F.sum(size).over(window)
    )
    squared_deviations = F.sum(
        size * (F.col("variance") + (F.col("part_mean") - F.col("mean")) ** 2)
    )
    return (
        partial_stats.withColumn("mean", mean)
        .groupBy("place")
        .agg(
            F.get(F.lit(names), "place").alias("variable"),
            F.sum(size).alias("n_values"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(squared_deviations, F.sum(size) - 1)).alias("stddev"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *sketched_percentiles(PERCENTS),
        )
        .drop("place")
    )


def compute_target_percentiles(
    feature_rows: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute exact percentiles of the finite resolution times, in hours and in days."""
    hours = F.col("resolution_hours")
    percentiles = compute_exact_percentiles(
        feature_rows.where(is_finite(hours)), [], hours, percents
    )
    rows = (
        F.struct(F.lit(pct).alias("pct"), F.col(f"p{pct}").alias("quantile_hours"))
        for pct in percents
    )
    return percentiles.select(F.inline(F.array(*rows))).withColumn(
        "quantile_days", F.col("quantile_hours") / 24
    )


def validate_features(feature_rows: DataFrame) -> DataFrame:
    """Count the rows that fail each of the seven data quality checks a table should pass before training."""
    features = F.col("features")
    has_valid_calendar = (
        slot("hour_of_day").between(0, 23)
        & slot("day_of_week").between(1, 7)
        & slot("opened_month").between(1, 12)
    )
    checks = {
        "null_features": features.isNull(),
        "wrong_length": features.isNotNull() & (F.size(features) != len(FEATURE_NAMES)),
        "not_finite": features.isNotNull() & ~all_finite(features),
        "bad_calendar": splits.has_valid_features() & ~has_valid_calendar,
        "bad_target": ~splits.has_valid_target(),
        "null_id": F.col("case_id").isNull(),
    }
    duplicate_count = (
        find_duplicate_ids(feature_rows)
        .agg(F.coalesce(F.sum("copies"), F.lit(0)))
        .scalar()
    )
    counts = feature_rows.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(failed).alias(name) for name, failed in checks.items()),
    ).withColumn("repeated_id", duplicate_count)
    per_check = counts.unpivot("total_rows", None, "check_name", "failing_rows")
    return per_check.select("check_name", "failing_rows", "total_rows")


def _concat_features_and_label() -> Column:
    return F.concat("features", F.array("label"))


def compute_correlations(labelled: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations across the features and label; null if either variable is constant.

    The first pass computes the means and the second sums the products of deviations from them. This preserves
    precision for variables with a large mean and small variance, such as coordinates. The second pass yields one
    row of sums per variable, because Spark skips code generation for an aggregate wide enough to cover all pairs.
    """
    indexes = range(len(_VARIABLES))
    value = F.col("value")
    stats = sorted(
        labelled.select(
            F.posexplode(_concat_features_and_label()).alias("place", "value")
        )
        .groupBy("place")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(value).alias("mean"),
            (F.min(value) < F.max(value)).alias("varies"),
        )
        .collect()
    )
    comoments = {}
    if stats:
        values = [*map(slot, FEATURE_NAMES), F.col("label")]
        deviations = labelled.select(
            *((values[i] - stats[i].mean).alias(_VARIABLES[i]) for i in indexes)
        )
        sums = (
            deviations.select(
                "*", F.posexplode(F.array(*_VARIABLES)).alias("place", "value")
            )
            .groupBy("place")
            .agg(F.array(*(F.sum(value * F.col(name)) for name in _VARIABLES)))
        )
        comoments = dict(sums.collect())

    def compute_pearson(a: int, b: int) -> float | None:
        if not (stats and stats[a].varies and stats[b].varies):
            return None
        denominator = sqrt(comoments[a][a]) * sqrt(comoments[b][b])
        return (
            max(-1.0, min(1.0, comoments[a][b] / denominator)) if denominator else None
        )

    n_rows = stats[0].n_rows if stats else 0
    rows = (
        (_VARIABLES[a], _VARIABLES[b], n_rows, compute_pearson(a, b))
        for a, b in combinations(indexes, 2)
    )
    return from_records(
        labelled.sparkSession,
        (dict(zip(_CORRELATION_SCHEMA.names, row)) for row in rows),
        _CORRELATION_SCHEMA,
    )


def compute_drift(labelled: DataFrame) -> DataFrame:
    """Compare each later split with the training split by per-variable mean and exact Kolmogorov-Smirnov distance.

    Rows are first counted per value. The distance is the maximum absolute difference between the empirical
    CDFs built from those counts.
    """
    value = F.col("value")
    counts = materialize(
        labelled.select(
            "split_name",
            F.posexplode(_concat_features_and_label()).alias("place", "value"),
        )
        .groupBy("place", "value")
        .agg(*(F.count_if(F.col("split_name") == name).alias(name) for name in SPLITS))
    )
    cumulative_counts = SplitWindow.of(counts, ["place"], ["value"]).scan(
        **{f"{name}_below": sum_before(F.col(name)) for name in SPLITS},
        **{f"{name}_total": sum_overall(F.col(name)) for name in SPLITS},
    )

    def compute_ecdf(name: str) -> Column:
        return F.try_divide(f"{name}_below", f"{name}_total")

    def compute_mean(name: str) -> Column:
        return F.try_divide(F.sum(value * F.col(name)), F.sum(name))

    comparisons = (
        F.struct(
            F.lit(name).alias("split_name"),
            compute_mean(TRAIN).alias("train_mean"),
            compute_mean(name).alias("split_mean"),
            F.max(F.abs(compute_ecdf(TRAIN) - compute_ecdf(name))).alias("ks_distance"),
        )
        for name in SPLITS
        if name != TRAIN
    )
    return (
        cumulative_counts.rows.groupBy("place")
        .agg(F.array(*comparisons).alias("comparisons"))
        .select(
            F.get(F.lit(list(_VARIABLES)), "place").alias("variable"),
            F.inline("comparisons"),
        )
        .where(F.col("ks_distance").isNotNull())
    )
