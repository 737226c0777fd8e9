"""Map categories and request types to canonical labels across spelling variants and renames.

Spelling variants differ only in letter case, punctuation, spacing or Unicode form. Renames are detected
from usage, not text similarity: one label stops appearing just as another replaces it. Time is measured
in cumulative citywide cases rather than days, so that growth and storm spikes aren't mistaken for change.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.ordering import get_last_per_key
from caseflow.operators.skew import can_broadcast, join_lookup
from caseflow.schema import STRING, UNKNOWN, build_schema
from caseflow.scratch import materialize

# Maps each label column to its context column, which indicates the kind of work a label covers.
CONTEXT_COLUMNS = {"category": "request_type", "request_type": "category"}
LABEL_MAP_SCHEMA = build_schema(
    column_name=STRING, label=STRING, harmonized_label=STRING
)

# Fraction of a label's rows trimmed as outliers from each end of its lifetime.
_OUTLIER_SHARE = 0.01
# Minimum odds against two unrelated labels in a context following each other by chance.
_MIN_ODDS = 50
_MAX_RATE_CHANGE = 6
_MAX_MISSED_ROWS = 5
# Most recent fraction of a label's rows, used to determine its current punctuation.
_RECENT_SHARE = 0.05


def build_label_map(cases: DataFrame) -> DataFrame:
    """Map each ``label`` in both columns to its ``harmonized_label``, with a ``reason`` and usage statistics.

    The reason is 'unchanged', 'respelled' (to the current spelling), 'renamed' (to the latest
    name) or 'placeholder' (text without letters or digits, which becomes 'Unknown').
    """
    usage = materialize(
        cases.groupBy(*CONTEXT_COLUMNS, F.to_date("opened").alias("day")).agg(
            F.count("*").alias("n_rows")
        )
    )
    spellings = materialize(_build_spelling_map(usage))
    renames = _resolve_rename_chains(
        materialize(
            _detect_renames(
                apply_label_map(usage, spellings), _compute_cumulative_counts(usage)
            )
        )
    )
    canonical = F.col("harmonized_label")
    renamed = F.col("new")
    reason = (
        F.when(renamed.isNotNull(), "renamed")
        .when(canonical == F.col("label"), "unchanged")
        .when(_normalize_punctuation(F.col("label")) == "", "placeholder")
        .otherwise("respelled")
    )
    return (
        spellings.withColumn("old", canonical)
        .join(renames, ["column_name", "old"], "left")
        .select(
            "column_name",
            "label",
            F.coalesce(renamed, canonical).alias("harmonized_label"),
            reason.alias("reason"),
            "n_rows",
            "first_opened",
            "last_opened",
        )
    )


def apply_label_map(cases: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace categories and request types using a materialized or saved ``label_map``, keeping unmapped labels."""
    label_map = label_map.select(*LABEL_MAP_SCHEMA.names)
    use_broadcast = can_broadcast(label_map)
    harmonized = cases
    for name in CONTEXT_COLUMNS:
        lookup = label_map.where(F.col("column_name") == name).select(
            F.col("label").alias(name), "harmonized_label"
        )
        joined = join_lookup(harmonized, lookup, [name], small=use_broadcast)
        harmonized = joined.withColumn(
            name, F.coalesce("harmonized_label", name)
        ).select(*cases.columns)
    return harmonized


def _normalize_punctuation(label: Column) -> Column:
    return F.trim(F.regexp_replace(label, r"[^\p{L}\p{M}\p{N}]+", " "))


def _unpivot_labels(usage: DataFrame) -> DataFrame:
    """Unpivot usage counts to one row per label column, with ``column_name``, ``label`` and ``context``."""
    structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("label"),
            F.col(context).alias("context"),
        )
        for name, context in CONTEXT_COLUMNS.items()
    )
    return usage.select(F.inline(F.array(*structs)), "day", "n_rows").where(
        F.col("label").isNotNull()
    )


def _build_spelling_map(usage: DataFrame) -> DataFrame:
    """Map each label to its currently used punctuation variant, in that variant's most common case and Unicode form."""
    n_rows = F.col("n_rows")
    normalized = F.collate(_normalize_punctuation(F.col("label")), "UNICODE_CI")
    label_window = Window.partitionBy("column_name", normalized)
    punctuation_window = Window.partitionBy(
        "column_name", normalized, F.collate(F.trim("label"), "UNICODE_CI")
    )
    running_total = F.sum(n_rows).over(label_window.orderBy("day"))
    labels = (
        _unpivot_labels(usage)
        .groupBy("column_name", "label", "day")
        .agg(F.sum(n_rows).alias("n_rows"))
        .withColumn(
            "is_recent",
            running_total > (1 - _RECENT_SHARE) * F.sum(n_rows).over(label_window),
        )
        .groupBy("column_name", "label")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(F.col("is_recent"), n_rows).otherwise(0)).alias("recent_rows"),
            F.min("day").alias("first_opened"),
            F.max("day").alias("last_opened"),
        )
        .withColumn("recent_rows", F.sum("recent_rows").over(punctuation_window))
    )
    preferred = F.min_by(
        F.trim("label"), F.struct(-F.col("recent_rows"), -n_rows, "label")
    )
    canonical = F.when(normalized.isin("", UNKNOWN), UNKNOWN).otherwise(
        preferred.over(label_window)
    )
    return labels.withColumn("harmonized_label", canonical)


def _compute_cumulative_counts(usage: DataFrame) -> DataFrame:
    """Return the cumulative citywide case count at the start (``day_start``) and end (``day_end``) of each day."""
    daily_counts = (
        usage.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    running_total = F.sum("n_rows").over(Window.orderBy("day"))
    return daily_counts.select(
        "day",
        (running_total - F.col("n_rows")).alias("day_start"),
        running_total.alias("day_end"),
    )


def _compute_label_lifetimes(
    usage: DataFrame, cumulative_counts: DataFrame
) -> DataFrame:
    """Return ``shared_rows`` per label and context, and the label's overall lifetime (``life``) in cumulative cases."""
    label_keys = ["column_name", "label"]
    n_rows = F.col("n_rows")
    dated = _unpivot_labels(usage).where(
        F.col("day").isNotNull() & (F.col("label") != UNKNOWN)
    )
    running_total = F.sum(n_rows).over(Window.partitionBy(*label_keys).orderBy("day"))
    total = F.sum(n_rows).over(Window.partitionBy(*label_keys))
    is_inlier = (running_total > total * _OUTLIER_SHARE) & (
        running_total - n_rows < total * (1 - _OUTLIER_SHARE)
    )
    lifetime = F.struct(
        "label",
        F.sum(n_rows).alias("n_rows"),
        F.min(F.when(F.col("is_regular"), F.col("day_start"))).alias("start"),
        F.max(F.when(F.col("is_regular"), F.col("day_end"))).alias("end"),
    )
    lifetimes = (
        dated.groupBy(*label_keys, "day")
        .agg(F.sum(n_rows).alias("n_rows"))
        .join(cumulative_counts, "day")
        .withColumn("is_regular", is_inlier)
        .groupBy(*label_keys)
        .agg(lifetime.alias("life"))
    )
    by_context = dated.where(F.col("context") != UNKNOWN).groupBy(
        *label_keys, "context"
    )
    return by_context.agg(F.sum(n_rows).alias("shared_rows")).join(
        lifetimes, label_keys
    )


def _detect_renames(usage: DataFrame, cumulative_counts: DataFrame) -> DataFrame:
    """Return ``(old, new)`` rename pairs.

    Within a context, a label's only candidate predecessor is the last label to end before it starts.
    """
    context_window = Window.partitionBy("column_name", "context")
    boundaries = F.posexplode(F.array("life.start", "life.end")).alias(
        "is_end", "moment"
    )
    predecessor = F.last(F.when(F.col("is_end") == 1, F.col("life")), ignorenulls=True)
    candidates = (
        _compute_label_lifetimes(usage, cumulative_counts)
        .withColumn("rivals", F.count("*").over(context_window))
        .select("*", boundaries)
        .withColumn(
            "old",
            predecessor.over(
                context_window.orderBy(
                    "moment", F.desc("is_end"), "life.n_rows", "label"
                )
            ),
        )
        .where((F.col("is_end") == 0) & F.col("old").isNotNull())
        .groupBy("column_name", "old", F.col("life").alias("new"))
        .agg(
            F.sum("shared_rows").alias("inherited_rows"),
            F.max("rivals").alias("rivals"),
        )
    )
    pairs = candidates.where(_is_successor(F.col("old"), F.col("new"))).withColumns(
        {"old": F.col("old.label"), "new": F.col("new.label")}
    )
    return get_last_per_key(
        pairs, ["column_name", "old"], ["inherited_rows", "new"]
    ).select("column_name", "old", "new")


def _is_successor(old: Column, new: Column) -> Column:
    """Check whether ``new`` replaces ``old``: shared contexts, no long gap and a similar usage rate."""
    old_spacing, new_spacing = (
        (lifetime["end"] - lifetime["start"]) / lifetime["n_rows"]
        for lifetime in (old, new)
    )
    trim_tolerance = 2 * _OUTLIER_SHARE * (new["end"] - old["start"])
    # n + m rows have at least ((n + m) / m) ^ m interleavings, only one of which puts all old rows first.
    min_rows = F.least(old["n_rows"], new["n_rows"])
    log_odds = min_rows * F.log((old["n_rows"] + new["n_rows"]) / min_rows) - 2 * F.log(
        "rivals"
    )
    return (
        (2 * F.col("inherited_rows") >= new["n_rows"])
        & (log_odds >= math.log(_MIN_ODDS))
        & (
            new["start"] - old["end"]
            <= trim_tolerance + _MAX_MISSED_ROWS * (old_spacing + new_spacing)
        )
        & (F.abs(F.log(new_spacing / old_spacing)) <= math.log(_MAX_RATE_CHANGE))
    )


def _resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Resolve transitive renames to the final label. Renames only go forward in time, so the loop terminates."""
    while True:
        next_renames = renames.select(
            "column_name", F.col("old").alias("new"), F.col("new").alias("newer")
        )
        joined = renames.join(next_renames, ["column_name", "new"], "left")
        if joined.where(F.col("newer").isNotNull()).isEmpty():
            return renames
        renames = materialize(
            joined.select("column_name", "old", F.coalesce("newer", "new").alias("new"))
        )
