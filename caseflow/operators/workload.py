"""Backlog, queue length and demand patterns over time.

Window functions run over daily, weekly or monthly counts, so partition size is bounded by the date range rather
than by a category's or agency's case volume. Finer-grained orderings use ``SplitWindow`` or time slots.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.numbers import integer_divide
from caseflow.functions.times import (
    MICROS_PER_HOUR,
    days_to_close,
    hours_to_close,
    micros,
    timestamp_ntz_literal,
)
from caseflow.operators.ordering import SplitWindow, get_last_per_key, sum_before
from caseflow.operators.quality import find_duplicate_ids
from caseflow.operators.quantiles import compute_exact_percentiles
from caseflow.operators.skew import find_hot_keys, join_lookup
from caseflow.operators.sparse_joins import split_by_keys
from caseflow.schema import PLACEHOLDER_ADDRESSES, UNKNOWN
from caseflow.scratch import materialize

HOURS_PER_WEEK = 168
SURVIVAL_DAYS = (0, 1, 7, 30, 90, 365)

# Four weeks, a day, an hour, a minute and a microsecond. Each divides the previous size, so slots never overlap.
_SLOT_SIZES_MICROS = (
    4 * HOURS_PER_WEEK * MICROS_PER_HOUR,
    24 * MICROS_PER_HOUR,
    MICROS_PER_HOUR,
    MICROS_PER_HOUR // 60,
    1,
)


def _filter_valid_times(cases: DataFrame) -> DataFrame:
    """Keep cases where ``opened`` is set and ``closed`` is either null or not before it."""
    opened, closed = F.col("opened"), F.col("closed")
    return cases.where(opened.isNotNull() & (closed.isNull() | (closed >= opened)))


def _filter_open_at(cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keep cases that were opened but not closed before ``as_of``."""
    cutoff = timestamp_ntz_literal(as_of)
    return cases.where(
        (F.col("opened") < cutoff)
        & (F.col("closed").isNull() | (F.col("closed") >= cutoff))
    )


def daily_backlog(cases: DataFrame) -> DataFrame:
    """Compute cases opened, cases closed and end-of-day backlog per category, for each day with activity."""
    events = F.posexplode(F.array(F.to_date("opened"), F.to_date("closed"))).alias(
        "is_closing", "case_date"
    )
    daily_counts = (
        _filter_valid_times(cases)
        .select("category", events)
        .where(F.col("case_date").isNotNull())
        .groupBy("category", "case_date")
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened_cases"),
            F.sum("is_closing").alias("closed_cases"),
        )
    )
    running_window = Window.partitionBy("category").orderBy("case_date")
    return daily_counts.withColumn(
        "backlog",
        F.sum(F.col("opened_cases") - F.col("closed_cases")).over(running_window),
    )


def backlog_aging(cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Summarize each agency's open cases at ``as_of`` by age in calendar days."""
    age = F.col("age")
    age_counts = (
        _filter_open_at(cases, as_of)
        .groupBy(
            "responsible_agency",
            F.datediff(timestamp_ntz_literal(as_of), "opened").alias("age"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    age_buckets = {
        "within_week": age <= 7,
        "within_month": age.between(8, 30),
        "within_year": age.between(31, 365),
        "older": age > 365,
    }
    return age_counts.groupBy("responsible_agency").agg(
        F.sum("n_rows").alias("open_cases"),
        *(
            F.sum(F.when(condition, F.col("n_rows")).otherwise(0)).alias(name)
            for name, condition in age_buckets.items()
        ),
        F.percentile(age, 0.5, F.col("n_rows")).alias("median_days"),
        F.max(age).alias("oldest_days"),
    )


def find_overdue_cases(
    cases: DataFrame, as_of: dt.datetime, percentile: int = 90
) -> DataFrame:
    """Find cases open at ``as_of`` whose age exceeds the given ``percentile`` of days to close in their category.

    The threshold, ``usual_days``, uses only cases closed before ``as_of``; categories with none are skipped. Null is
    a regular category. Cases are deduplicated to their latest version, and each row without a case ID counts once.
    """
    columns = ("record_id", "case_id", "responsible_agency", "category")
    versions = cases.select(*columns, "opened", "closed", "updated")
    duplicates, unique = split_by_keys(
        versions, materialize(find_duplicate_ids(versions).select("case_id"))
    )
    latest = unique.unionByName(
        materialize(get_last_per_key(duplicates, ["case_id"], ["updated", "record_id"]))
    )
    latest = latest.withColumn("group", F.struct("category"))
    thresholds = materialize(
        _filter_valid_times(latest)
        .where(F.col("closed") < timestamp_ntz_literal(as_of))
        .groupBy("group", days_to_close().alias("days"))
        .agg(F.count("*").alias("n_rows"))
        .groupBy("group")
        .agg(
            F.round(F.percentile("days", percentile / 100, F.col("n_rows")), 2).alias(
                "usual_days"
            )
        )
    )
    open_cases = _filter_open_at(latest, as_of).withColumn(
        "waited_days", F.datediff(timestamp_ntz_literal(as_of), "opened")
    )
    with_threshold = join_lookup(
        open_cases.select(*columns, "waited_days", "group"),
        thresholds,
        ["group"],
        "inner",
    )
    return with_threshold.where(F.col("waited_days") > F.col("usual_days")).drop(
        "group"
    )


def _assign_time_slots(events: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Bucket each key's events into time slots, replacing ``instant`` with ``slot`` and the ``offset`` within it.

    A slot is identified by its start time. Hot slots are subdivided, down to one microsecond if needed.
    Return the events and a predicate that is true for slots covering a single timestamp.
    """

    def assign_slots(df: DataFrame, width: Column) -> DataFrame:
        offset = F.pmod("instant", width)
        return df.withColumns(
            {"width": width, "slot": F.col("instant") - offset, "offset": offset}
        )

    events = assign_slots(events, F.lit(_SLOT_SIZES_MICROS[0]))
    for next_width in _SLOT_SIZES_MICROS[1:]:
        hot_keys = find_hot_keys(events, [key, "slot"])
        if hot_keys is None:
            return events.drop("instant"), F.lit(False)
        events = assign_slots(
            events,
            F.when(hot_keys.contains | F.lit(hot_keys.has_more), next_width).otherwise(
                F.col("width")
            ),
        )
    return events.drop("instant"), F.col("width") == 1


def compute_queue_at_opening(
    cases: DataFrame, lookback_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """For each case, compute its agency's queue length at opening and closures in the prior ``lookback_hours``.

    To avoid a self-join, each case emits up to three events that change two counters, which are
    computed as running sums per agency. The events are shuffled once, by time slot, and state from
    earlier slots is carried forward as one row of totals per slot.
    """
    agency_col = "responsible_agency"
    intervals = materialize(
        _filter_valid_times(cases)
        .where(F.col(agency_col).isNotNull())
        .select(
            "record_id",
            agency_col,
            micros("opened").alias("instant"),
            micros("closed").alias("end"),
        )
    )
    start, end = F.col("instant"), F.col("end")
    is_queued = (~start.eqNullSafe(end)).cast("int")

    def build_event(event_time: Column, **overrides: Column | int) -> Column:
        values = {"record_id": None, "joins": 0, "leaves": 0, "recent": 0} | overrides
        return F.struct(
            event_time.alias("instant"),
            *(F.lit(value).alias(name) for name, value in values.items()),
        )

    events = F.array(
        build_event(start, record_id=F.col("record_id"), joins=is_queued),
        build_event(end, leaves=is_queued, recent=1),
        build_event(end + lookback_hours * MICROS_PER_HOUR, recent=-1),
    )
    slotted, is_single_timestamp = _assign_time_slots(
        intervals.select(agency_col, F.inline(events)).dropna(subset=["instant"]),
        agency_col,
    )
    slot_keys = [agency_col, "slot"]
    is_opening = F.col("recent") == 0

    sums = (F.sum(name).alias(name) for name in ("joins", "leaves", "recent"))
    slot_totals = materialize(
        slotted.groupBy(*slot_keys).agg(
            F.bool_or(is_opening).alias("has_openings"), *sums
        )
    )
    running_totals = SplitWindow.of(slot_totals, [agency_col], ["slot"]).scan(
        queue_before=sum_before(F.col("joins") - F.col("leaves")),
        recent_before=sum_before(F.col("recent")),
    )
    slot_start_totals = running_totals.rows.where("has_openings").select(
        *slot_keys, "queue_before", "recent_before", "leaves"
    )

    running_window = Window.partitionBy(*slot_keys).orderBy("offset")
    preceding_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    deltas = {
        "queue_change": F.coalesce(F.sum("joins").over(preceding_window), F.lit(0))
        - F.sum("leaves").over(running_window),
        "recent_change": F.sum("recent").over(preceding_window),
    }
    ordered = (
        slotted.where(~is_single_timestamp)
        .withColumns(deltas)
        .where(is_opening)
        .select(*slot_keys, "record_id", *deltas)
    )
    # Single-timestamp slots need no ordering. Their totals suffice, so their rows needn't be shuffled to one task.
    simultaneous = slotted.where(is_single_timestamp & is_opening).select(
        *slot_keys, "record_id"
    )
    openings = ordered.unionByName(simultaneous, allowMissingColumns=True)
    return join_lookup(
        openings, slot_start_totals, slot_keys, "inner", small=False
    ).select(
        "record_id",
        agency_col,
        (F.col("queue_before") + F.coalesce("queue_change", -F.col("leaves"))).alias(
            "queue_length"
        ),
        (F.col("recent_before") + F.coalesce("recent_change", F.lit(0))).alias(
            "closed_last_week"
        ),
    )


def compute_monthly_volume(cases: DataFrame) -> DataFrame:
    """Count cases with a non-null ID per category and month. ``month_no`` counts months from January of year 0."""
    return (
        cases.where(F.col("opened").isNotNull() & F.col("case_id").isNotNull())
        .groupBy("category", F.trunc(F.to_date("opened"), "month").alias("month_start"))
        .agg(F.count("*").alias("total_cases"))
        .withColumn("month_no", F.year("month_start") * 12 + F.month("month_start") - 1)
    )


def compute_monthly_trend(cases: DataFrame) -> DataFrame:
    """Compute monthly volume per category with year-over-year ratio, trailing 12-month total and citywide share."""
    total = F.col("total_cases")
    month_window = Window.partitionBy("category").orderBy("month_no")
    prior_year_cases = F.sum(total).over(month_window.rangeBetween(-12, -12))
    return compute_monthly_volume(cases).select(
        "category",
        "month_start",
        total,
        F.coalesce(prior_year_cases, F.lit(0)).alias("prior_year_cases"),
        (total / prior_year_cases).alias("year_ratio"),
        F.sum(total)
        .over(month_window.rangeBetween(-11, 0))
        .alias("trailing_year_cases"),
        (total / F.sum(total).over(Window.partitionBy("month_no"))).alias(
            "month_share"
        ),
    )


def summarize_by_weekday_hour(cases: DataFrame) -> DataFrame:
    """Compute cases opened and exact median hours to close per reporting channel, weekday and hour."""
    group_cols = ["source", "day_of_week", "hour_of_day"]
    with_time_parts = cases.where(F.col("opened").isNotNull()).select(
        F.coalesce("source", F.lit(UNKNOWN)).alias("source"),
        F.dayofweek("opened").alias("day_of_week"),
        F.hour("opened").alias("hour_of_day"),
        hours_to_close().alias("hours"),
    )
    medians = compute_exact_percentiles(
        with_time_parts, group_cols, F.when(F.col("hours") > 0, F.col("hours")), [50]
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))
    return medians.select(
        *group_cols,
        "n_rows",
        share.alias("source_share"),
        F.col("p50").alias("median_hours"),
    )


def volume_spikes(
    cases: DataFrame, lookback_days: int = 28, factor: float = 3, min_rows: int = 3
) -> DataFrame:
    """Find days when a neighborhood's volume exceeded ``factor`` times its mean over the prior ``lookback_days``."""
    daily_counts = (
        cases.where(F.col("opened").isNotNull() & F.col("neighborhood").isNotNull())
        .groupBy("neighborhood", F.to_date("opened").alias("case_date"))
        .agg(F.count("*").alias("n_rows"))
    )
    lookback_window = (
        Window.partitionBy("neighborhood")
        .orderBy(F.unix_date("case_date"))
        .rangeBetween(-lookback_days, -1)
    )
    n_rows = F.col("n_rows")
    rows_before = F.col("rows_before")
    return (
        daily_counts.withColumn(
            "rows_before", F.coalesce(F.sum(n_rows).over(lookback_window), F.lit(0))
        )
        .where((n_rows >= min_rows) & (n_rows * lookback_days > rows_before * factor))
        .select(
            "neighborhood",
            "case_date",
            n_rows,
            (rows_before / lookback_days).alias("usual_rows"),
        )
    )


def estimate_survival(
    cases: DataFrame, horizon_days: Sequence[int] = SURVIVAL_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of cases still open at each horizon, per category.

    Open cases are right-censored at the last day on which any case was opened or closed.
    """
    valid_cases = _filter_valid_times(cases)
    censoring_time = valid_cases.agg(F.max(F.coalesce("closed", "opened"))).scalar()
    duration = F.col("duration")
    duration_counts = (
        valid_cases.withColumn(
            "duration", F.datediff(F.coalesce("closed", censoring_time), "opened")
        )
        .groupBy("category", "duration")
        .agg(F.count("*").alias("n_rows"), F.count("closed").alias("closings"))
    )
    n_at_risk = F.sum("n_rows").over(
        Window.partitionBy("category").orderBy(duration.desc())
    )
    horizon = F.col("after_days")
    return (
        duration_counts.withColumn("stays_open", 1 - F.col("closings") / n_at_risk)
        .withColumn("after_days", F.explode(F.lit(list(horizon_days))))
        .groupBy("category", "after_days")
        .agg(
            F.sum(F.when(duration >= horizon, F.col("n_rows")).otherwise(0)).alias(
                "at_risk"
            ),
            F.product(
                F.when(duration <= horizon, F.col("stays_open")).otherwise(1.0)
            ).alias("open_share"),
        )
    )


def sessionize_repeat_cases(
    cases: DataFrame, gap_hours: float = HOURS_PER_WEEK
) -> DataFrame:
    """Find sessions of two or more cases with the same address and category and gaps of at most ``gap_hours``.

    Cases are bucketed into time slots as wide as the gap. Rows in a slot always belong to the same session,
    so the sessionization window processes one row per slot rather than one per case.
    """
    gap_micros = round(gap_hours * MICROS_PER_HOUR)
    if gap_micros <= 0:
        raise ValueError("The gap between episodes must be positive.")
    group_cols = ["address", "category"]
    slotted = (
        cases.dropna(subset=["case_id", "opened", *group_cols])
        .where(~F.col("address").isin(*PLACEHOLDER_ADDRESSES))
        .withColumn("slot", integer_divide(micros("opened"), gap_micros))
    )
    slot_stats = slotted.groupBy(*group_cols, "slot").agg(
        F.min("opened").alias("first_opened"),
        F.max("opened").alias("last_opened"),
        F.max("closed").alias("last_closed"),
        F.min("case_id").alias("lowest_id"),
        F.max("case_id").alias("highest_id"),
    )
    slot_window = Window.partitionBy(*group_cols).orderBy("slot")
    session_window = Window.partitionBy(*group_cols, "first_opened")
    idle_micros = micros("first_opened") - F.lag(micros("last_opened")).over(
        slot_window
    )
    repeat_session_slots = materialize(
        slot_stats.withColumn(
            "first_opened",
            F.when(
                idle_micros.isNull() | (idle_micros > gap_micros), F.col("first_opened")
            ),
        )
        .withColumn("first_opened", F.max("first_opened").over(slot_window))
        .withColumns(
            {
                name: F.max(name).over(session_window)
                for name in ("last_opened", "last_closed", "highest_id")
            }
            | {"lowest_id": F.min("lowest_id").over(session_window)}
        )
        .where(F.col("lowest_id") < F.col("highest_id"))
        .drop("lowest_id", "highest_id")
    )
    return (
        join_lookup(
            slotted.select(*group_cols, "slot", "case_id"),
            repeat_session_slots,
            [*group_cols, "slot"],
            "inner",
        )
        .groupBy(*group_cols, "first_opened", "last_opened", "last_closed")
        .agg(F.count_distinct("case_id").alias("n_cases"))
        .select(*group_cols, "first_opened", "last_opened", "n_cases", "last_closed")
    )
