"""Estimate the probability that an open case closes within a horizon, given its current age.

This is a piecewise-constant hazard model: the rate in each age bin is the number of closings divided by the
exposure time. Open cases are right-censored, so they add exposure but no closing and do not bias the estimate.
Category rates are shrunk toward the citywide rates, and agency rates within a category toward the category's.
Recent cases get higher weights, because the share of cases that never close drifts over the years.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.numbers import integer_divide
from caseflow.functions.times import timestamp_ntz_literal, whole_seconds
from caseflow.operators.skew import join_lookup
from caseflow.scratch import materialize

# Lower bounds of the age bins in minutes: 0, one hour, then roughly doubling up to ten years.
_AGE_BIN_STARTS = (0, *(round(60 * 1.82**power) for power in range(20)))
# Prior strength: the number of closings at which a group's own data has the same weight as the prior rate.
_PRIOR_CLOSINGS = 8
_HALF_LIFE_DAYS = 365


def estimate_closing_probabilities(
    cases: DataFrame, as_of: dt.datetime, horizon_days: int
) -> DataFrame:
    """Return each row open at ``as_of`` with its probability of closing within the horizon and the actual outcome.

    The probability (``chance``) uses only events before ``as_of``, to avoid leakage.
    """
    cutoff = timestamp_ntz_literal(as_of)
    deadline = timestamp_ntz_literal(as_of + dt.timedelta(days=horizon_days))
    history_df = (
        cases.where(F.col("opened") < cutoff)
        .withColumns(
            {
                "until": F.least("closed", cutoff),
                "group": F.struct("category", "responsible_agency"),
            }
        )
        .withColumn(
            "minutes",
            F.greatest(
                integer_divide(whole_seconds("until") - whole_seconds("opened"), 60),
                F.lit(0),
            ),
        )
        .withColumn(
            "weight", F.pow(0.5, F.datediff(cutoff, "opened") / _HALF_LIFE_DAYS)
        )
    )
    age = F.col("minutes")
    bins = range(len(_AGE_BIN_STARTS))
    age_at_deadline = age + horizon_days * 24 * 60
    hazard = sum(
        F.col("rates")[i]
        * (_exposure_minutes(i, age_at_deadline) - _exposure_minutes(i, age))
        for i in bins
    )
    open_df = history_df.where(F.col("until") == cutoff).select(
        "record_id", "group", "opened", "closed", "minutes"
    )
    return join_lookup(
        open_df,
        _estimate_hazard_rates(history_df, is_closed=F.col("until") < cutoff),
        ["group"],
    ).select(
        "record_id",
        "group.responsible_agency",
        F.datediff(cutoff, "opened").alias("age_days"),
        (F.col("closed") < deadline).eqNullSafe(True).alias("closed_in_time"),
        (1 - F.exp(-hazard)).alias("chance"),
    )


def expected_closings(probabilities_df: DataFrame) -> DataFrame:
    """Aggregate open cases and their expected and actual closings within the horizon, per agency."""
    return probabilities_df.groupBy("responsible_agency").agg(
        F.count("*").alias("open_cases"),
        F.sum("chance").alias("expected_closings"),
        F.count_if("closed_in_time").alias("actual_closings"),
    )


def _exposure_minutes(bin_idx: int, age: Column) -> Column:
    """Return the minutes that a case of the given age has spent in an age bin."""
    capped_age = (
        F.least(age, F.lit(_AGE_BIN_STARTS[bin_idx + 1]))
        if bin_idx + 1 < len(_AGE_BIN_STARTS)
        else age
    )
    return F.greatest(capped_age - _AGE_BIN_STARTS[bin_idx], F.lit(0))


def _estimate_hazard_rates(history_df: DataFrame, is_closed: Column) -> DataFrame:
    """Estimate the hazard rate (closings per minute) in each age bin, per ``group``."""
    age = F.col("minutes")
    bins = range(len(_AGE_BIN_STARTS))
    last_bin = sum((age >= start).cast("int") for start in _AGE_BIN_STARTS[1:])
    weight = F.col("weight")
    weighted_closings = (
        F.when(is_closed & (F.col("last_span") == i), weight).otherwise(0) for i in bins
    )
    totals_df = materialize(
        history_df.withColumn("last_span", last_bin)
        .groupBy("group")
        .agg(
            F.array(*map(F.sum, weighted_closings)).alias("closings"),
            F.array(*(F.sum(weight * _exposure_minutes(i, age)) for i in bins)).alias(
                "waited"
            ),
        )
    )
    closings = F.col("closings")
    exposure = F.col("waited")
    city_rates = totals_df.agg(
        *(F.sum(closings[i]) / (F.sum(exposure[i]) + 1) for i in bins)
    ).first()
    by_category = Window.partitionBy("group.category")

    def smoothed_rate(bin_idx: int) -> Column:
        observed = (closings[bin_idx], exposure[bin_idx])
        category_rate = _shrink_to_prior(
            F.lit(city_rates[bin_idx] or 0.0),
            [F.sum(c).over(by_category) for c in observed],
        )
        return _shrink_to_prior(category_rate, observed)

    return materialize(
        totals_df.select("group", F.array(*map(smoothed_rate, bins)).alias("rates"))
    )


def _shrink_to_prior(prior_rate: Column, observed: Sequence[Column]) -> Column:
    closings, exposure = observed
    return (
        prior_rate
        * (closings + _PRIOR_CLOSINGS)
        / (prior_rate * exposure + _PRIOR_CLOSINGS)
    )
