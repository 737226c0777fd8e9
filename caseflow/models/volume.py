"""Forecast monthly case volume as each category's recent level times citywide seasonality and growth.

Seasonality and growth are estimated citywide, because most categories have too little data of their
own. The level uses only the most recent months, so it adapts to renamed and retired categories.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.workload import compute_monthly_volume
from caseflow.scratch import materialize

RECENT_MONTHS = 6
GROWTH_YEARS = 5


def forecast_year(
    cases: DataFrame, year: int, recent_months: int = RECENT_MONTHS
) -> DataFrame:
    """Forecast all twelve months of ``year`` for each category with history, using only earlier cases.

    Returns ``forecast_cases``, ``actual_cases`` and the baseline ``average_cases``: the mean for that
    calendar month over the prior years in which the category had cases in that month.
    """
    if not 1 <= recent_months <= 12:
        raise ValueError("The level must come from 1 to 12 months.")
    date_parts = {"opened_year": F.year("month_start"), "month": F.month("month_start")}
    volume_df = materialize(
        compute_monthly_volume(cases)
        .withColumns(date_parts)
        .where(F.col("opened_year") <= year)
    )
    total = F.col("total_cases")
    is_past = F.col("opened_year") < year
    is_recent = is_past & (F.col("month_no") >= year * 12 - recent_months)
    is_same_month = F.col("month") == F.col("opened_month")
    category_stats_df = (
        volume_df.withColumn("opened_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy("category", "opened_month")
        .agg(
            F.bool_or(is_past).alias("has_history"),
            F.sum(F.when(is_same_month & ~is_past, total).otherwise(0)).alias(
                "actual_cases"
            ),
            F.coalesce(F.avg(F.when(is_same_month & is_past, total)), F.lit(0.0)).alias(
                "average_cases"
            ),
            F.sum(F.when(is_recent, total).otherwise(0)).alias("recent_cases"),
        )
        .where("has_history")
    )
    factors_df = _city_factors(volume_df.where(is_past), year, recent_months)
    forecast = (F.col("recent_cases") * F.col("factor")).alias("forecast_cases")
    return category_stats_df.join(F.broadcast(factors_df), "opened_month").select(
        "category", "opened_month", "actual_cases", "average_cases", forecast
    )


def _city_factors(history_df: DataFrame, year: int, recent_months: int) -> DataFrame:
    """Compute the factor that scales recent case volume to a forecast for each month of ``year``.

    Only years with cases in all twelve months are used. Seasonality is a month's median share of its year,
    which is robust to outliers such as a storm. With no complete years, seasonality and growth are flat.
    """
    by_year = Window.partitionBy("opened_year")
    monthly_df = (
        history_df.groupBy("opened_year", F.col("month").alias("opened_month"))
        .agg(F.sum("total_cases").alias("cases"))
        .withColumns(
            {
                "year_cases": F.sum("cases").over(by_year),
                "n_months": F.count("*").over(by_year),
            }
        )
        .where(F.col("n_months") == 12)
    )
    recent_year = F.when(
        F.col("opened_year") >= year - GROWTH_YEARS, F.col("opened_year")
    )
    stats_df = monthly_df.groupBy("opened_month").agg(
        F.median(F.col("cases") / F.col("year_cases")).alias("season"),
        F.exp(F.regr_slope(F.log("year_cases"), recent_year)).alias("growth"),
    )
    calendar_df = history_df.sparkSession.range(1, 13, numPartitions=1).select(
        F.col("id").cast("int").alias("opened_month")
    )
    recent_share = F.sum(
        F.when(F.col("opened_month") > 12 - recent_months, F.col("season"))
    )
    factor = F.col("growth") * F.col("season") / recent_share.over(Window.partitionBy())
    return (
        calendar_df.join(stats_df, "opened_month", "left")
        .fillna(1.0)
        .select("opened_month", factor.alias("factor"))
    )
