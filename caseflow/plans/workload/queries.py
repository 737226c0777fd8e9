"""Backlog, queue and demand queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caseflow.models import volume
from caseflow.operators import history, workload
from caseflow.plans.training.jobs import forecast_closings
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import get_archive_table, read_archive, read_updates

BACKLOG_MOMENT = dt.datetime(2026, 1, 1)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, closed and still-open cases per category."""
    return workload.daily_backlog(read_archive(spark, data_dir))


def backlog_aging(
    spark: SparkSession, data_dir: str, moment: dt.datetime = BACKLOG_MOMENT
) -> DataFrame:
    """Summarize each agency's open cases by age as of ``moment``."""
    return workload.backlog_aging(read_archive(spark, data_dir), moment)


def backlog_closing_chances(
    spark: SparkSession,
    data_dir: str,
    moment: dt.datetime = BACKLOG_MOMENT,
    horizon_days: int = 30,
) -> DataFrame:
    """Return each open case's probability of closing within the horizon given its age, and the actual outcome."""
    return forecast_closings(
        spark,
        get_archive_table(data_dir),
        new_scratch_path(spark, "closings"),
        moment,
        horizon_days,
    )


def overdue_open_cases(
    spark: SparkSession,
    data_dir: str,
    moment: dt.datetime = BACKLOG_MOMENT,
    percent: int = 90,
) -> DataFrame:
    """List open cases for follow-up whose age exceeds the given percentile of their category's resolution time."""
    return workload.find_overdue_cases(read_archive(spark, data_dir), moment, percent)


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case handoffs between agencies to identify misrouted requests."""
    return history.count_agency_handoffs(
        read_archive(spark, data_dir), read_updates(spark, data_dir)
    )


def agency_queue_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agency's queue length and throughput at the time each case was opened."""
    return workload.compute_queue_at_opening(read_archive(spark, data_dir))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly volume with the prior year, the trailing 12 months and citywide volume."""
    return workload.compute_monthly_trend(read_archive(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize case volume and resolution time by channel and by weekday and hour of opening."""
    return workload.summarize_by_weekday_hour(read_archive(spark, data_dir))


def volume_spikes(
    spark: SparkSession,
    data_dir: str,
    usual_days: int = 28,
    factor: float = 3.0,
    min_rows: int = 3,
) -> DataFrame:
    """Detect days on which a neighborhood's case volume was well above its baseline."""
    return workload.volume_spikes(
        read_archive(spark, data_dir), usual_days, factor, min_rows
    )


def time_to_close_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's survival curve (share of cases still open by day), including unclosed cases."""
    return workload.estimate_survival(read_archive(spark, data_dir))


def repeat_report_episodes(
    spark: SparkSession, data_dir: str, gap_hours: float = 168.0
) -> DataFrame:
    """Sessionize repeat cases by category and address to identify issues that persist after a case is closed."""
    return workload.sessionize_repeat_cases(read_archive(spark, data_dir), gap_hours)


def monthly_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast monthly volume per category for ``year`` from prior years, with their average as a baseline."""
    return volume.forecast_year(read_archive(spark, data_dir), year)
