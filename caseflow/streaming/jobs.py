"""Entry points for the streaming jobs.

Given an ``interval``, a job runs until stopped. Otherwise it processes the available data and exits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.training.scoring import Scorer
from caseflow.schema import FEED_KEYS
from caseflow.sources.files import require_disjoint_paths
from caseflow.sources.tables import Table
from caseflow.streaming.base import StreamJob
from caseflow.streaming.events import (
    DistinctVersionsStream,
    ScoreStream,
    StatusChangeStream,
)
from caseflow.streaming.ingest import IngestStream
from caseflow.streaming.outcomes import PredictionOutcomeStream
from caseflow.streaming.reports import HourlyActivityStream, NeighborhoodReportStream


def _run(job: StreamJob, source: Table, interval: str | None) -> DataFrame:
    require_disjoint_paths(job.spark, source.path, job.folder)
    job.start(source, interval).awaitTermination()
    return job.result()


def ingest(
    spark: SparkSession,
    landing: Table,
    store: Table,
    output: str,
    interval: str | None = None,
    keys: Mapping[str, str] = FEED_KEYS,
) -> DataFrame:
    """Upsert feed lines into the store as they arrive, without overwriting newer data."""
    return _run(IngestStream(spark, output, store, keys), landing, interval)


def distinct_versions(
    spark: SparkSession, updates: Table, output: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate updates, emitting each version of a case exactly once."""
    return _run(DistinctVersionsStream(spark, output), updates, interval)


def status_changes(
    spark: SparkSession, updates: Table, output: str, interval: str | None = None
) -> DataFrame:
    """Emit an event whenever an update closes, reopens or reassigns a case."""
    return _run(StatusChangeStream(spark, output), updates, interval)


def neighborhood_report(
    spark: SparkSession,
    updates: Table,
    archive: Table,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally refresh the neighborhood report as updates arrive."""
    return _run(NeighborhoodReportStream(spark, output, archive), updates, interval)


def hourly_activity(
    spark: SparkSession, updates: Table, output: str, interval: str | None = None
) -> DataFrame:
    """Count the cases updated, opened and closed per category and hour."""
    return _run(HourlyActivityStream(spark, output), updates, interval)


def scores(
    spark: SparkSession,
    updates: Table,
    indexes: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Predict hours to close for open cases as their updates arrive."""
    return _run(
        ScoreStream(spark, output, Scorer.load(spark, indexes, model)),
        updates,
        interval,
    )


def prediction_outcomes(
    spark: SparkSession,
    updates: Table,
    indexes: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Compare each case's first prediction with its actual time to close and publish error metrics."""
    return _run(
        PredictionOutcomeStream(spark, output, Scorer.load(spark, indexes, model)),
        updates,
        interval,
    )
