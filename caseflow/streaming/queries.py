"""Streaming queries that replay a data folder's feed or updates in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.parsing import parse_times
from caseflow.plans.training.scoring import Scorer
from caseflow.schema import CASE_FIELDS, CASE_TIME_COLUMNS
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import (
    get_archive_table,
    read_archive,
    read_feed,
    read_updates,
    get_store_table,
)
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


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    return job.replay(
        read_updates(job.spark, data_dir), "update_id", Table(f"{job.folder}/landing")
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the store and return its documents with parsed timestamps and feed line IDs."""
    job = IngestStream(
        spark, new_scratch_path(spark, "ingest-stream"), get_store_table(data_dir)
    )
    documents = job.replay(
        read_feed(spark, data_dir), "line_id", Table(f"{job.folder}/landing", "json")
    )
    return parse_times(documents, CASE_TIME_COLUMNS).select(*CASE_FIELDS, "line_id")


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case version exactly once, dropping duplicates from overlapping pulls."""
    return _replay_updates(
        DistinctVersionsStream(spark, new_scratch_path(spark, "version-stream")),
        data_dir,
    )


def stream_neighborhood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhood report after streaming updates that open, close, reopen and move cases."""
    job = NeighborhoodReportStream(
        spark, new_scratch_path(spark, "report-stream"), get_archive_table(data_dir)
    )
    return _replay_updates(job, data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases updated, opened and closed in the stream, by category and hour."""
    return _replay_updates(
        HourlyActivityStream(spark, new_scratch_path(spark, "activity-stream")),
        data_dir,
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each streamed update that closes, reopens or reassigns a case."""
    return _replay_updates(
        StatusChangeStream(spark, new_scratch_path(spark, "change-stream")), data_dir
    )


def stream_score_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time in hours for each streamed update of an open case."""
    folder = new_scratch_path(spark, "score-stream")
    scorer = Scorer.train(read_archive(spark, data_dir), f"{folder}/scorer")
    return _replay_updates(ScoreStream(spark, folder, scorer), data_dir)


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each streamed case's first prediction with its actual resolution time for model monitoring."""
    folder = new_scratch_path(spark, "outcome-stream")
    scorer = Scorer.train(read_archive(spark, data_dir), f"{folder}/scorer")
    return _replay_updates(PredictionOutcomeStream(spark, folder, scorer), data_dir)
