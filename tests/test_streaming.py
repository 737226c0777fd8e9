"""Tests for streaming jobs under varying batch boundaries, out-of-order arrival and mid-commit failures."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.models.forest import ForestSettings
from caseflow.operators.parsing import parse_times
from caseflow.plans.training.scoring import Scorer
from caseflow.session import SHUFFLE_PARTITIONS_SETTING
from caseflow.sources import layered
from caseflow.sources.data_folder import (
    get_archive_table,
    read_archive,
    read_feed,
    read_updates,
    get_store_table,
)
from caseflow.sources.tables import Table
from caseflow.streaming import queries
from caseflow.streaming.events import (
    DistinctVersionsStream,
    ScoreStream,
    StatusChangeStream,
)
from caseflow.streaming.ingest import IngestStream
from caseflow.streaming.outcomes import PredictionOutcomeStream
from caseflow.streaming.reports import HourlyActivityStream, NeighborhoodReportStream
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_json,
    settings,
    stopping_at,
)


def split_into_unordered_batches(df, sequence_col):
    return [
        df.where(F.pmod(F.xxhash64(sequence_col), F.lit(3)) == batch_id)
        for batch_id in range(3)
    ]


def delete_last_commit(job):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


def run_with_restarts(make_job, batches, folder, has_layers=True):
    """Process the batches with a new job instance per run, injecting failures around the second batch."""
    landing = Table(f"{folder}/landing")
    for batch_id, batch_df in enumerate(batches):
        landing.append(batch_df)
        if batch_id == 1 and has_layers:
            with stopping_at(layered, "write_json"):
                make_job().catch_up(landing)
        make_job().catch_up(landing)
        if batch_id == 1:
            delete_last_commit(make_job())
    return make_job().result()


def test_ingest_is_independent_of_arrival_order(spark, awkward_dir, tmp_path):
    feed_df = read_feed(spark, awkward_dir)
    batches = split_into_unordered_batches(feed_df, "line_id")
    store = get_store_table(awkward_dir)
    documents_df = run_with_restarts(
        lambda: IngestStream(spark, str(tmp_path), store), batches, tmp_path
    )
    typed_df = parse_times(documents_df, schema.CASE_TIME_COLUMNS).select(
        *schema.CASE_FIELDS, "line_id"
    )
    assert_matches_reference_sql(typed_df, queries.stream_ingest, awkward_dir)
    classified_df = spark.read.parquet(f"{tmp_path}/lines")
    assert_same_rows(classified_df.select(*feed_df.columns), feed_df)
    reasons = {
        row.reason for row in classified_df.where("verdict = 'quarantined'").collect()
    }
    assert reasons == {"not_object", "missing_id", "bad_id", "bad_updated"}


def test_versions_are_deduplicated_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    batches = split_into_unordered_batches(
        read_updates(spark, awkward_dir), "update_id"
    )
    versions_df = run_with_restarts(
        lambda: DistinctVersionsStream(spark, str(tmp_path)),
        batches,
        tmp_path,
        has_layers=False,
    )
    assert_matches_reference_sql(
        versions_df, queries.stream_distinct_versions, awkward_dir
    )


def test_local_stream_uses_one_state_partition_per_core_unless_configured(
    spark, awkward_dir, tmp_path
):
    landing = Table(f"{tmp_path}/landing")
    landing.append(read_updates(spark, awkward_dir))

    def run_and_count_state_partitions(folder):
        DistinctVersionsStream(spark, str(folder)).catch_up(landing)
        return len(list(folder.glob("progress/state/0/[0-9]*")))

    with settings(spark, {SHUFFLE_PARTITIONS_SETTING: "3"}):
        assert run_and_count_state_partitions(tmp_path / "told") == 3
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        assert (
            run_and_count_state_partitions(tmp_path / "untold")
            == spark.sparkContext.defaultParallelism
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None


def test_neighborhood_report_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    batches = split_into_unordered_batches(
        read_updates(spark, awkward_dir), "update_id"
    )
    archive = get_archive_table(awkward_dir)
    report_df = run_with_restarts(
        lambda: NeighborhoodReportStream(spark, str(tmp_path), archive),
        batches,
        tmp_path,
    )
    assert_matches_reference_sql(
        report_df, queries.stream_neighborhood_report, awkward_dir
    )
    assert sorted(path.name for path in (tmp_path / "report").iterdir()) == [
        "batch=0",
        "batch=1",
        "batch=2",
    ]


def test_hourly_counts_are_corrected_by_late_rows(spark, awkward_dir, tmp_path):
    batches = split_into_unordered_batches(
        read_updates(spark, awkward_dir), "update_id"
    )
    hourly_df = run_with_restarts(
        lambda: HourlyActivityStream(spark, str(tmp_path)), batches, tmp_path
    )
    assert_matches_reference_sql(hourly_df, queries.stream_hourly_activity, awkward_dir)


def test_status_changes_are_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    updates_df = read_updates(spark, awkward_dir)
    ids = sorted(row.update_id for row in updates_df.collect())
    batches = [
        updates_df.where(F.col("update_id").isin(chunk))
        for chunk in (ids[:9], ids[9:200], [], ids[200:])
    ]
    events_df = run_with_restarts(
        lambda: StatusChangeStream(spark, str(tmp_path)), batches, tmp_path
    )
    assert_matches_reference_sql(events_df, queries.stream_status_changes, awkward_dir)


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path, either_plan):
    forest_settings = ForestSettings(n_trees=3, max_depth=4)
    scorer = Scorer.train(
        read_archive(spark, awkward_dir), f"{tmp_path}/scorer", forest_settings
    )
    updates_df = read_updates(spark, awkward_dir)
    batches = split_into_unordered_batches(updates_df, "update_id")
    scores_df = run_with_restarts(
        lambda: ScoreStream(spark, str(tmp_path), scorer),
        batches,
        tmp_path,
        has_layers=False,
    )
    assert_same_rows(
        scores_df, scorer.score_open(updates_df, ["update_id", "case_id", "category"])
    )
    assert (
        scores_df.where("predicted_hours > 0").count()
        == updates_df.where("opened IS NOT NULL AND closed IS NULL").count()
    )


def test_first_prediction_joins_latest_outcome_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    scorer = Scorer.train(
        read_archive(spark, awkward_dir), f"{tmp_path}/scorer", ForestSettings(3, 4)
    )
    updates_df = read_updates(spark, awkward_dir)
    predictions = dict(scorer.score_open(updates_df, ["update_id"]).collect())
    first_scored_ids = {}
    latest_updates = {}
    for update in (
        updates_df.dropna(subset=["case_id", "updated"])
        .orderBy("updated", "update_id")
        .toArrow()
        .to_pylist()
    ):
        latest_updates[update["case_id"]] = update
        if update["update_id"] in predictions:
            first_scored_ids.setdefault(update["case_id"], update["update_id"])

    batches = split_into_unordered_batches(updates_df, "update_id")
    rows = run_with_restarts(
        lambda: PredictionOutcomeStream(spark, str(tmp_path), scorer), batches, tmp_path
    ).collect()
    assert sorted((row.case_id, row.scored_update_id) for row in rows) == sorted(
        first_scored_ids.items()
    )
    for row in rows:
        opened, closed = (
            latest_updates[row.case_id][name] for name in ("opened", "closed")
        )
        seconds = (
            opened
            and closed
            and (
                closed.replace(microsecond=0) - opened.replace(microsecond=0)
            ).total_seconds()
        )
        hours = seconds / 3600 if seconds and seconds > 0 else None
        assert (row.last_update_id, row.actual_hours) == (
            latest_updates[row.case_id]["update_id"],
            hours,
        )
        assert row.predicted_hours == predictions[row.scored_update_id]
        assert row.log_error == pytest.approx(
            hours and math.log((1 + row.predicted_hours) / (1 + min(hours, 8760)))
        )
    errors = [row.log_error for row in rows if row.actual_hours]
    metrics = read_json(tmp_path / "metrics/2.json")
    assert (metrics["with_outcome"], metrics["without_outcome"]) == (
        len(errors),
        len(rows) - len(errors),
    )
    assert (metrics["rmse"] ** 2, metrics["mae"]) == pytest.approx(
        (np.square(errors).mean(), np.abs(errors).mean())
    )
