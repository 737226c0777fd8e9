"""Append-only streams derived from case updates: distinct versions, status changes and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseflow import schema
from caseflow.functions.digests import hash_columns
from caseflow.operators import history, upsert
from caseflow.operators.ordering import get_last_per_key
from caseflow.plans.training.scoring import Scorer
from caseflow.schema import BIGINT, CASE_FIELDS, DOUBLE, STRING, TIMESTAMP, build_schema
from caseflow.scratch import materialize
from caseflow.sources.layered import IndexedTable
from caseflow.sources.tables import from_records, load
from caseflow.streaming.base import (
    StreamJob,
    append_to_folder,
    deduplicate_by_key,
    upsert_each_batch,
)


class DistinctVersionsStream(StreamJob):
    """Appends each version of a case to ``versions`` once, dropping duplicates from overlapping pulls.

    A version is a distinct combination of all case fields. Only its SHA-256 digest is kept in state.
    """

    arrivals_schema = schema.UPDATES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hashed_df = upsert.drop_null_case_ids(stream_df).withColumn(
            "digest", hash_columns(schema.CASE)
        )
        versions_df = deduplicate_by_key(hashed_df, ["digest"], "update_id")
        return append_to_folder(
            versions_df.select(*CASE_FIELDS), f"{self.folder}/versions"
        )

    def result(self) -> DataFrame:
        return load(self.spark, f"{self.folder}/versions", schema.CASE)


class StatusChangeStream(StreamJob):
    """Appends an event to ``events`` whenever an update closes, reopens or reassigns a case.

    Updates must arrive in ``update_id`` order. Stale updates (no newer than an earlier one) are ignored. State
    is kept in a table of each case's latest version, so even a single case's updates can be split across tasks.
    """

    arrivals_schema = schema.UPDATES
    _STATE = build_schema(
        case_id=BIGINT, updated=TIMESTAMP, closed=TIMESTAMP, responsible_agency=STRING
    )
    _EVENTS = build_schema(
        update_id=BIGINT,
        change_type=STRING,
        case_id=BIGINT,
        changed_at=TIMESTAMP,
        from_agency=STRING,
        to_agency=STRING,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.last_fresh = IndexedTable(
            from_records(spark, [], self._STATE), f"{folder}/last_fresh"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        updates_df = history.filter_valid_versions(stream_df).select(
            "update_id", *self._STATE.names
        )
        return upsert_each_batch(updates_df, self.last_fresh, self._emit_events)

    def result(self) -> DataFrame:
        last_batch_id = self.last_fresh.last_layer()
        if last_batch_id < 0:
            return from_records(self.spark, [], self._EVENTS)
        events_df = load(
            self.spark,
            f"{self.folder}/events",
            schema.extend_schema(self._EVENTS, batch=BIGINT),
        )
        return events_df.where(F.col("batch") <= last_batch_id).drop("batch")

    def _emit_events(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        updates_df = materialize(updates_df)
        state_df = self.last_fresh.rows_of(
            materialize(updates_df.select("case_id").distinct())
        )
        # Versions from the state table have a null update_id, so they sort before the batch's updates.
        versions_df = updates_df.unionByName(
            materialize(state_df), allowMissingColumns=True
        )
        fresh_df = materialize(history.drop_stale_versions(versions_df, ["update_id"]))
        history.detect_status_changes(fresh_df).write.mode("overwrite").parquet(
            f"{self.folder}/events/batch={batch_id}"
        )
        return get_last_per_key(
            fresh_df.select(*self._STATE.names), ["case_id"], ["updated"]
        )


class ScoreStream(StreamJob):
    """Predicts hours to close for each update that leaves its case open and appends the result to ``scores``."""

    arrivals_schema = schema.UPDATES
    _KEPT = build_schema(update_id=BIGINT, case_id=BIGINT, category=STRING)

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self.scorer = scorer

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return append_to_folder(
            self.scorer.score_open(stream_df, self._KEPT.names), f"{self.folder}/scores"
        )

    def result(self) -> DataFrame:
        return load(
            self.spark,
            f"{self.folder}/scores",
            schema.extend_schema(self._KEPT, predicted_hours=DOUBLE),
        )
