"""Streaming ingestion of feed lines into the store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseflow import schema
from caseflow.operators import feed, upsert
from caseflow.operators.parsing import parse_time_column
from caseflow.plans.ingest.jobs import route_lines
from caseflow.scratch import materialize
from caseflow.sources.layered import IndexedTable
from caseflow.sources.tables import Table
from caseflow.streaming.base import StreamJob, upsert_each_batch


class IngestStream(StreamJob):
    """Upserts feed lines as they arrive, however late, without overwriting more recently updated documents.

    Changes are stored as layers on top of ``store``, so each batch writes only the changed documents
    and reads only four columns from the affected ``case_id`` ranges. Each batch's lines are routed
    to accepted and quarantined outputs under ``lines``.
    """

    arrivals_schema = schema.FEED

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: Table,
        keys: Mapping[str, str] = schema.FEED_KEYS,
    ):
        super().__init__(spark, folder)
        self.keys = keys
        lookup_columns = ("case_id", "record_id", "updated", "line_id")
        # Reset line_id, because IDs from another landing source are not comparable with this one's.
        documents_df = store.read_documents(spark).withColumn(
            "line_id", F.lit(None).cast("bigint")
        )
        self.documents = IndexedTable(documents_df, f"{folder}/store", lookup_columns)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return upsert_each_batch(stream_df, self.documents, self._newer_documents)

    def result(self) -> DataFrame:
        """Return the store's documents. ``line_id`` identifies each document's source feed line, if any."""
        return self.documents.read()

    def _newer_documents(self, df: DataFrame, batch_id: int) -> DataFrame:
        accepted_df, _ = route_lines(
            df,
            f"{self.folder}/lines/batch={batch_id}",
            look_back_days=None,
            keys=self.keys,
        )
        latest_df = materialize(feed.get_latest_documents(accepted_df, self.keys))
        # Break ties on update time by the highest line_id. A stored document with a null line_id loses the tie.
        stored_df = (
            self.documents.rows_of(latest_df)
            .groupBy("case_id")
            .agg(
                F.min("record_id").alias("record_id"),
                F.max(
                    F.struct(
                        parse_time_column("updated").alias("version_time"), "line_id"
                    )
                ).alias("stored_version"),
            )
        )
        is_newer = F.col("record_id").isNull() | (
            F.struct("version_time", "line_id") > F.col("stored_version")
        )
        return (
            latest_df.join(stored_df, "case_id", "left")
            .where(is_newer)
            .withColumn("record_id", upsert.record_id())
        )
