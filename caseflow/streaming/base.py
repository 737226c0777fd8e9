"""Shared logic for streaming jobs: starting queries, processing backlogs and replaying historical data."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from caseflow.session import partitions_for_one_machine
from caseflow.sources.layered import LayeredTable
from caseflow.sources.tables import Table

REPLAY_BATCHES = 3
_SHARDS_PER_KEY = 64


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` and resumes from there on restart."""

    arrivals_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream_df`` and return the writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""

    def start(self, source: Table, interval: str | None = None) -> StreamingQuery:
        """Process ``source`` every ``interval`` (e.g. '1 minute'), or only the available data if none is given."""
        writer = self.writer(source.read_stream(self.spark, self.arrivals_schema))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with partitions_for_one_machine(self.spark):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source: Table) -> None:
        """Process the data added to ``source`` since the last run, then stop."""
        self.start(source).awaitTermination()

    def replay(
        self,
        df: DataFrame,
        sequence_col: str,
        landing: Table,
        n_batches: int = REPLAY_BATCHES,
    ) -> DataFrame:
        """Backfill or rebuild the job from the historical data in ``df`` and return its result.

        Rows are appended unchanged to ``landing`` in roughly equal batches, in ascending ``sequence_col``
        order. Each batch is processed before the next is appended.
        """
        probabilities = [i / n_batches for i in range(1, n_batches + 1)]
        upper_bounds = (
            df.agg(F.percentile_approx(sequence_col, probabilities, 1000)).first()[0]
            or []
        )
        remaining_df = df
        for upper_bound in sorted(set(upper_bounds))[:-1]:
            landing.append(remaining_df.where(F.col(sequence_col) <= upper_bound))
            self.catch_up(landing)
            remaining_df = df.where(F.col(sequence_col) > upper_bound)
        landing.append(remaining_df)
        self.catch_up(landing)
        return self.result()


def upsert_each_batch(
    changes_df: DataFrame,
    table: LayeredTable,
    transform_batch: Callable[[DataFrame, int], DataFrame],
) -> DataStreamWriter:
    """Return a writer that commits ``transform_batch(batch_df, batch_id)`` to ``table`` as layer ``batch_id``.

    Spark may replay the last batch after a restart. Committed batches are skipped to keep the sink idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_layer():
            table.commit(batch_id, transform_batch(batch_df, batch_id))
        else:
            # Upstream stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    return changes_df.writeStream.foreachBatch(upsert_batch)


def append_to_folder(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for a Parquet file sink, whose metadata log gives Spark readers exactly-once semantics."""
    return df.writeStream.format("parquet").option("path", path)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate a stream by key. There is no watermark, so duplicates are dropped however late they arrive.

    Keys are first salted with a hash of the unique ``sequence_col`` and deduplicated per salt value,
    so that a hot key doesn't overload a single task.
    """
    salted_df = df.withColumn(
        "_way", F.pmod(F.xxhash64(sequence_col), F.lit(_SHARDS_PER_KEY))
    )
    return (
        salted_df.dropDuplicates([*keys, "_way"])
        .dropDuplicates(list(keys))
        .drop("_way")
    )
