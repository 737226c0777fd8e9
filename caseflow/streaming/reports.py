"""Streaming jobs that incrementally update reports as case updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseflow import schema
from caseflow.functions.times import hour_start
from caseflow.operators import history, reports, upsert
from caseflow.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from caseflow.scratch import materialize
from caseflow.sources.layered import IndexedTable, LayeredTable
from caseflow.sources.tables import Table, from_records, load, save
from caseflow.streaming.base import StreamJob, deduplicate_by_key, upsert_each_batch


class NeighborhoodReportStream(StreamJob):
    """Publishes the neighborhood report under ``report`` after each batch, starting from ``archive``.

    A case's latest update replaces all its archived rows, regardless of arrival order. The archive is
    aggregated once; each batch then adds its new versions and retracts the ones they supersede.
    """

    arrivals_schema = schema.UPDATES
    _COLUMNS = ("case_id", "neighborhood", "opened", "closed")
    _REPORT = build_schema(
        neighborhood=STRING,
        **dict.fromkeys(reports.ADDITIVE_MEASURES, BIGINT),
        avg_days_to_close=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str, archive: Table):
        super().__init__(spark, folder)
        null_order_columns = (
            F.lit(None).cast(schema.UPDATES[name].dataType).alias(name)
            for name in upsert.UPDATE_ORDER
        )
        archived = archive.read(spark, schema.ARCHIVE).select(
            *self._COLUMNS, *null_order_columns
        )
        self.cases = IndexedTable(archived, f"{folder}/cases")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return upsert_each_batch(
            stream_df.select(*self._COLUMNS, *upsert.UPDATE_ORDER),
            self.cases,
            self._publish,
        )

    def result(self) -> DataFrame:
        return self._tallies().select(
            "neighborhood", "total_cases", "open_cases", reports.average_days()
        )

    def _tallies(self) -> DataFrame:
        last_batch = self.cases.last_layer()
        if last_batch < 0:
            return reports.sum_measures(
                self._contributions(self.cases.read()), ["neighborhood"]
            )
        return load(
            self.spark, f"{self.folder}/report/batch={last_batch}", self._REPORT
        ).drop("avg_days_to_close")

    @staticmethod
    def _contributions(cases: DataFrame) -> DataFrame:
        return cases.where(F.col("neighborhood").isNotNull()).select(
            "neighborhood", *reports.row_measures()
        )

    def _publish(self, updates: DataFrame, batch_id: int) -> DataFrame:
        latest_updates = materialize(upsert.get_latest_updates(updates))
        existing = materialize(self.cases.rows_of(latest_updates))
        merged = materialize(
            upsert.get_latest_updates(latest_updates.unionByName(existing))
        )
        deltas = self._contributions(merged).unionByName(
            reports.negate_measures(self._contributions(existing))
        )
        report = reports.sum_measures(
            self._tallies().unionByName(deltas), ["neighborhood"]
        ).where(F.col("n_rows") > 0)
        save(
            report.select("*", reports.average_days()),
            f"{self.folder}/report/batch={batch_id}",
        )
        return merged


class HourlyActivityStream(StreamJob):
    """Counts deliveries and distinct cases updated, opened and closed, by category and update hour.

    Late data is never dropped: each arriving row causes its hour's counts to be upserted under ``hours``.
    """

    arrivals_schema = schema.UPDATES
    _CASE_COUNTS = {
        "cases_touched": "updated",
        "cases_opened": "opened",
        "cases_closed": "closed",
    }
    _COUNTS = ("deliveries", *_CASE_COUNTS)
    _HOURS = build_schema(
        slot=build_schema(category=STRING, hour_start=TIMESTAMP),
        **dict.fromkeys(_COUNTS, BIGINT),
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = LayeredTable(
            from_records(spark, [], self._HOURS), f"{folder}/hours", key="slot"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hour = hour_start("updated")
        updates = history.filter_valid_versions(stream_df).withColumn(
            "slot", F.struct("category", hour.alias("hour_start"))
        )
        metric_labels = (
            F.when(hour_start(time_col) == hour, metric)
            for metric, time_col in self._CASE_COUNTS.items()
        )
        case_events = updates.select(
            "update_id",
            "case_id",
            "slot",
            F.explode(F.array(*metric_labels)).alias("count"),
        ).dropna()
        events = (
            deduplicate_by_key(case_events, ["slot", "count", "case_id"], "update_id")
            .select("slot", "count")
            .union(updates.select("slot", F.lit("deliveries")))
        )
        totals = events.groupBy("slot").agg(
            *(F.count_if(F.col("count") == name).alias(name) for name in self._COUNTS)
        )
        return upsert_each_batch(
            totals, self.hours, lambda batch_df, _: batch_df
        ).outputMode("update")

    def result(self) -> DataFrame:
        return self.hours.read().select("slot.*", *self._COUNTS)
