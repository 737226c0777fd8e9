"""Monitor the production model by comparing each case's first prediction with its actual outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caseflow import schema
from caseflow.functions.times import hours_to_close
from caseflow.operators import history
from caseflow.operators.splits import MAX_HOURS
from caseflow.operators.upsert import UPDATE_ORDER
from caseflow.plans.training.scoring import Scorer
from caseflow.schema import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from caseflow.scratch import materialize
from caseflow.sources.files import read_json, write_json
from caseflow.sources.layered import IndexedTable
from caseflow.sources.tables import from_records
from caseflow.streaming.base import StreamJob, upsert_each_batch


class PredictionOutcomeStream(StreamJob):
    """Tracks each case's first prediction and latest version, tolerating out-of-order and duplicate updates.

    After each batch, ``metrics/<batch>.json`` reports the number of scored cases with and without an outcome, and
    the ``rmse`` and ``mae`` of the log errors. Metrics are updated incrementally: each batch adds its cases' new
    contributions and retracts their previous ones.
    """

    arrivals_schema = schema.UPDATES
    _STATE = build_schema(
        case_id=BIGINT,
        scored=build_schema(
            updated=TIMESTAMP, update_id=BIGINT, category=STRING, predicted_hours=DOUBLE
        ),
        last=build_schema(updated=TIMESTAMP, update_id=BIGINT, actual_hours=DOUBLE),
    )

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        self.scorer = scorer
        self.cases = IndexedTable(
            from_records(spark, [], self._STATE), f"{folder}/cases"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return upsert_each_batch(
            history.filter_valid_versions(stream_df), self.cases, self._publish
        )

    def result(self) -> DataFrame:
        """Return one row per scored case. ``actual_hours`` is null for open or reopened cases."""
        return _compute_outcomes(self.cases.read())

    def _publish(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        actual_hours = F.when(hours_to_close() > 0, hours_to_close()).alias(
            "actual_hours"
        )
        scores_df = self.scorer.score_open(
            updates_df, ["case_id", *UPDATE_ORDER, "category"]
        )
        batch_state_df = _merge_case_states(
            scores_df.select(
                "case_id",
                F.struct(*self._STATE["scored"].dataType.names).alias("scored"),
            ),
            updates_df.select(
                "case_id", F.struct(*UPDATE_ORDER, actual_hours).alias("last")
            ),
        )
        old_state_df = materialize(self.cases.rows_of(batch_state_df))
        new_state_df = _merge_case_states(batch_state_df, old_state_df)
        previous_metrics = (
            read_json(
                self.spark, f"{self.folder}/metrics/{self.cases.last_layer()}.json"
            )
            or {}
        )
        added = _compute_metric_sums(new_state_df)
        retracted = _compute_metric_sums(old_state_df)
        sums = {
            name: max(0, previous_metrics.get(name, 0) + added[name] - retracted[name])
            for name in added
        }
        n_errors = sums["n_errors"]
        error_metrics = {
            "rmse": (sums["squared_errors"] / n_errors) ** 0.5 if n_errors else None,
            "mae": sums["absolute_errors"] / n_errors if n_errors else None,
        }
        write_json(
            self.spark, f"{self.folder}/metrics/{batch_id}.json", sums | error_metrics
        )
        return new_state_df


def _merge_case_states(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    by_case = left_df.unionByName(right_df, allowMissingColumns=True).groupBy("case_id")
    return materialize(
        by_case.agg(F.min("scored").alias("scored"), F.max("last").alias("last"))
    )


def _compute_outcomes(state_df: DataFrame) -> DataFrame:
    predicted = F.col("scored.predicted_hours")
    actual = F.col("last.actual_hours")
    return state_df.where(F.col("scored").isNotNull()).select(
        "case_id",
        F.col("scored.update_id").alias("scored_update_id"),
        "scored.category",
        predicted,
        F.col("last.update_id").alias("last_update_id"),
        actual,
        (
            F.log1p(predicted)
            - F.log1p(F.when(actual > MAX_HOURS, MAX_HOURS).otherwise(actual))
        ).alias("log_error"),
    )


def _compute_metric_sums(state_df: DataFrame) -> dict[str, float]:
    error = F.col("log_error")
    sums_df = _compute_outcomes(state_df).agg(
        F.count("actual_hours").alias("with_outcome"),
        F.count_if(F.col("actual_hours").isNull()).alias("without_outcome"),
        F.count(error).alias("n_errors"),
        F.sum(error * error).alias("squared_errors"),
        F.sum(F.abs(error)).alias("absolute_errors"),
    )
    return sums_df.fillna(0).first().asDict()
