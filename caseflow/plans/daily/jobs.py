"""The daily run: ingest, then reports and map, then features, then training."""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseflow import schema
from caseflow.models.forest import FULL_FOREST, ForestSettings
from caseflow.operators import feed, maps
from caseflow.operators.splits import TEST
from caseflow.plans.features import jobs as feature_jobs
from caseflow.plans.ingest import jobs as ingest_jobs
from caseflow.plans.maps import jobs as map_jobs
from caseflow.plans.reports import jobs as report_jobs
from caseflow.plans.training import jobs as training_jobs
from caseflow.session import run_concurrently
from caseflow.sources.files import run_once
from caseflow.sources.tables import Table, from_records

_STAGE_SUMMARY_SCHEMA = schema.build_schema(
    stage=schema.STRING,
    output_rows=schema.BIGINT,
    cases_used=schema.BIGINT,
    test_r2=schema.DOUBLE,
)


def run(
    spark: SparkSession,
    landing: Table,
    store: Table,
    output: str,
    map_day: dt.date,
    look_back_days: int = feed.LOOK_BACK_DAYS,
    settings: ForestSettings = FULL_FOREST,
    keys: Mapping[str, str] = schema.FEED_KEYS,
) -> DataFrame:
    """Run all five stages into ``output``, a folder for this day's run, and return a row for each.

    Every stage writes to the subfolder of its name and reads what earlier stages saved. Once it has
    ended, it leaves a marker under ``completed``. A failure stops the later stages, and running again
    with the same arguments skips those that have a marker.
    """
    stages = _PipelineStages(
        spark, landing, store, output, map_day, look_back_days, settings, keys
    )
    inputs = {
        "landing": landing,
        "store": store,
        "look_back_days": look_back_days,
        "keys": dict(keys),
    }

    def complete(stage: Callable[[], dict], **own_inputs) -> dict:
        marker = f"{output}/completed/{stage.__name__}.json"
        return {
            "stage": stage.__name__,
            **run_once(spark, marker, inputs | own_inputs, stage),
        }

    summaries = [
        complete(stages.ingest),
        *run_concurrently(
            spark,
            [
                lambda: complete(stages.aggregate),
                lambda: complete(stages.map, day=map_day),
            ],
        ),
        complete(stages.features),
        complete(stages.train, settings=settings),
    ]
    return from_records(spark, summaries, _STAGE_SUMMARY_SCHEMA)


@dataclass(frozen=True)
class _PipelineStages:
    """The work of each stage. It reports how many rows it made, and from how many cases."""

    spark: SparkSession
    landing: Table
    store: Table
    output: str
    map_day: dt.date
    look_back_days: int
    settings: ForestSettings
    keys: Mapping[str, str]

    @property
    def new_store(self) -> Table:
        return ingest_jobs.get_snapshot_table(f"{self.output}/ingest")

    def ingest(self) -> dict:
        folder = f"{self.output}/ingest"
        counts = ingest_jobs.ingest(
            self.spark, self.landing, self.store, folder, self.look_back_days, self.keys
        )
        return {
            "output_rows": counts["documents"],
            "cases_used": counts["cases_written"],
        }

    def aggregate(self) -> dict:
        saved = report_jobs.aggregate(
            self.spark, self.new_store, f"{self.output}/aggregate"
        )
        report_rows = report_jobs.union_reports(saved)
        cases = saved[report_jobs.CASES_VIEW]
        return {"output_rows": report_rows.count(), "cases_used": cases.count()}

    def map(self) -> dict:
        points = map_jobs.extract_day(
            self.spark, self.new_store, self.map_day, f"{self.output}/map"
        )
        of_the_day = maps.filter_opened_on(
            self.new_store.read(self.spark, schema.STORE), self.map_day
        )
        return {"output_rows": points.count(), "cases_used": of_the_day.count()}

    def features(self) -> dict:
        table = feature_jobs.build(
            self.spark, self.new_store, f"{self.output}/features"
        )
        return {
            "output_rows": table.count(),
            "cases_used": self.new_store.read(self.spark, schema.STORE).count(),
        }

    def train(self) -> dict:
        table = feature_jobs.get_table_path(f"{self.output}/features")
        folder = f"{self.output}/train"
        report = training_jobs.train(
            self.spark,
            table,
            f"{folder}/model",
            f"{folder}/metrics.json",
            settings=self.settings,
        ).collect()
        return {
            "output_rows": sum(split.rmse is not None for split in report),
            "cases_used": report[0].train_rows if report else 0,
            "test_r2": next(
                (split.r2 for split in report if split.split_name == TEST), None
            ),
        }
