"""Entry point for running the daily pipeline on a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.daily import jobs
from caseflow.plans.maps.queries import MAP_DAY
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import land_feed, get_store_table


def daily_run(
    spark: SparkSession, data_dir: str, map_day: dt.date = MAP_DAY
) -> DataFrame:
    """Run ingest, reports, map extract, features and training, and return one summary row per stage."""
    scratch_dir = new_scratch_path(spark, "daily")
    landing = land_feed(spark, data_dir, f"{scratch_dir}/landing")
    return jobs.run(
        spark, landing, get_store_table(data_dir), f"{scratch_dir}/run", map_day
    )
