"""Queries that run ingest jobs on a data directory. Each writes to a new directory without modifying its inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import documents, feed, history
from caseflow.operators.parsing import parse_times
from caseflow.plans.ingest import catch_up, jobs, year_folders
from caseflow.plans.ingest.landing import land_responses
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import (
    get_archive_table,
    land_feed,
    read_archive,
    read_feed,
    read_updates,
    get_responses_table,
    get_store_table,
    get_updates_table,
)
from caseflow.sources.tables import Table, save


def _run_ingest(
    spark: SparkSession, data_dir: str, look_back_days: int = feed.LOOK_BACK_DAYS
) -> str:
    """Land and ingest the feed, and return the output directory."""
    scratch_dir = new_scratch_path(spark, "ingest")
    landing = land_feed(spark, data_dir, f"{scratch_dir}/landing")
    output = f"{scratch_dir}/output"
    jobs.ingest(spark, landing, get_store_table(data_dir), output, look_back_days)
    return output


def land_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert downloaded responses into numbered feed lines, one per page item or response line."""
    return land_responses(
        spark, get_responses_table(data_dir), new_scratch_path(spark, "landing")
    )


def daily_ingest(
    spark: SparkSession, data_dir: str, look_back_days: int = feed.LOOK_BACK_DAYS
) -> DataFrame:
    """Upsert recent feed lines and return the store snapshot, with parsed timestamps and each row's origin."""
    snapshot_df = jobs.read_snapshot(
        spark, _run_ingest(spark, data_dir, look_back_days)
    )
    return parse_times(snapshot_df, schema.CASE_TIME_COLUMNS).select(
        *schema.CASE_FIELDS, "origin"
    )


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's outcome against its case's full stored document, with that document's ID."""
    return jobs.read_receipts(spark, _run_ingest(spark, data_dir))


def ingest_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's unknown fields after ingesting all pulls, exporting and reloading.

    The first ingest backfills the earlier pulls, and a second applies the latest pull to the resulting snapshot.
    """
    scratch_dir = new_scratch_path(spark, "unknown-fields")
    lines_df = read_feed(spark, data_dir)
    store = get_store_table(data_dir)
    is_latest_pull = F.col("pull_date") == lines_df.agg(F.max("pull_date")).scalar()
    for batch_name, batch_df in {
        "earlier": lines_df.where(~is_latest_pull),
        "last": lines_df.where(is_latest_pull),
    }.items():
        landing = Table(f"{scratch_dir}/{batch_name}/landing", "json")
        landing.append(batch_df)
        jobs.ingest(
            spark, landing, store, f"{scratch_dir}/{batch_name}/output", by_pull=True
        )
        store = jobs.get_snapshot_table(f"{scratch_dir}/{batch_name}/output")
    return documents.unknown_fields(
        jobs.export_store(spark, store, Table(f"{scratch_dir}/export", "json"))
    )


def store_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the store before and after the ingest to find added, removed and changed documents."""
    new_store = jobs.get_snapshot_table(_run_ingest(spark, data_dir))
    return jobs.compare_stores(
        spark, get_store_table(data_dir), new_store, new_scratch_path(spark, "changes")
    )


def store_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full store as JSON documents and reload it."""
    reloaded_df = jobs.export_store(
        spark,
        get_store_table(data_dir),
        Table(new_scratch_path(spark, "export"), "json"),
    )
    return reloaded_df.select(*schema.STORE.names)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's JSON objects into typed records. The saved table also retains the values of unknown keys."""
    records_df = save(
        feed.to_typed_records(read_feed(spark, data_dir)),
        new_scratch_path(spark, "records"),
    )
    return records_df.select(
        "line_id",
        "pull_date",
        *schema.CASE_FIELDS,
        "street",
        "analysis_neighborhood",
        F.col("point.latitude").alias("point_latitude"),
        F.col("point.longitude").alias("point_longitude"),
        "point_geom",
        "data_as_of",
        "data_loaded_at",
        "media_url",
        "extra_keys",
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, look_back_days: int = feed.LOOK_BACK_DAYS
) -> DataFrame:
    """Return the quarantined feed lines with their rejection reasons."""
    _, quarantined_df = jobs.route_lines(
        read_feed(spark, data_dir), new_scratch_path(spark, "lines"), look_back_days
    )
    return quarantined_df.select("line_id", "pull_date", "reason", "payload")


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each key per pull to detect schema drift in the feed."""
    return feed.count_field_occurrences(read_feed(spark, data_dir))


def feed_pull_health(
    spark: SparkSession, data_dir: str, look_back_days: int = feed.LOOK_BACK_DAYS
) -> DataFrame:
    """Report how much of each pull was valid, and any gaps from missed pulls that no look-back window covers."""
    return feed.summarize_pull_health(read_feed(spark, data_dir), look_back_days)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recently updated cases as JSON records, as if run the day after the archive's last update."""
    run_date = F.date_add(F.max("updated").cast("date"), 1)
    cutoff = (
        read_archive(spark, data_dir)
        .agg(F.date_sub(run_date, feed.LOOK_BACK_DAYS))
        .first()[0]
    )
    return jobs.extract(
        spark, get_archive_table(data_dir), new_scratch_path(spark, "extract"), cutoff
    )


def upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates as one batch and return the archive snapshot, with each row's origin."""
    snapshot_df = jobs.upsert_batch(
        spark,
        get_archive_table(data_dir),
        get_updates_table(data_dir),
        new_scratch_path(spark, "upsert"),
    )
    return snapshot_df.select(*schema.CASE_FIELDS, "origin")


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's outcome: rejected, inserted, modified or unchanged."""
    return jobs.audit_batch(
        spark,
        get_archive_table(data_dir),
        get_updates_table(data_dir),
        new_scratch_path(spark, "outcomes"),
    )


def backfill_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the updates in pull order, and return each pull's outcome counts and resulting table size."""
    output = new_scratch_path(spark, "backfill")
    return catch_up.backfill(
        spark, get_archive_table(data_dir), get_updates_table(data_dir), output
    )


def refresh_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category report as of each pull, updated incrementally without reaggregating the archive."""
    output = new_scratch_path(spark, "category-report")
    report_df = catch_up.refresh_category_report(
        spark, get_archive_table(data_dir), get_updates_table(data_dir), output
    )
    return report_df.select("pull_date", "category", "avg_days_to_close", "total_cases")


def merge_year_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into a year-partitioned copy of the archive, and return row counts per partition."""
    scratch_dir = new_scratch_path(spark, "years")
    year_folders.write_table(spark, get_archive_table(data_dir), f"{scratch_dir}/cases")
    return year_folders.merge(
        spark,
        f"{scratch_dir}/cases",
        get_updates_table(data_dir),
        f"{scratch_dir}/merge",
    )


def case_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the validity periods of each case's status, agency and category."""
    periods_df = history.build_validity_periods(
        read_archive(spark, data_dir), read_updates(spark, data_dir)
    )
    return save(periods_df, new_scratch_path(spark, "history"))


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the updates change or null out each field of existing cases."""
    return history.count_field_changes(
        read_archive(spark, data_dir), read_updates(spark, data_dir)
    )


def pull_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag and redelivery of case versions, to help tune the look-back window."""
    return history.summarize_arrival_lag(read_updates(spark, data_dir))
