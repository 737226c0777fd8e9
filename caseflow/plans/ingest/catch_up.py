"""Resumable jobs that process multiple daily pulls in order.

Each job stores its cases in a layered table with one layer and one log entry per pull. A run scans that table
once for all pending pulls, then commits them sequentially.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import history, reports, upsert
from caseflow.scratch import materialize, new_scratch_path
from caseflow.sources.files import exists, require_disjoint_paths, write_json
from caseflow.sources.layered import LayeredTable
from caseflow.sources.tables import (
    Table,
    from_records,
    load,
    save,
    overwrite_partitions,
)

PULL_LOG_SCHEMA = schema.build_schema(
    pull_date=schema.DATE,
    **dict.fromkeys(
        ("rejected", "inserted", "matched", "modified", "rows_after", "open_after"),
        schema.BIGINT,
    ),
)
CATEGORY_REPORT_SCHEMA = schema.build_schema(
    category=schema.STRING,
    **dict.fromkeys(reports.ADDITIVE_MEASURES, schema.BIGINT),
    avg_days_to_close=schema.DOUBLE,
    pull_date=schema.DATE,
)


def _read_pull_log(cases_table: LayeredTable) -> list[dict]:
    return [
        entry | {"pull_date": dt.date.fromisoformat(entry["pull_date"])}
        for entry in cases_table.log()
    ]


def _get_pending_pulls(
    updates: DataFrame, pull_log: Sequence[Mapping]
) -> tuple[list[dt.date], DataFrame]:
    """Return the dates and updates of all pulls after the last committed one."""
    committed_dates = {entry["pull_date"] for entry in pull_log}
    pending_dates = sorted(
        {row.pull_date for row in updates.select("pull_date").distinct().collect()}
        - committed_dates
    )
    if committed_dates and pending_dates and pending_dates[0] < max(committed_dates):
        raise ValueError(
            f"The pull of {pending_dates[0]} is older than the applied one of {max(committed_dates)}."
        )
    return pending_dates, updates.where(F.col("pull_date").isin(pending_dates))


def _commit_pulls(
    cases_table: LayeredTable, latest_df: DataFrame, entries: Sequence[Mapping]
) -> None:
    """Commit each pull's latest updates and log entry, staging by pull date so each commit reads one partition."""
    staged_df = save(
        latest_df, new_scratch_path(latest_df.sparkSession, "pulls"), ["pull_date"]
    )
    for entry in entries:
        cases_table.commit(
            cases_table.last_layer() + 1,
            staged_df.where(F.col("pull_date") == entry["pull_date"]),
            entry,
        )


def backfill(
    spark: SparkSession, archive: Table, updates: Table, output: str
) -> DataFrame:
    """Apply the pulls not yet committed to ``output``, and return the counts for all committed pulls.

    ``state.json`` points to the Parquet snapshot of the cases after the last pull.
    """
    require_disjoint_paths(spark, archive.path, output)
    require_disjoint_paths(spark, updates.path, output)
    cases_table = LayeredTable(archive.read(spark, schema.ARCHIVE), output)
    pull_log = _read_pull_log(cases_table)
    pending_dates, batch_df = _get_pending_pulls(
        updates.read(spark, schema.UPDATES), pull_log
    )
    if pending_dates:
        latest_df = materialize(history.get_latest_updates_per_pull(batch_df))
        replaced_df = materialize(cases_table.rows_of(latest_df))
        entries = _build_log_entries(
            upsert.replay(replaced_df, batch_df, upsert.PULL_ORDER),
            *_get_row_counts(cases_table, pull_log),
        )
        _commit_pulls(
            cases_table, upsert.assign_record_ids(latest_df, replaced_df), entries
        )
        pull_log += entries
    write_json(spark, f"{output}/state.json", {"snapshot": cases_table.snapshot()})
    return from_records(spark, pull_log, PULL_LOG_SCHEMA)


def _get_row_counts(
    cases_table: LayeredTable, pull_log: Sequence[Mapping]
) -> tuple[int, int]:
    """Return the total and open row counts from the log, scanning the table only if the log is empty."""
    if pull_log:
        return pull_log[-1]["rows_after"], pull_log[-1]["open_after"]
    return tuple(
        cases_table.read()
        .agg(F.count("*"), F.count_if(F.col("closed").isNull()))
        .first()
    )


def _build_log_entries(replayed_df: DataFrame, n_rows: int, n_open: int) -> list[dict]:
    """Build one log entry per pull from the replayed updates and the table's initial row counts."""
    pull_counts_df = replayed_df.groupBy("pull_date").agg(
        *upsert.outcome_counts(),
        F.sum("rows_change").alias("rows"),
        F.sum("open_change").alias("open"),
    )
    entries = []
    for row in sorted(pull_counts_df.collect()):
        counts = row.asDict()
        n_rows = n_rows + counts.pop("rows")
        n_open = n_open + counts.pop("open")
        entries.append(counts | {"rows_after": n_rows, "open_after": n_open})
    return entries


def refresh_category_report(
    spark: SparkSession, archive: Table, updates: Table, output: str
) -> DataFrame:
    """Save the category report as of each pending pull, and return the reports for all pulls.

    The archive is aggregated only once. Each report stores the sums behind its averages, so the next is
    computed incrementally by adding the new versions and subtracting the replaced ones.
    """
    require_disjoint_paths(spark, archive.path, output)
    require_disjoint_paths(spark, updates.path, output)
    columns = ("case_id", "category", "opened", "closed")
    report_path = f"{output}/report"
    cases_table = LayeredTable(
        archive.read(spark, schema.ARCHIVE).select(*columns), f"{output}/cases"
    )
    pull_log = _read_pull_log(cases_table)
    pending_dates, batch_df = _get_pending_pulls(
        updates.read(spark, schema.UPDATES), pull_log
    )
    if pending_dates:
        if pull_log:
            baseline_df = load(spark, report_path, CATEGORY_REPORT_SCHEMA).where(
                F.col("pull_date") == pull_log[-1]["pull_date"]
            )
        else:
            baseline_df = reports.aggregate_cases(
                reports.filter_known_duration(cases_table.read()), ["category"]
            )
        latest_df = materialize(
            history.get_latest_updates_per_pull(
                batch_df.select(*columns, *upsert.PULL_ORDER)
            )
        )
        totals_df = history.compute_running_totals(
            baseline_df,
            cases_table.rows_of(latest_df),
            latest_df,
            pending_dates,
            "category",
        )
        overwrite_partitions(
            totals_df.select("*", reports.average_days()), report_path, "pull_date"
        )
        _commit_pulls(
            cases_table,
            latest_df,
            [{"pull_date": pull_date} for pull_date in pending_dates],
        )
    return (
        load(spark, report_path, CATEGORY_REPORT_SCHEMA)
        if exists(spark, report_path)
        else from_records(spark, [], CATEGORY_REPORT_SCHEMA)
    )
