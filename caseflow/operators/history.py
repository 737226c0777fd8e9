"""Change tracking across case versions, and delivery metrics for feed pulls."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.digests import hash_columns
from caseflow.functions.times import timestamp_ntz_literal
from caseflow.operators import reports, upsert
from caseflow.operators.documents import COMPARED_FIELDS, normalized_content
from caseflow.operators.ordering import (
    SplitWindow,
    lead,
    get_last_per_key,
    max_before,
    lag,
    sum_before,
)
from caseflow.operators.skew import can_broadcast
from caseflow.operators.sparse_joins import split_by_keys
from caseflow.schema import CASE_FIELDS
from caseflow.scratch import materialize

TRACKED_FIELDS = ("status", "responsible_agency", "category")


def filter_valid_versions(versions: DataFrame) -> DataFrame:
    """Keep rows with a case id and an update time, both of which are needed to build a case's history."""
    return versions.where(F.col("case_id").isNotNull() & F.col("updated").isNotNull())


def filter_updated_since(cases: DataFrame, cutoff: dt.date) -> DataFrame:
    """Keep cases updated on or after the ``cutoff`` date, and add that date as a column."""
    return cases.where(F.col("updated") >= timestamp_ntz_literal(cutoff)).withColumn(
        "cutoff", F.to_date(timestamp_ntz_literal(cutoff))
    )


def build_validity_periods(
    archive: DataFrame, updates: DataFrame, tracked_cols: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build each case's SCD Type 2 validity periods for ``tracked_cols``, without gaps or overlaps."""
    updated = F.col("updated")
    periods = _get_changed_versions(archive, updates, tracked_cols).scan(
        periods_before=sum_before(F.lit(1)), valid_to=lead(updated)
    )
    period_no = (F.col("periods_before") + 1).cast("int").alias("period_no")
    return periods.rows.select(
        "case_id", period_no, *tracked_cols, updated.alias("valid_from"), "valid_to"
    )


def count_agency_handoffs(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Count handoffs per agency pair, with each pair's ``share`` of the source agency's handoffs.

    Versions with a null agency carry no assignment information and are skipped.
    """
    assigned = (
        versions.where(F.col("responsible_agency").isNotNull())
        for versions in (archive, updates)
    )
    changed = _get_changed_versions(*assigned, ["responsible_agency"]).rows
    counts = (
        changed.where(F.col("values_before").isNotNull())
        .groupBy(
            F.col("values_before.responsible_agency").alias("from_agency"),
            F.col("responsible_agency").alias("to_agency"),
        )
        .agg(F.count("*").alias("handoffs"), F.max("updated").alias("last_handoff"))
    )
    return counts.withColumn(
        "share",
        F.col("handoffs") / F.sum("handoffs").over(Window.partitionBy("from_agency")),
    )


def _get_changed_versions(
    archive: DataFrame, updates: DataFrame, tracked_cols: Sequence[str]
) -> SplitWindow:
    """Return each case's first version and those that change ``tracked_cols``, with prior values in ``values_before``.

    Versions are ordered by update time, regardless of arrival. Versions with the same timestamp are
    deduplicated to the last update or, if there is none, the stored row with the highest record id.
    """
    common_cols = ("case_id", "updated", *tracked_cols)
    versions = archive.select(*common_cols, "record_id").unionByName(
        updates.select(*common_cols, "update_id"), allowMissingColumns=True
    )
    updated = F.col("updated")
    values = F.struct(*tracked_cols)
    return (
        SplitWindow.of(
            filter_valid_versions(versions),
            ["case_id"],
            ["updated", "update_id", "record_id"],
        )
        .scan(next_updated=lead(updated))
        .where(~updated.eqNullSafe(F.col("next_updated")))
        .scan(values_before=lag(values))
        .where(~values.eqNullSafe(F.col("values_before")))
    )


def drop_stale_versions(versions: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Keep versions that are newer than all preceding versions of their case in ``arrival_order``.

    ``before`` holds the closing time and agency of the case's previous non-stale version, if any.
    """
    high_watermark = F.col("newest_before")
    return (
        SplitWindow.of(versions, ["case_id"], arrival_order)
        .scan(newest_before=max_before(F.col("updated")))
        .where(high_watermark.isNull() | (F.col("updated") > high_watermark))
        .scan(before=lag(F.struct("closed", "responsible_agency")))
        .rows.drop("newest_before")
    )


def detect_status_changes(versions: DataFrame) -> DataFrame:
    """Emit an event for each closure, reopening and reassignment in the output of ``drop_stale_versions``."""
    was_open = F.col("before.closed").isNull()
    is_open = F.col("closed").isNull()
    from_agency = F.col("before.responsible_agency")
    to_agency = F.col("responsible_agency")
    changes = F.array(
        F.when(was_open & ~is_open, "closed"),
        F.when(is_open & ~was_open, "reopened"),
        F.when(~from_agency.eqNullSafe(to_agency), "reassigned"),
    )
    return (
        versions.where(F.col("before").isNotNull())
        .select(
            "update_id",
            F.explode(changes).alias("change_type"),
            "case_id",
            F.col("updated").alias("changed_at"),
            from_agency.alias("from_agency"),
            to_agency.alias("to_agency"),
        )
        .where(F.col("change_type").isNotNull())
    )


def count_field_changes(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Count, per field, the stored cases whose value the batch leaves unchanged, fills, sets to null or changes."""
    result = upsert.upsert(archive, upsert.get_latest_updates(updates))
    matched = upsert.join_old_and_new(result.replaced, result.winners).where(
        F.col("old").isNotNull()
    )

    def count_changes(name: str) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(old.eqNullSafe(new)).alias("unchanged"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("wiped"),
            F.count_if(old != new).alias("changed"),
        )

    field_counts = F.array(
        *(count_changes(name) for name in CASE_FIELDS if name != "case_id")
    )
    return matched.agg(field_counts.alias("fields")).select(F.inline("fields"))


def diff_snapshots(old_store: DataFrame, new_store: DataFrame) -> DataFrame:
    """Return the documents 'added', 'removed' or 'changed' between two snapshots, listing any changed ``fields``.

    Whole documents are compared, ignoring differences in timestamp format. The snapshots are
    first compared by record id and digest, so unchanged documents are never shuffled.
    """
    stores = {"old": old_store, "new": new_store}
    old = F.col("old")
    new = F.col("new")

    def find_mismatches(snapshots: Mapping[str, DataFrame], value: Column) -> DataFrame:
        old_df, new_df = (
            df.select("record_id", value.alias(side)) for side, df in snapshots.items()
        )
        return old_df.join(new_df, "record_id", "full").where(~old.eqNullSafe(new))

    ids = materialize(
        find_mismatches(
            stores, hash_columns(old_store.select(*COMPARED_FIELDS).schema)
        ).select("record_id")
    )
    use_broadcast = can_broadcast(ids)
    candidates = {
        side: split_by_keys(store, ids, small=use_broadcast).inside
        for side, store in stores.items()
    }
    in_both = old.isNotNull() & new.isNotNull()
    fields = F.array(
        *(
            F.when(in_both & ~old[name].eqNullSafe(new[name]), name)
            for name in COMPARED_FIELDS
        )
    )
    return find_mismatches(candidates, normalized_content()).select(
        "record_id",
        F.coalesce(new, old)["case_id"].alias("case_id"),
        F.when(in_both, "changed")
        .when(old.isNull(), "added")
        .otherwise("removed")
        .alias("change"),
        F.array_compact(fields).alias("fields"),
    )


def summarize_arrival_lag(updates: DataFrame) -> DataFrame:
    """Count versions and their deliveries by the lag in days between the update and its first pull."""
    versions = (
        filter_valid_versions(updates)
        .groupBy("case_id", "updated")
        .agg(
            F.datediff(F.min("pull_date"), "updated").alias("lag_days"),
            F.count("*").alias("deliveries"),
        )
    )
    lag_counts = versions.groupBy("lag_days").agg(
        F.count("*").alias("versions"), F.sum("deliveries").alias("deliveries")
    )
    running_total = F.sum("versions").over(Window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "caught_share", running_total / F.sum("versions").over(Window.partitionBy())
    )


def get_latest_updates_per_pull(updates: DataFrame) -> DataFrame:
    """Return the latest update for each case within each pull."""
    return get_last_per_key(
        upsert.drop_null_case_ids(updates),
        ["case_id", "pull_date"],
        upsert.UPDATE_ORDER,
    )


def compute_running_totals(
    initial_totals: DataFrame,
    replaced: DataFrame,
    latest_updates: DataFrame,
    pull_dates: Sequence[dt.date],
    group_col: str,
) -> DataFrame:
    """Incrementally compute totals for cases with a known duration as of each of the ``pull_dates``.

    ``initial_totals`` holds the totals before the first pull, ``latest_updates`` comes from
    ``get_latest_updates_per_pull``, and ``replaced`` holds the stored rows for those cases. Each version
    is added at its own pull and retracted at the next pull that contains its case.
    """
    next_pull = F.lead("pull_date").over(
        Window.partitionBy("case_id").orderBy("pull_date")
    )
    first_pulls = latest_updates.groupBy("case_id").agg(
        F.min("pull_date").alias("pull_date")
    )

    def aggregate_known_duration(cases: DataFrame, *extra_keys: str) -> DataFrame:
        return reports.aggregate_cases(
            reports.filter_known_duration(cases), [*extra_keys, group_col]
        )

    stored = (
        aggregate_known_duration(replaced, "case_id")
        .join(first_pulls, "case_id")
        .drop("case_id")
    )
    superseded = aggregate_known_duration(
        latest_updates.withColumn("pull_date", next_pull), "pull_date"
    )
    deltas = (
        initial_totals.select(
            group_col,
            *reports.ADDITIVE_MEASURES,
            F.lit(min(pull_dates)).alias("pull_date")
        )
        .unionByName(aggregate_known_duration(latest_updates, "pull_date"))
        .unionByName(
            reports.negate_measures(
                reports.sum_measures(stored, ["pull_date", group_col]).unionByName(
                    superseded
                )
            )
        )
    )
    affected_pulls = F.filter(
        F.lit(list(pull_dates)), lambda pull: pull >= F.col("pull_date")
    )
    totals = reports.sum_measures(
        deltas.withColumn("pull_date", F.explode(affected_pulls)),
        ["pull_date", group_col],
    )
    return totals.where(F.col("n_rows") > 0)
