"""Whole-row upserts keyed on case ID.

The latest update for a case replaces all its existing rows, even newer ones, and its nulls overwrite existing values.
New cases are inserted. The target table is only split by the batch's case IDs, so untouched rows aren't shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.ordering import SplitWindow, get_last_per_key, lag
from caseflow.operators.sparse_joins import split_by_keys
from caseflow.schema import CASE_FIELDS
from caseflow.scratch import materialize

# The order in which a case's updates are applied. A null update timestamp sorts as the oldest.
UPDATE_ORDER = ("updated", "update_id")
PULL_ORDER = ("pull_date", *UPDATE_ORDER)


@dataclass(frozen=True)
class UpsertResult:
    """The untouched target rows, the replaced target rows, and the latest update for each case."""

    kept: DataFrame
    replaced: DataFrame
    winners: DataFrame

    def state(self) -> DataFrame:
        """Return the table after the upsert. ``origin`` marks each row as 'kept', 'replaced' or 'inserted'."""
        untouched = self.kept.withColumn("origin", F.lit("kept"))
        upserted = assign_record_ids(self.winners, self.replaced)
        common_cols = (name for name in untouched.columns if name in upserted.columns)
        return untouched.unionByName(
            upserted.select(*common_cols), allowMissingColumns=True
        )


def drop_null_case_ids(updates: DataFrame) -> DataFrame:
    """Drop updates with a null case ID, since they can't be applied."""
    return updates.where(F.col("case_id").isNotNull())


def get_latest_updates(
    updates: DataFrame, order_cols: Sequence[str] = UPDATE_ORDER
) -> DataFrame:
    """Return the latest update for each case."""
    return get_last_per_key(drop_null_case_ids(updates), ["case_id"], order_cols)


def upsert(target: DataFrame, latest_updates: DataFrame) -> UpsertResult:
    """Upsert ``latest_updates``, which must have one row per non-null case ID, into ``target``."""
    latest_updates = materialize(latest_updates)
    replaced, untouched = split_by_keys(
        target, latest_updates.select("case_id"), both_parts=True, set_aside=True
    )
    return UpsertResult(untouched, replaced, latest_updates)


def record_id() -> Column:
    """Return the existing ``record_id``, or derive one from the case ID so it is stable across retries."""
    return F.coalesce(
        "record_id", F.substring(F.sha2(F.col("case_id").cast("string"), 256), 1, 24)
    )


def assign_record_ids(latest_updates: DataFrame, replaced: DataFrame) -> DataFrame:
    """Add ``origin`` and ``record_id`` to each update, reusing the lowest replaced ID or generating a new one."""
    existing_ids = replaced.groupBy("case_id").agg(
        F.min("record_id").alias("record_id")
    )
    origin = F.when(F.col("record_id").isNull(), "inserted").otherwise("replaced")
    return latest_updates.join(existing_ids, "case_id", "left").withColumns(
        {"origin": origin, "record_id": record_id()}
    )


def get_matching_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the target rows whose case ID appears in ``updates``."""
    return split_by_keys(
        target, materialize(drop_null_case_ids(updates).select("case_id").distinct())
    ).inside


def stored_version() -> Column:
    """Return an aggregate for the case fields of the lowest record ID, which updates are compared against."""
    return F.min_by(F.struct(*CASE_FIELDS), "record_id")


def join_old_and_new(replaced: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Pair each update's case fields (``new``) with the existing ones (``old``, null for a new case)."""
    old = replaced.groupBy("case_id").agg(stored_version().alias("old"))
    return latest_updates.select("case_id", F.struct(*CASE_FIELDS).alias("new")).join(
        old, "case_id", "left"
    )


def outcome(old: Column, new: Column) -> Column:
    """Classify an update as inserted, unchanged or modified. Null equals null and NaN equals NaN."""
    return (
        F.when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("modified")
    )


def outcome_counts() -> list[Column]:
    """Return count aggregates over ``outcome``. An update is matched if its case existed, modified or not."""
    has_outcome = F.col("outcome").isin
    return [
        F.count_if(has_outcome("rejected")).alias("rejected"),
        F.count_if(has_outcome("inserted")).alias("inserted"),
        F.count_if(has_outcome("unchanged", "modified")).alias("matched"),
        F.count_if(has_outcome("modified")).alias("modified"),
    ]


def replay(
    replaced: DataFrame, updates: DataFrame, order_cols: Sequence[str] = UPDATE_ORDER
) -> DataFrame:
    """Compute the effect of each update as if all were applied sequentially, ordered by ``order_cols``.

    ``replaced`` holds the existing rows for the updated cases. Each update gets its ``outcome`` and
    its deltas to the table's total and open row counts. No sequential processing is needed, because
    each update is only compared with the previous version of its case.
    """
    is_open = F.col("closed").isNull()

    def build_state(fields: Column, n_rows: Column, n_open: Column) -> Column:
        counts = (
            n_rows.cast("bigint").alias("n_rows"),
            n_open.cast("bigint").alias("n_open"),
        )
        return F.struct(fields.alias("fields"), *counts).alias("after")

    initial_states = replaced.groupBy("case_id").agg(
        F.lit(False).alias("is_update"),
        build_state(stored_version(), F.count("*"), F.count_if(is_open)),
    )
    update_states = drop_null_case_ids(updates).select(
        *dict.fromkeys(("case_id", "update_id", "pull_date", *order_cols)),
        F.lit(True).alias("is_update"),
        build_state(F.struct(*CASE_FIELDS), F.lit(1), is_open),
    )
    versions = update_states.unionByName(
        materialize(initial_states), allowMissingColumns=True
    )
    transitions = SplitWindow.of(
        versions, ["case_id"], ["is_update", *order_cols]
    ).scan(before=lag(F.col("after")))

    def compute_delta(count_field: str) -> Column:
        return F.col("after")[count_field] - F.coalesce(
            F.col("before")[count_field], F.lit(0)
        )

    id_cols = ("update_id", "pull_date", "case_id")
    applied = transitions.rows.where("is_update").select(
        *id_cols,
        outcome(F.col("before.fields"), F.col("after.fields")).alias("outcome"),
        compute_delta("n_rows").alias("rows_change"),
        compute_delta("n_open").alias("open_change"),
    )
    rejected = updates.where(F.col("case_id").isNull()).select(
        *id_cols, F.lit("rejected"), F.lit(0), F.lit(0)
    )
    return applied.union(rejected)
