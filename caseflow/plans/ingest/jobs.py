"""Jobs that validate feed lines, upsert a batch into a new snapshot, and export cases."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import feed, history, upsert
from caseflow.operators.documents import content_digest
from caseflow.operators.ordering import get_last_per_key
from caseflow.scratch import materialize
from caseflow.session import run_concurrently
from caseflow.sources.files import (
    read_json,
    require_disjoint_paths,
    run_once,
    write_json,
)
from caseflow.sources.tables import Table, load, save

COMPLETION_MARKER = "_COMPLETE.json"
RECEIPTS_SCHEMA = schema.build_schema(
    line_id=schema.BIGINT,
    case_id=schema.BIGINT,
    outcome=schema.STRING,
    record_id=schema.STRING,
)


def route_lines(
    lines_df: DataFrame,
    output: str,
    look_back_days: int | None = feed.LOOK_BACK_DAYS,
    keys: Mapping[str, str] = schema.FEED_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Write each line to ``verdict=accepted`` or, with its reason, to ``verdict=quarantined``; return both."""
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    saved_df = save(
        feed.validate_lines(lines_df, look_back_days, keys).withColumn(
            "verdict", verdict
        ),
        output,
        ["verdict"],
    )
    return saved_df.where(F.col("verdict") == "accepted"), saved_df.where(
        F.col("verdict") == "quarantined"
    )


def get_snapshot_table(output: str) -> Table:
    """Return the store snapshot table that ``ingest`` writes under ``output``."""
    return Table(f"{output}/store")


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the store snapshot of the completed ingest under ``output``, including each document's ``origin``."""
    if read_json(spark, f"{output}/{COMPLETION_MARKER}") is None:
        raise FileNotFoundError(f"{output} holds no completed ingest.")
    return spark.read.parquet(get_snapshot_table(output).path)


def read_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-line outcomes of the ingest under ``output``."""
    return load(spark, f"{output}/receipts", RECEIPTS_SCHEMA)


def ingest(
    spark: SparkSession,
    landing: Table,
    store: Table,
    output: str,
    look_back_days: int = feed.LOOK_BACK_DAYS,
    keys: Mapping[str, str] = schema.FEED_KEYS,
    by_pull: bool = False,
) -> dict:
    """Upsert recent lines from ``landing`` into a new snapshot of ``store``, and return the counts.

    Each case's lines are applied in update-time order or, with ``by_pull``, as if pulls were ingested sequentially.
    Under ``output``, writes the validated ``lines``, the new ``store``, ``receipts`` for all lines, ``inserted_ids``
    and finally a completion marker with the counts. All are line counts, except ``cases_written``, its subset
    ``cases_changed``, and ``documents``, the size of the new store.

    The input store is never modified. Rerunning restarts an interrupted ingest and is a no-op for a completed one.
    """
    require_disjoint_paths(spark, store.path, output)
    require_disjoint_paths(spark, landing.path, output)
    order_columns = ("pull_date", *feed.LINE_ORDER) if by_pull else feed.LINE_ORDER

    def run_ingest() -> dict:
        digest = content_digest()
        store_df = store.read_documents(spark, spread=True)
        lines_df = landing.read(spark, schema.FEED)
        accepted_df, quarantined_df = route_lines(
            lines_df, f"{output}/lines", look_back_days, keys
        )
        incoming_df = feed.to_documents(
            accepted_df.select(*order_columns, "payload"), keys
        ).drop("extra_values")
        incoming_df = materialize(incoming_df.select("*", digest))
        upsert_result = upsert.upsert(
            store_df,
            get_last_per_key(incoming_df, ["case_id"], order_columns).select(
                schema.DOCUMENT.names[1:]
            ),
        )
        replaced_df = materialize(
            feed.get_stored_digests(
                upsert_result.replaced.select("record_id", "case_id", digest)
            )
        )
        upsert_result, case_observation = (
            replace(upsert_result, replaced=replaced_df),
            Observation(),
        )
        line_counts, n_documents = run_concurrently(
            spark,
            [
                lambda: _save_receipts(
                    feed.build_receipts(
                        replaced_df, incoming_df, case_observation, order_columns
                    ),
                    quarantined_df,
                    output,
                ),
                lambda: _save_snapshot(upsert_result.state(), output),
            ],
        )
        return line_counts | case_observation.get | {"documents": n_documents}

    inputs = {
        "landing": landing,
        "store": store,
        "look_back_days": look_back_days,
        "keys": dict(keys),
        "order": order_columns,
    }
    return run_once(spark, f"{output}/{COMPLETION_MARKER}", inputs, run_ingest)


def _save_receipts(
    applied_df: DataFrame, quarantined_df: DataFrame, output: str
) -> dict:
    """Write the receipts and inserted IDs, and return the line counts observed during the write."""
    observation = Observation()
    rejected_df = quarantined_df.select(
        "line_id", "case_id", F.lit("rejected").alias("outcome")
    )
    observed_df = applied_df.unionByName(rejected_df, allowMissingColumns=True).observe(
        observation, *upsert.outcome_counts()
    )
    receipts_df = save(observed_df, f"{output}/receipts")
    save(
        receipts_df.where(F.col("outcome") == "inserted").select(
            "case_id", "record_id"
        ),
        f"{output}/inserted_ids",
    )
    return observation.get


def _save_snapshot(documents_df: DataFrame, output: str) -> int:
    """Write the store snapshot, and return the document count observed during the write."""
    observation = Observation()
    get_snapshot_table(output).replace(
        documents_df.observe(observation, F.count("*").alias("documents"))
    )
    return observation.get["documents"]


def push_changes(spark: SparkSession, ingested: str, target: Table) -> DataFrame:
    """Append the documents replaced or inserted by the ingest under ``ingested`` to ``target``, and return them.

    This keeps a document database in sync without a full export. The connector must upsert by
    record ID. Replacements inherit that ID, which makes the push idempotent.
    """
    require_disjoint_paths(spark, ingested, target.path)
    changed_df = (
        read_snapshot(spark, ingested).where(F.col("origin") != "kept").drop("origin")
    )
    target.append(changed_df)
    return changed_df


def upsert_batch(
    spark: SparkSession, archive: Table, updates: Table, output: str
) -> DataFrame:
    """Upsert all ``updates`` as one batch, and return the new snapshot. The archive is not modified.

    Under ``output``, writes the snapshot to ``cases``, updates with a null case ID to ``rejected``,
    and the rejected count to ``counts.json``.
    """
    require_disjoint_paths(spark, archive.path, output)
    require_disjoint_paths(spark, updates.path, output)
    batch_df = updates.read(spark, schema.UPDATES)
    upsert_result = upsert.upsert(
        archive.read(spark, schema.ARCHIVE, spread=True),
        upsert.get_latest_updates(batch_df),
    )
    snapshot_df, n_rejected = run_concurrently(
        spark,
        [
            lambda: save(upsert_result.state(), f"{output}/cases"),
            lambda: save(
                batch_df.where(F.col("case_id").isNull()), f"{output}/rejected"
            ).count(),
        ],
    )
    write_json(spark, f"{output}/counts.json", {"rejected": n_rejected})
    return snapshot_df


def audit_batch(
    spark: SparkSession, archive: Table, updates: Table, output: str
) -> DataFrame:
    """Dry-run the upsert and return each update's outcome, without modifying the archive.

    Writes ``outcomes``, ``inserted_ids`` and ``counts.json`` under ``output``.
    """
    require_disjoint_paths(spark, archive.path, output)
    require_disjoint_paths(spark, updates.path, output)
    batch_df = updates.read(spark, schema.UPDATES)
    replayed_df = upsert.replay(
        upsert.get_matching_rows(archive.read(spark, schema.ARCHIVE), batch_df),
        batch_df,
    )
    outcomes_df = save(
        replayed_df.select("update_id", "case_id", "outcome"), f"{output}/outcomes"
    )
    save(
        outcomes_df.where(F.col("outcome") == "inserted").select("case_id"),
        f"{output}/inserted_ids",
    )
    write_json(
        spark,
        f"{output}/counts.json",
        outcomes_df.agg(*upsert.outcome_counts()).first().asDict(),
    )
    return outcomes_df


def compare_stores(
    spark: SparkSession, old: Table, new: Table, output: str
) -> DataFrame:
    """Save and return the documents that differ between two stores, to verify an ingest or a migration."""
    require_disjoint_paths(spark, old.path, output)
    require_disjoint_paths(spark, new.path, output)
    old_df, new_df = (store.read_documents(spark, spread=True) for store in (old, new))
    return save(history.diff_snapshots(old_df, new_df), output)


def extract(
    spark: SparkSession, archive: Table, output: str, cutoff: dt.date | None = None
) -> DataFrame:
    """Write the cases updated since ``cutoff`` (default: two days ago) as JSON records, and return them."""
    require_disjoint_paths(spark, archive.path, output)
    cutoff = cutoff or dt.date.today() - dt.timedelta(days=feed.LOOK_BACK_DAYS)
    return Table(output, "json").replace(
        history.filter_updated_since(archive.read(spark, schema.ARCHIVE), cutoff)
    )


def export_store(spark: SparkSession, store: Table, target: Table) -> DataFrame:
    """Overwrite ``target`` with all documents in the store, and return the reloaded export."""
    require_disjoint_paths(spark, store.path, target.path)
    return target.replace(store.read_documents(spark, spread=True))
