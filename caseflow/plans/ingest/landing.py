"""Jobs that convert raw feed downloads into numbered feed lines."""

import datetime as dt
from collections.abc import Mapping
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import feed
from caseflow.operators.sparse_joins import split_by_keys
from caseflow.scratch import materialize
from caseflow.sources import pulls
from caseflow.sources.files import read_json, require_disjoint_paths, write_json
from caseflow.sources.tables import Table, load_partitions, save

LANDING_SCHEMA = schema.build_schema(
    response_id=schema.BIGINT,
    line_no=schema.INT,
    line_id=schema.BIGINT,
    pull_date=schema.DATE,
    case_id=schema.BIGINT,
    payload=schema.STRING,
)


def land(
    spark: SparkSession,
    download: str,
    pull_date: dt.date,
    landing: str,
    pages: bool = False,
) -> DataFrame:
    """Assign line IDs to one downloaded pull's records, and write them to ``landing`` as JSON feed lines.

    Each file under ``download`` contains one record per line or, with ``pages``, a JSON array. Lines are
    written to a subdirectory per ``pull_date``, so a rerun overwrites only that pull.
    """
    require_disjoint_paths(spark, download, landing)
    records_df = (
        pulls.read_pages(spark, download)
        if pages
        else pulls.read_lines(spark, download)
    )
    return Table(f"{landing}/{pull_date}", "json").replace(
        feed.assign_line_ids(records_df, pull_date)
    )


def get_lines_table(landing: str) -> Table:
    """Return the table of feed lines written by ``land_responses``, for use as ingest input."""
    return Table(f"{landing}/lines", "json")


def land_responses(
    spark: SparkSession,
    download: Table,
    landing: str,
    keys: Mapping[str, str] = schema.FEED_KEYS,
) -> DataFrame:
    """Convert unprocessed responses into numbered feed lines, and return all lines in ``landing``.

    Each run adds a batch to ``lines`` and writes failed responses to ``quarantine`` with a ``reason``. An
    entry under ``log`` commits the batch; an uncommitted batch is overwritten by the next run.
    """
    require_disjoint_paths(spark, download.path, landing)
    batch_log = list(
        takewhile(
            bool,
            (
                read_json(spark, f"{landing}/log/{batch_id}.json")
                for batch_id in count()
            ),
        )
    )
    responses_df = download.read(spark, schema.RESPONSES, spread=True)
    batch_partition = f"batch={len(batch_log)}"
    if batch_log:
        committed_partitions = [
            f"batch={batch_id}" for batch_id in range(len(batch_log))
        ]
        processed_ids_df = load_partitions(
            spark,
            f"{landing}/seen",
            committed_partitions,
            schema.build_schema(response_id=schema.BIGINT),
        )
        responses_df = split_by_keys(
            responses_df, processed_ids_df.select("response_id")
        ).outside
    parsed_df = materialize(feed.parse_responses(responses_df))
    if not (batch_log and parsed_df.isEmpty()):
        line_id_offset = sum(entry["lines"] for entry in batch_log)
        lines_df = feed.explode_responses(parsed_df, line_id_offset, keys).select(
            *LANDING_SCHEMA.names
        )
        failed_df = parsed_df.where(F.col("reason").isNotNull()).drop("payloads")
        counts = {
            "lines": Table(f"{landing}/lines/{batch_partition}", "json")
            .replace(lines_df)
            .count(),
            "quarantined": save(
                failed_df, f"{landing}/quarantine/{batch_partition}"
            ).count(),
            "responses": save(
                parsed_df.select("response_id"), f"{landing}/seen/{batch_partition}"
            ).count(),
        }
        write_json(spark, f"{landing}/log/{len(batch_log)}.json", counts)
    return get_lines_table(landing).read(spark, LANDING_SCHEMA)
