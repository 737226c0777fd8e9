"""Validate raw feed lines ``(line_id, pull_date, payload)`` and parse them into documents."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from caseflow.functions.payloads import (
    array_items,
    to_json_object,
    parse_case_number,
    parse_number_field,
    object_fields,
    object_values,
)
from caseflow.functions.times import COLUMN_FORMATS, parse_time
from caseflow.operators import upsert
from caseflow.operators.ordering import (
    SplitWindow,
    lead,
    get_last_per_key,
    max_before,
    add_global_row_number,
    lag,
)
from caseflow.operators.parsing import parse_time_column, with_columns_once
from caseflow.schema import DOUBLE, FEED, FEED_KEYS, STORE

LOOK_BACK_DAYS = 2
# The order in which a case's lines are applied.
LINE_ORDER = ("version_time", "line_id")

_LINE_IDS_PER_PULL = 10**12
_HTTP_OK = 200


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``payloads`` or rejection ``reason``. The body is kept only for rejected responses.

    A body is either a JSON array of payloads or JSON Lines whose first line starts an object.
    """

    def trim_whitespace(text: Column) -> Column:
        return F.btrim(text, F.lit(" \t\r\n"))

    body = trim_whitespace(F.col("body"))
    succeeded = F.col("http_status").eqNullSafe(_HTTP_OK)
    lines = F.array_remove(F.transform(F.split(body, "\n"), trim_whitespace), "")
    payloads = F.when(succeeded & body.startswith("["), array_items(body)).when(
        succeeded & body.startswith("{"), lines
    )
    reason = (
        F.when(~succeeded, "failed")
        .when(body.startswith("["), "broken")
        .otherwise("unrecognised")
    )
    is_rejected = F.col("payloads").isNull()
    return with_columns_once(responses, {"payloads": payloads}).withColumns(
        {
            "reason": F.when(is_rejected, reason),
            "body": F.when(is_rejected, F.col("body")),
        }
    )


def explode_responses(
    responses: DataFrame, id_offset: int, keys: Mapping[str, str] = FEED_KEYS
) -> DataFrame:
    """Explode parsed responses into feed lines, numbered from ``id_offset + 1`` by response, then ``line_no``."""
    items = responses.select(
        "response_id", "pull_date", F.posexplode("payloads").alias("line_no", "payload")
    )
    return add_global_row_number(
        items, ["response_id", "line_no"], "line_id"
    ).withColumns(
        {
            "line_no": F.col("line_no") + 1,
            "line_id": F.col("line_id") + id_offset,
            "case_id": parse_case_number(
                object_fields(F.col("payload"))[keys["case_id"]]
            ),
        }
    )


def assign_line_ids(records: DataFrame, pull_date: dt.date) -> DataFrame:
    """Convert a pull's ``(place, payload)`` records to feed lines, with ids ordered by pull date, then ``place``."""
    numbered = add_global_row_number(records, ["place"], "line_no")
    line_id = F.col("line_no") + pull_date.toordinal() * _LINE_IDS_PER_PULL
    return numbered.select(
        line_id.alias("line_id"), F.lit(pull_date).alias("pull_date"), "payload"
    )


def _parse_payload_fields(lines: DataFrame) -> DataFrame:
    return with_columns_once(lines, {"fields": object_fields(F.col("payload"))})


def _filter_json_objects(lines: DataFrame) -> DataFrame:
    return _parse_payload_fields(lines).where(F.col("fields").isNotNull())


def validate_lines(
    lines: DataFrame,
    look_back_days: int | None = LOOK_BACK_DAYS,
    keys: Mapping[str, str] = FEED_KEYS,
) -> DataFrame:
    """Add each line's ``case_id``, ``version_time`` and first rejection ``reason``, if any.

    A line is stale if its case was updated more than ``look_back_days`` calendar days before its pull;
    None disables this check. Only the id and update time fields are validated.
    """
    fields = F.col("fields")
    parsed = with_columns_once(
        _parse_payload_fields(lines),
        {
            "case_id": parse_case_number(fields[keys["case_id"]]),
            "version_time": parse_time(
                fields[keys["updated"]], COLUMN_FORMATS["updated"]
            ),
        },
    )
    reason = (
        F.when(fields.isNull(), "not_object")
        .when(fields[keys["case_id"]].isNull(), "missing_id")
        .when(F.col("case_id").isNull(), "bad_id")
        .when(F.col("version_time").isNull(), "bad_updated")
    )
    if look_back_days is not None:
        reason = reason.when(
            F.datediff("pull_date", "version_time") > look_back_days, "stale"
        )
    return parsed.select(*FEED.names, "case_id", "version_time", reason.alias("reason"))


def to_documents(lines: DataFrame, keys: Mapping[str, str] = FEED_KEYS) -> DataFrame:
    """Parse payloads into the store's columns, dropping lines that aren't JSON objects.

    Timestamps remain strings, as in the store. ``extra_fields`` holds any unknown fields as a JSON object,
    and ``extra_values`` holds the same fields as a map of strings.
    """
    fields = F.col("fields")
    point_fields = F.col("point_fields")
    point_text = fields[keys["point"]]

    def parse_field(name: str) -> Column:
        if name == "case_id":
            return parse_case_number(fields[keys[name]])
        if name == "point":
            coords = STORE[name].dataType.names
            point = F.struct(
                *(
                    parse_number_field(point_text, point_fields, coord).alias(coord)
                    for coord in coords
                )
            )
            return F.when(point_fields.isNotNull(), point)
        if STORE[name].dataType == DOUBLE:
            return parse_number_field(F.col("payload"), fields, keys[name])
        return fields[keys[name]]

    def get_extras(field_map: Column) -> Column:
        return F.map_filter(field_map, lambda key, _: ~key.isin(list(keys.values())))

    extra_json = F.when(
        F.size(get_extras(fields)) > 0,
        to_json_object(get_extras(object_values(F.col("payload")))),
    )
    return (
        with_columns_once(
            _filter_json_objects(lines), {"point_fields": object_fields(point_text)}
        )
        .withColumns(
            {name: parse_field(name) for name in keys}
            | {"extra_values": get_extras(fields), "extra_fields": extra_json}
        )
        .drop("payload", "fields", "point_fields")
    )


def to_typed_records(
    lines: DataFrame, keys: Mapping[str, str] = FEED_KEYS
) -> DataFrame:
    """Apply ``to_documents``, then parse timestamps and list the unknown keys in ``extra_keys``."""
    extra_keys = F.sort_array(F.array_distinct(F.map_keys("extra_values")))
    timestamp_cols = {name: parse_time_column(name) for name in COLUMN_FORMATS}
    return to_documents(lines, keys).withColumns(
        timestamp_cols | {"extra_keys": extra_keys}
    )


def get_latest_documents(
    valid_lines: DataFrame, keys: Mapping[str, str] = FEED_KEYS
) -> DataFrame:
    """Return the document from each case's latest valid line, breaking timestamp ties by latest arrival."""
    lines = valid_lines.select("case_id", "version_time", "line_id", "payload")
    return to_documents(get_last_per_key(lines, ["case_id"], LINE_ORDER), keys).drop(
        "extra_values"
    )


def get_stored_digests(replaced: DataFrame) -> DataFrame:
    """Return each case's lowest stored ``record_id`` and that document's ``digest``."""
    return replaced.groupBy("case_id").agg(
        F.min("record_id").alias("record_id"),
        F.min_by("digest", "record_id").alias("digest"),
    )


def build_receipts(
    stored: DataFrame,
    documents: DataFrame,
    observation: Observation,
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Return each line's upsert ``outcome`` and target ``record_id``, applying lines in ``order_by`` order.

    ``documents`` holds the parsed lines with a ``digest``. ``stored`` is ``get_stored_digests`` for their cases.
    In the same pass, ``observation`` records ``cases_written`` and ``cases_changed`` (based on each case's last line).
    """
    digest = F.col("digest")
    stored = stored.select(
        "case_id",
        digest,
        digest.alias("stored_digest"),
        F.col("record_id").alias("stored_id"),
    )
    # The stored version has nulls in the ordering columns, so it sorts first.
    versions = documents.select("case_id", *order_by, "digest").unionByName(
        stored, allowMissingColumns=True
    )
    windowed = SplitWindow.of(versions, ["case_id"], order_by).scan(
        before=lag(digest),
        record_id=max_before(F.col("stored_id")),
        at_start=max_before(F.col("stored_digest")),
        after=lead(digest),
    )
    is_last = F.col("after").isNull()
    n_changed = F.count_if(is_last & ~digest.eqNullSafe(F.col("at_start"))).alias(
        "cases_changed"
    )
    observed = windowed.rows.observe(
        observation, F.count_if(is_last).alias("cases_written"), n_changed
    )
    outcome = upsert.outcome(F.col("before"), digest).alias("outcome")
    applied = observed.where(F.col("line_id").isNotNull())
    return applied.select(
        "line_id", "case_id", outcome, upsert.record_id().alias("record_id")
    )


def count_field_occurrences(
    lines: DataFrame, keys: Mapping[str, str] = FEED_KEYS
) -> DataFrame:
    """Count the JSON objects containing each top-level key per pull, and flag whether ``keys`` maps that key."""
    key = F.col("feed_key")
    # Add a null sentinel key to every line, so its count gives the total for the pull.
    line_keys = F.array_union(F.map_keys("fields"), F.array(F.lit(None).cast("string")))
    counts = (
        _filter_json_objects(lines)
        .withColumn("feed_key", F.explode(line_keys))
        .groupBy("pull_date", "feed_key")
        .agg(
            F.count("*").alias("lines_with_key"),
            F.count_if(F.col("fields")[key].isNull()).alias("null_values"),
        )
    )
    return counts.withColumns(
        {
            "share": F.col("lines_with_key")
            / F.max("lines_with_key").over(Window.partitionBy("pull_date")),
            "is_known": key.isin(list(keys.values())),
            "first_pull": F.min("pull_date").over(Window.partitionBy("feed_key")),
        }
    ).where(key.isNotNull())


def summarize_pull_health(
    lines: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Count accepted, stale and unreadable lines per pull, and measure the gap since the previous pull.

    ``missed_pulls`` counts the days skipped since the previous pull. The look-back window covers short gaps.
    ``uncovered_days`` counts the days outside that window, whose changes need a separate backfill.
    """
    reason = F.col("reason")
    pull_counts = (
        validate_lines(lines, look_back_days)
        .groupBy("pull_date")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(reason.isNull()).alias("accepted"),
            F.count_if(reason == "stale").alias("stale"),
            F.count_if(reason != "stale").alias("unreadable"),
        )
    )
    gap = F.datediff("pull_date", F.lag("pull_date").over(Window.orderBy("pull_date")))
    return pull_counts.withColumns(
        {
            "missed_pulls": F.greatest(gap - 1, F.lit(0)),
            "uncovered_days": F.greatest(gap - look_back_days, F.lit(0)),
        }
    )
