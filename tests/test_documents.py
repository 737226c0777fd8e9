"""Tests for parsing responses into documents: strict JSON, landing, unknown fields and receipts.

All responses and payloads defined here, including the malformed ones, are synthetic.
"""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.functions import payloads
from caseflow.functions.times import COLUMN_FORMATS
from caseflow.operators import documents, feed, history
from caseflow.plans.ingest import jobs, landing, queries
from caseflow.sources.data_folder import get_responses_table
from caseflow.sources.tables import Table, from_records
from tests.support import data_dir, stopping_at, write_table

PULL_DATE = dt.date(2026, 3, 10)
RECENT_UPDATE_FIELD = '"updated_datetime":"2026-03-09T10:00:00.000"'


def strictly(text):
    """Parse strict JSON without losing numeric precision, returning None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return None


def make_feed_lines(*texts):
    return [
        {"line_id": line_id, "pull_date": PULL_DATE, "payload": text}
        for line_id, text in enumerate(texts, 1)
    ]


def test_fuzzed_json_parsing_matches_strict_parser(spark):
    rng = random.Random(0)
    valid_json = r'{"a": -0.10e+400, "b\":" : [1, "2\\", null, {"c": "x:\n", "d": 12345678901234567890.50}], "a": true}'
    texts = []
    for _ in range(4000):
        text = rng.choice([valid_json, f'[{valid_json}, "7" ,\n7, null]'])
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice([*'"\\,:[]{} 0-.e', ""])
            + text[pos + rng.randrange(3) :]
        )
    text = F.col("text")
    parsed_df = from_records(
        spark,
        ({"text": value} for value in texts),
        schema.build_schema(text=schema.STRING),
    ).select(
        text,
        payloads.to_json_object(payloads.object_values(text)),
        payloads.array_items(text),
        payloads.object_fields(text),
    )
    for raw_text, object_json, items, fields in parsed_df.collect():
        expected = strictly(raw_text)
        assert (object_json and strictly(object_json)) == (
            expected if isinstance(expected, dict) else None
        ), raw_text
        assert (items and list(map(strictly, items))) == (
            expected if isinstance(expected, list) else None
        ), raw_text
        assert (fields is not None) == isinstance(expected, dict), raw_text


def test_rejects_trailing_text_and_preserves_number_literals(spark):
    valid_json = f'{{"service_request_id":7,{RECENT_UPDATE_FIELD},"street":1.50,"address":12345678901.0,"point_geom":{{"at":[1.0]}}}}'
    texts = [
        valid_json,
        valid_json + ',{"end of payload":1}] junk',
        valid_json + ",{}]",
        valid_json.replace(":7,", ":-0,"),
    ]
    lines_df = from_records(spark, make_feed_lines(*texts), schema.FEED)
    reasons = [
        row.reason for row in feed.validate_lines(lines_df).orderBy("line_id").collect()
    ]
    assert reasons == [None, "not_object", "not_object", "bad_id"]
    records_df = (
        feed.to_typed_records(lines_df)
        .orderBy("line_id")
        .select("case_id", "street", "address", "point_geom")
    )
    assert records_df.collect() == [
        (case_id, "1.50", "12345678901.0", '{"at":[1.0]}') for case_id in (7, None)
    ]


def test_landing_is_idempotent_and_quarantines_bad_responses(spark, tmp_path):
    responses = [
        (200, '\n [ {"service_request_id":\n "07", "x": 0.10}, null, "a\\nb" ]'),
        (200, '{"service_request_id":8}\r\n\r\n {"cut\u2028off \n'),
        (200, "[]"),
        (200, '[{"service_request_id":9},'),
        (200, "<html>"),
        (200, None),
        (503, "[1]"),
        (None, None),
        (200, "[{}]"),
    ]
    rows = [
        dict(zip(schema.RESPONSES.names, (10**18 + i, PULL_DATE, *response)))
        for i, response in enumerate(responses)
    ]
    initial_table, full_table = (
        write_table(tmp_path / f"{n}.parquet", rows[:n], schema.RESPONSES)
        for n in (8, 9)
    )
    landing_dir = f"{tmp_path}/landing"
    landing.land_responses(spark, initial_table, landing_dir)
    with stopping_at(landing, "write_json"):
        landing.land_responses(spark, full_table, landing_dir)
    for _ in range(2):
        lines_df = landing.land_responses(spark, full_table, landing_dir).orderBy(
            "line_id"
        )
        assert lines_df.select(
            "line_no", "line_id", "case_id", "payload"
        ).collect() == [
            (1, 1, 7, '{"service_request_id":"07","x":0.10}'),
            (2, 2, None, "null"),
            (3, 3, None, '"a\\nb"'),
            (1, 4, 8, '{"service_request_id":8}'),
            (2, 5, None, '{"cut\u2028off'),
            (1, 6, None, "{}"),
        ]
    quarantined = (
        spark.read.parquet(f"{landing_dir}/quarantine").orderBy("response_id").collect()
    )
    assert [row.reason for row in quarantined] == [
        "broken",
        "unrecognised",
        "unrecognised",
        "failed",
        "failed",
    ]
    assert [(row.http_status, row.body) for row in quarantined] == responses[3:8]
    assert landing.get_lines_table(landing_dir).read(spark, schema.FEED).count() == 6


def test_landed_lines_match_python_reference(spark):
    input_dir, expected = data_dir("sf0.01"), []
    responses_df = (
        get_responses_table(input_dir)
        .read(spark, schema.RESPONSES)
        .where("http_status = 200")
    )
    for response in responses_df.orderBy("response_id").collect():
        body = (response.body or "").strip(" \t\r\n")
        if body.startswith("["):
            expected += [(strictly, item) for item in strictly(body) or []]
        elif body.startswith("{"):
            expected += [
                (str, line.strip(" \t\r"))
                for line in body.split("\n")
                if line.strip(" \t\r")
            ]
    lines = queries.land_pull(spark, input_dir).orderBy("line_id").collect()
    assert all(
        parse(line.payload) == value
        for line, (parse, value) in zip(lines, expected, strict=True)
    )


def test_snapshot_diff_detects_change_in_each_field(spark):
    def make_changed_value(name):
        if name in COLUMN_FORMATS:
            return "2026-01-01T00:00:00.000"
        values_by_type = {
            schema.STRING: '{"a":1}',
            schema.DOUBLE: 1.0,
            schema.BIGINT: 1,
        }
        return values_by_type.get(schema.DOCUMENT[name].dataType, {"longitude": 1.0})

    field_names = documents.COMPARED_FIELDS
    assert {*schema.FEED_KEYS, "extra_fields"} == set(field_names)
    old_df = from_records(
        spark, ({"record_id": name} for name in field_names), schema.DOCUMENT
    )
    new_df = from_records(
        spark,
        ({"record_id": name, name: make_changed_value(name)} for name in field_names),
        schema.DOCUMENT,
    )
    changes = history.diff_snapshots(old_df, new_df).collect()
    assert {row.record_id: row.fields for row in changes} == {
        name: [name] for name in field_names
    }


def test_receipts_compare_full_document_with_previous_version(
    spark, tmp_path, either_plan
):
    outcomes_by_suffix = {
        ',"point":{},"zone":null': "unchanged",
        ',"street":"MAIN"': "modified",
        ',"street":"MAIN","zone":{"a":1.0,"b":[]}': "modified",
        ',"zone":{"b":[],"a":1},"street":"MAIN"': "unchanged",
        ',"zone":{"b":[],"a":"1"},"street":"MAIN"': "modified",
    }
    texts = [
        f'{{"service_request_id":1,{RECENT_UPDATE_FIELD}{suffix}}}'
        for suffix in outcomes_by_suffix
    ]
    texts += [f'{{"service_request_id":2,{RECENT_UPDATE_FIELD}}}'] * 2 + [
        '{"service_request_id":3}'
    ]
    stored_rows = [
        {"record_id": "a", "case_id": 1, "updated": "03/09/2026 10:00:00 AM"},
        {"record_id": "b", "case_id": 1},
    ]
    lines_table = write_table(
        tmp_path / "lines.parquet", make_feed_lines(*texts), schema.FEED
    )
    jobs.ingest(
        spark,
        lines_table,
        write_table(tmp_path / "store.parquet", stored_rows, schema.STORE),
        f"{tmp_path}/out",
    )
    new_id = (
        jobs.read_snapshot(spark, f"{tmp_path}/out")
        .where("case_id = 2")
        .first()
        .record_id
    )
    assert jobs.read_receipts(spark, f"{tmp_path}/out").orderBy("line_id").drop(
        "line_id"
    ).collect() == [
        *((1, outcome, "a") for outcome in outcomes_by_suffix.values()),
        (2, "inserted", new_id),
        (2, "unchanged", new_id),
        (3, "rejected", None),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/inserted_ids").collect() == [(2, new_id)]


@pytest.mark.parametrize("store_format", ["parquet", "json"])
def test_unknown_fields_are_preserved_across_ingest_push_and_export(
    spark, tmp_path, store_format
):
    def run_ingest(run_name, store, *texts):
        lines_table = write_table(
            tmp_path / f"{run_name}.parquet", make_feed_lines(*texts), schema.FEED
        )
        jobs.ingest(spark, lines_table, store, f"{tmp_path}/{run_name}")
        return jobs.get_snapshot_table(f"{tmp_path}/{run_name}")

    store, store_schema = Table(
        f"{tmp_path}/store", store_format
    ), schema.extend_schema(schema.STORE, **{"a.b": schema.STRING})
    store.replace(
        from_records(
            spark, [{"record_id": "a", "case_id": 9, "a.b": "other"}], store_schema
        )
    )
    unknown_fields = '"status":1,"status":"true","record_id":[1.50],"gone":null'
    store = run_ingest(
        "first",
        store,
        *(
            f'{{"service_request_id":{case_id},{RECENT_UPDATE_FIELD},{unknown_fields}}}'
            for case_id in (1, 2)
        ),
    )
    pushed_table = Table(f"{tmp_path}/pushed", "json")
    jobs.push_changes(spark, f"{tmp_path}/first", pushed_table)
    assert documents.unknown_fields(pushed_table.read_documents(spark)).count() == 4
    store = run_ingest(
        "second", store, f'{{"service_request_id":2,{RECENT_UPDATE_FIELD}}}'
    )
    exported_df = jobs.export_store(spark, store, Table(f"{tmp_path}/export", "json"))
    assert exported_df.orderBy("case_id").select("status", "`a.b`").collect() == [
        (None, None)
    ] * 2 + [(None, "other")]
    assert documents.unknown_fields(exported_df).collect() == [
        (1, "status", 1, "string", "true", '"true"'),
        (1, "record_id", 1, "array", None, "[1.50]"),
    ]
