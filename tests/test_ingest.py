"""Tests for the outputs and failure recovery of the ingest and upsert jobs."""

import datetime as dt
import json

import pytest
from hypothesis import given, strategies
from hypothesis import settings as search_settings

from caseflow import schema
from caseflow.operators import feed, upsert
from caseflow.plans.ingest import catch_up, jobs, queries, year_folders
from caseflow.plans.ingest.landing import land
from caseflow.sources import layered
from caseflow.sources.data_folder import (
    get_archive_table,
    land_feed,
    read_updates,
    get_store_table,
    get_updates_table,
)
from caseflow.sources.tables import Table, from_records
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    counting_scans,
    get_file_mtimes,
    read_json,
    settings,
    stopping_at,
    write_data_folder,
    write_table,
)

PULL_DATE = dt.date(2026, 3, 10)


def make_feed_line(line_id, case_id, updated, **fields):
    payload = {
        "service_request_id": case_id,
        "updated_datetime": f"{updated}:00:00.000",
        **fields,
    }
    return {"line_id": line_id, "pull_date": PULL_DATE, "payload": json.dumps(payload)}


@pytest.fixture
def small_ingest(tmp_path):
    documents = [
        {
            "record_id": "b",
            "case_id": 1,
            "updated": "03/01/2026 09:00:00 AM",
            "status": "Open",
            "street": "MAIN",
        },
        {
            "record_id": "a",
            "case_id": 1,
            "updated": "03/30/2026 09:00:00 AM",
            "status": "Open",
        },
        {"record_id": "c", "case_id": 2, "updated": "03/09/2026 09:00:00 AM"},
        {"record_id": "d", "case_id": None},
    ]
    lines = [
        make_feed_line(1, "01", "2026-03-09T10", status_description="First"),
        make_feed_line(2, 1, "2026-03-09T10", status_description="Tied but later"),
        make_feed_line(3, 1, "2026-03-09T09", status_description="Older"),
        make_feed_line(4, 2, "2026-03-09T09"),
        make_feed_line(5, 3, "2026-03-08T00", point={"latitude": "37.5"}, area="Docks"),
        make_feed_line(6, 4, "2026-03-07T23"),
    ]
    landing_table = write_table(tmp_path / "landing.parquet", lines, schema.FEED)
    return landing_table, write_table(
        tmp_path / "store.parquet", documents, schema.STORE
    )


def test_landed_line_ids_are_ordered_by_pull_file_and_line(spark, tmp_path):
    download_dir = tmp_path / "download"
    payloads = [f'{{"service_request_id":{case_id}}}' for case_id in range(300)]
    download_dir.mkdir()
    (download_dir / "a.txt").write_text("\n".join(payloads[:40]))
    (download_dir / "b.txt").write_text("\n".join(payloads[40:]))
    pull_dates = [PULL_DATE, PULL_DATE + dt.timedelta(days=1)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        for pull_date in (*reversed(pull_dates), PULL_DATE):
            land(spark, str(download_dir), pull_date, f"{tmp_path}/landing")
    lines = sorted(
        Table(f"{tmp_path}/landing/*", "json").read(spark, schema.FEED).collect()
    )
    assert [line[1:] for line in lines] == [
        (pull_date, payload) for pull_date in pull_dates for payload in payloads
    ]
    assert len({line.line_id for line in lines}) == len(lines)


def test_ingests_landed_pages_and_quarantines_error_page(spark, small_ingest, tmp_path):
    download_dir = tmp_path / "download"
    records = [
        make_feed_line(0, 8, "2026-03-09T10", lat=37.5),
        make_feed_line(0, "2", "2026-03-09T11"),
    ]
    download_dir.mkdir()
    (download_dir / "1.json").write_text(
        "[" + ",\n".join(record["payload"] for record in records) + "]"
    )
    # Synthetic error page.
    (download_dir / "2.json").write_text("<html>\nBusy</html>")
    land(spark, str(download_dir), PULL_DATE, f"{tmp_path}/landing", pages=True)
    counts = jobs.ingest(
        spark,
        Table(f"{tmp_path}/landing/{PULL_DATE}", "json"),
        small_ingest[1],
        f"{tmp_path}/out",
    )
    line_counts = {"rejected": 1, "inserted": 1, "matched": 1, "modified": 1}
    assert counts == line_counts | {
        "cases_written": 2,
        "cases_changed": 2,
        "documents": 5,
    }
    assert (
        spark.read.parquet(f"{tmp_path}/out/lines/verdict=quarantined").first().payload
        == "<html>\nBusy</html>"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/store")
        .where("case_id = 8")
        .first()
        .latitude
        == 37.5
    )


def test_pull_gap_longer_than_lookback_reports_uncovered_days(spark):
    lines = (
        {"line_id": day, "pull_date": PULL_DATE + dt.timedelta(days=day)}
        for day in (0, 1, 3, 8)
    )
    pulls = sorted(
        feed.summarize_pull_health(from_records(spark, lines, schema.FEED)).collect()
    )
    assert [(pull.missed_pulls, pull.uncovered_days) for pull in pulls] == [
        (0, 0),
        (0, 0),
        (1, 0),
        (4, 3),
    ]


def test_compare_stores_reports_ingest_changes_and_ignores_format_differences(
    spark, small_ingest, tmp_path
):
    jobs.ingest(spark, *small_ingest, f"{tmp_path}/out")
    changes_df = jobs.compare_stores(
        spark,
        small_ingest[1],
        jobs.get_snapshot_table(f"{tmp_path}/out"),
        f"{tmp_path}/changes",
    )
    assert sorted(row[1:] for row in changes_df.collect()) == [
        (1, "changed", ["updated", "status"]),
        (1, "removed", []),
        (3, "added", []),
    ]


def test_ingest_scans_store_once_to_match_and_once_to_copy(
    spark, small_ingest, tmp_path, either_plan
):
    with counting_scans(spark, small_ingest[1]) as get_scan_count:
        jobs.ingest(spark, *small_ingest, f"{tmp_path}/out")
    assert get_scan_count() == 2


def test_ingest_counts_documents_without_rereading_snapshot(
    spark, small_ingest, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    original_replace = Table.replace

    def replace_with_read_guard(table, *args):
        written_df = original_replace(table, *args)
        return (
            written_df.where("raise_error('read back') IS NULL")
            if table == jobs.get_snapshot_table(output_dir)
            else written_df
        )

    monkeypatch.setattr(Table, "replace", replace_with_read_guard)
    assert (
        jobs.ingest(spark, *small_ingest, output_dir)["documents"]
        == jobs.read_snapshot(spark, output_dir).count()
        == 4
    )


# Synthetic feed lines with null and duplicate ids.
EDGE_CASE_LINES = [
    make_feed_line(0, 1, "2026-03-09T08"),
    *[make_feed_line(1, 1, "2026-03-09T09")] * 6,
    make_feed_line(None, 2, "2026-03-09T10"),
    make_feed_line(3, 3, "2026-03-09T09"),
    make_feed_line(4, None, "2026-03-09T09"),
    {"line_id": 5, "pull_date": PULL_DATE},
]
EDGE_CASE_DOCUMENTS = [
    *[{"record_id": "a", "case_id": 1, "updated": "03/09/2026 09:00:00 AM"}] * 2,
    {"record_id": "b", "case_id": 1, "digest": "replaced"},
    {"record_id": "c", "case_id": 2},
    {"record_id": None, "case_id": 3, "updated": "03/09/2026 09:00:00 AM"},
    {"record_id": "e", "case_id": None, "digest": "own", "old": "own"},
]


@pytest.mark.parametrize(
    ("lines", "documents", "expected"),
    [
        (EDGE_CASE_LINES, EDGE_CASE_DOCUMENTS, (2, 1, 7, 2, 3, 2, 4)),
        (EDGE_CASE_LINES, [], (2, 2, 6, 1, 3, 3, 3)),
        (EDGE_CASE_LINES[-2:], EDGE_CASE_DOCUMENTS, (2, 0, 0, 0, 0, 0, 6)),
        ([], EDGE_CASE_DOCUMENTS, (0, 0, 0, 0, 0, 0, 6)),
        ([], [], (0, 0, 0, 0, 0, 0, 0)),
    ],
)
def test_ingest_counts_for_edge_case_and_empty_inputs(
    spark, tmp_path, either_plan, lines, documents, expected
):
    store_schema = schema.extend_schema(
        schema.STORE, digest=schema.STRING, old=schema.STRING
    )
    store = write_table(tmp_path / "store.parquet", documents, store_schema)
    counts = jobs.ingest(
        spark,
        write_table(tmp_path / "lines.parquet", lines, schema.FEED),
        store,
        f"{tmp_path}/out",
    )
    count_names = (
        "rejected",
        "inserted",
        "matched",
        "modified",
        "cases_written",
        "cases_changed",
        "documents",
    )
    assert counts == dict(zip(count_names, expected))
    written_df = jobs.read_snapshot(spark, f"{tmp_path}/out").where("origin != 'kept'")
    assert (
        written_df.select("digest", "old").collect()
        == [(None, None)] * counts["cases_written"]
    )


def test_ingest_writes_snapshot_counts_ids_and_quarantine(
    spark, small_ingest, tmp_path
):
    output_dir = f"{tmp_path}/out"
    counts = jobs.ingest(
        spark,
        *small_ingest,
        output_dir,
        keys=schema.FEED_KEYS | {"neighborhood": "area"},
    )
    line_counts = {"rejected": 1, "inserted": 1, "matched": 4, "modified": 3}
    assert counts == line_counts | {
        "cases_written": 3,
        "cases_changed": 2,
        "documents": 4,
    }
    assert read_json(f"{output_dir}/{jobs.COMPLETION_MARKER}")["summary"] == counts
    assert [
        row.case_id
        for row in spark.read.parquet(f"{output_dir}/inserted_ids").collect()
    ] == [3]
    assert (
        spark.read.parquet(f"{output_dir}/lines/verdict=quarantined").first().reason
        == "stale"
    )
    assert spark.read.parquet(f"{output_dir}/lines/verdict=accepted").count() == 5
    rows_by_case = {
        row.case_id: row
        for row in jobs.get_snapshot_table(output_dir)
        .read(spark, schema.STORE)
        .collect()
    }
    assert (
        rows_by_case[1].record_id,
        rows_by_case[1].status,
        rows_by_case[1].street,
    ) == ("a", "Tied but later", None)
    assert (
        len(rows_by_case[3].record_id),
        tuple(rows_by_case[3].point),
        rows_by_case[3].neighborhood,
    ) == (24, (37.5, None), "Docks")


def test_only_replaced_and_inserted_documents_are_pushed(spark, small_ingest, tmp_path):
    jobs.ingest(spark, *small_ingest, f"{tmp_path}/out")
    jobs.push_changes(
        spark,
        f"{tmp_path}/out",
        Table(f"{tmp_path}/pushed", "json", headings=schema.DOWNLOAD_HEADINGS),
    )
    pushed = sorted(
        spark.read.json(f"{tmp_path}/pushed").select("CaseID", "_id").collect()
    )
    assert [row.CaseID for row in pushed] == [1, 2, 3]
    assert [row["_id"] for row in pushed[:2]] == ["a", "c"]


def test_interrupted_ingest_writes_no_marker_and_completes_on_rerun(
    spark, small_ingest, tmp_path
):
    output_dir = tmp_path / "out"
    input_mtimes = get_file_mtimes(tmp_path)
    with stopping_at(Table, "replace", lambda table, *_: table.path.endswith("/store")):
        jobs.ingest(spark, *small_ingest, str(output_dir))
    assert not (output_dir / jobs.COMPLETION_MARKER).exists()
    with pytest.raises(FileNotFoundError, match="no completed ingest"):
        jobs.push_changes(spark, str(output_dir), Table(f"{tmp_path}/pushed"))
    assert jobs.ingest(spark, *small_ingest, str(output_dir))["documents"] == 4
    output_mtimes = get_file_mtimes(output_dir)
    jobs.ingest(spark, *small_ingest, str(output_dir))
    assert get_file_mtimes(tmp_path) == input_mtimes | output_mtimes


def test_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    landing_table = land_feed(spark, awkward_dir, f"{tmp_path}/landing")
    first_snapshot, second_snapshot = (
        jobs.get_snapshot_table(f"{tmp_path}/{name}") for name in ("first", "second")
    )
    jobs.ingest(spark, landing_table, get_store_table(awkward_dir), f"{tmp_path}/first")
    counts = jobs.ingest(spark, landing_table, first_snapshot, f"{tmp_path}/second")
    assert counts["matched"] > 0 and counts["cases_changed"] == counts["inserted"] == 0
    assert_same_rows(
        second_snapshot.read(spark, schema.STORE),
        first_snapshot.read(spark, schema.STORE),
    )


def test_typed_records_preserve_unknown_fields_and_count_duplicate_keys_once(spark):
    payload = '{"zone":"4","flags":["a"],"zone":"4","Lat":null}'
    lines_df = from_records(
        spark, [{"line_id": 1, "pull_date": PULL_DATE, "payload": payload}], schema.FEED
    )
    record = feed.to_typed_records(lines_df).first()
    assert record.extra_keys == ["Lat", "flags", "zone"]
    assert record.extra_values == {"zone": "4", "flags": '["a"]', "Lat": None}
    assert {
        row.lines_with_key for row in feed.count_field_occurrences(lines_df).collect()
    } == {1}


def test_export_overwrites_previous_export(spark, awkward_dir, small_ingest, tmp_path):
    target = Table(f"{tmp_path}/export", "json", {"compression": "gzip"})
    jobs.export_store(spark, small_ingest[1], target)
    reloaded_df = jobs.export_store(spark, get_store_table(awkward_dir), target)
    assert_matches_reference_sql(
        reloaded_df.select(*schema.STORE.names),
        queries.store_export_reload,
        awkward_dir,
    )


def test_extract_defaults_to_two_day_lookback(spark, tmp_path):
    cutoff = dt.datetime.combine(dt.date.today() - dt.timedelta(days=2), dt.time())
    updated_by_id = {
        "in": cutoff,
        "out": cutoff - dt.timedelta(microseconds=1),
        "never": None,
    }
    records = [
        {"record_id": record_id, "updated": updated}
        for record_id, updated in updated_by_id.items()
    ]
    jobs.extract(
        spark,
        write_table(tmp_path / "cases.parquet", records, schema.ARCHIVE),
        f"{tmp_path}/extract",
    )
    extracted = [
        json.loads(line)
        for path in (tmp_path / "extract").glob("*.json")
        for line in path.open()
    ]
    assert [record["record_id"] for record in extracted] == ["in"]


def test_extract_handles_max_timestamp(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path, case_archive=[{"record_id": "a", "updated": dt.datetime.max}]
    )
    assert [
        row.cutoff for row in queries.incremental_extract(spark, input_dir).collect()
    ] == [dt.date(9999, 12, 30)]


VERSIONS_STRATEGY = strategies.lists(
    strategies.fixed_dictionaries(
        {
            "case_id": strategies.sampled_from([None, 1, 2, 3, 4]),
            "updated": strategies.sampled_from(
                [None, at("2026-03-01"), at("2026-03-02")]
            ),
            "status": strategies.sampled_from([None, "Open"]),
        }
    ),
    max_size=14,
)


@search_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(stored=VERSIONS_STRATEGY, batch=VERSIONS_STRATEGY)
def test_upsert_matches_sequential_updates(spark, stored, batch):
    expected_state, expected_outcomes = list(stored), {}
    for update_id in sorted(
        range(len(batch)), key=lambda i: batch[i]["updated"] or dt.datetime.min
    ):
        update = batch[update_id]
        matches = [row for row in expected_state if row["case_id"] == update["case_id"]]
        if update["case_id"] is None:
            expected_outcomes[update_id] = "rejected"
            continue
        expected_outcomes[update_id] = (
            "inserted"
            if not matches
            else "unchanged" if matches[0] == update else "modified"
        )
        expected_state = [row for row in expected_state if row not in matches] + [
            update
        ]

    archive_df = from_records(
        spark,
        (row | {"record_id": f"{n:03}"} for n, row in enumerate(stored)),
        schema.ARCHIVE,
    )
    updates_df = from_records(
        spark, (row | {"update_id": n} for n, row in enumerate(batch)), schema.UPDATES
    )
    replay_df = upsert.replay(
        upsert.get_matching_rows(archive_df, updates_df), updates_df
    )
    assert {
        row.update_id: row.outcome for row in replay_df.collect()
    } == expected_outcomes
    new_state_df = upsert.upsert(
        archive_df, upsert.get_latest_updates(updates_df)
    ).state()
    assert_same_rows(
        new_state_df.select(*schema.CASE_FIELDS),
        from_records(spark, expected_state, schema.CASE),
    )


def test_batch_jobs_write_counts(spark, awkward_dir, tmp_path):
    tables = get_archive_table(awkward_dir), get_updates_table(awkward_dir)
    state_df = jobs.upsert_batch(spark, *tables, f"{tmp_path}/upsert")
    outcomes = [
        row.outcome
        for row in jobs.audit_batch(spark, *tables, f"{tmp_path}/audit").collect()
    ]
    counts = {
        outcome: outcomes.count(outcome)
        for outcome in ("rejected", "inserted", "modified")
    }
    matched_count = counts["modified"] + outcomes.count("unchanged")
    assert read_json(tmp_path / "audit/counts.json") == counts | {
        "matched": matched_count
    }
    assert read_json(tmp_path / "upsert/counts.json") == {
        "rejected": counts["rejected"]
    }
    assert (
        spark.read.parquet(f"{tmp_path}/upsert/rejected").count()
        == counts["rejected"]
        > 0
    )
    inserted_df = state_df.where("origin = 'inserted'").select("case_id")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/audit/inserted_ids"), inserted_df)


def logging_the_third_pull(_, path, __):
    return path.endswith("log/2.json")


def test_backfill_resumes_after_mid_pull_failure(spark, awkward_dir, tmp_path):
    tables = get_archive_table(awkward_dir), get_updates_table(awkward_dir)
    with counting_scans(spark, tables[0]) as get_scan_count, stopping_at(
        layered, "write_json", logging_the_third_pull
    ):
        catch_up.backfill(spark, *tables, str(tmp_path))
    assert get_scan_count() == 2
    assert sorted(path.name for path in tmp_path.glob("log/*.json")) == [
        "0.json",
        "1.json",
    ]
    committed_mtimes = get_file_mtimes(tmp_path / "layers/layer=0") | get_file_mtimes(
        tmp_path / "layers/layer=1"
    )
    log_df = catch_up.backfill(spark, *tables, str(tmp_path))
    assert_matches_reference_sql(log_df, queries.backfill_pulls, awkward_dir)
    assert committed_mtimes.items() < get_file_mtimes(tmp_path / "layers").items()
    snapshot_df = spark.read.parquet(read_json(tmp_path / "state.json")["snapshot"])
    last_entry = max(log_df.collect())
    assert (snapshot_df.count(), snapshot_df.where("closed IS NULL").count()) == (
        last_entry.rows_after,
        last_entry.open_after,
    )
    assert_same_rows(catch_up.backfill(spark, *tables, str(tmp_path)), log_df)


def test_backfill_rejects_out_of_order_pull(spark, awkward_dir, tmp_path):
    later_pull_table = Table(f"{tmp_path}/late")
    later_pull_table.replace(
        read_updates(spark, awkward_dir).where(f"pull_date = '{PULL_DATE}'")
    )
    catch_up.backfill(
        spark, get_archive_table(awkward_dir), later_pull_table, f"{tmp_path}/out"
    )
    with pytest.raises(ValueError, match="older than"):
        catch_up.backfill(
            spark,
            get_archive_table(awkward_dir),
            get_updates_table(awkward_dir),
            f"{tmp_path}/out",
        )


def test_category_report_is_consistent_after_failure_and_rerun(
    spark, awkward_dir, tmp_path
):
    tables = get_archive_table(awkward_dir), get_updates_table(awkward_dir)
    with stopping_at(layered, "write_json", logging_the_third_pull):
        catch_up.refresh_category_report(spark, *tables, str(tmp_path))
    for _ in range(2):
        saved_df = catch_up.refresh_category_report(spark, *tables, str(tmp_path))
        report_df = saved_df.select(
            "pull_date", "category", "avg_days_to_close", "total_cases"
        )
        assert_matches_reference_sql(
            report_df, queries.refresh_category_report, awkward_dir
        )


@pytest.mark.parametrize("stop_in", [None, "staged", "opened_year=2011"])
def test_merge_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, stop_in
):
    opened_by_case = {
        1: at("2010-05-01"),
        2: at("2011-05-01"),
        3: at("2012-05-01"),
        4: None,
    }
    stored_rows = [
        {"record_id": str(case_id), "case_id": case_id, "opened": opened}
        for case_id, opened in opened_by_case.items()
    ]
    update_rows = [
        {
            "update_id": case_id,
            "case_id": case_id,
            "opened": at(f"{2010 + case_id}-06-01"),
        }
        for case_id in (2, 4)
    ]
    table_dir = tmp_path / "table"
    updates_table = write_table(
        tmp_path / "updates.parquet", update_rows, schema.UPDATES
    )
    year_folders.write_table(
        spark,
        write_table(tmp_path / "cases.parquet", stored_rows, schema.ARCHIVE),
        str(table_dir),
    )
    unaffected_mtimes = get_file_mtimes(table_dir / "opened_year=2010")
    if stop_in:
        with stopping_at(
            year_folders, "save", lambda _, path, *__: path.endswith(stop_in)
        ):
            year_folders.merge(spark, str(table_dir), updates_table, f"{tmp_path}/work")
    counts_df = year_folders.merge(
        spark, str(table_dir), updates_table, f"{tmp_path}/work"
    )
    assert {row[0]: row[1:5] for row in counts_df.collect()} == {
        None: (1, 1, 0, 0),
        2010: (1, 0, 0, 1),
        2011: (1, 1, 0, 0),
        2012: (1, 0, 1, 2),
        2014: (0, 0, 1, 1),
    }
    merged = (
        spark.read.parquet(str(table_dir)).select("case_id", "opened_year").collect()
    )
    assert sorted(map(tuple, merged)) == [(1, 2010), (2, 2012), (3, 2012), (4, 2014)]
    assert get_file_mtimes(table_dir / "opened_year=2010") == unaffected_mtimes
