"""Tests for table I/O, completion markers, layered tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from caseflow import schema, scratch
from caseflow.plans.reports.jobs import prepare
from caseflow.schema import BIGINT, STRING, build_schema
from caseflow.sources import files
from caseflow.sources.data_folder import get_archive_table, read_archive, read_store
from caseflow.sources.layered import IndexedTable, LayeredTable
from caseflow.sources.tables import MissingColumnsError, Table, from_records, save
from tests.support import (
    assert_same_rows,
    data_dir,
    get_file_mtimes,
    get_physical_plan,
    settings,
    write_table,
)


def test_read_error_lists_missing_columns(spark, tmp_path):
    table = write_table(
        tmp_path / "store.parquet", [], build_schema(record_id=STRING, case_id=BIGINT)
    )
    with pytest.raises(MissingColumnsError, match="opened, closed, updated"):
        table.read(spark, schema.STORE)


def test_json_store_with_mismatched_columns_fails_before_overwriting_output(
    spark, awkward_dir, tmp_path
):
    store = Table(f"{tmp_path}/store", "json", headings={"neighborhood": "Area"})
    store.replace(read_store(spark, awkward_dir))
    assert prepare(spark, store, f"{tmp_path}/cases").count() > 0
    mtimes_before = get_file_mtimes(tmp_path / "cases")
    with pytest.raises(MissingColumnsError, match="columns: neighborhood$"):
        prepare(spark, Table(store.path, "json"), f"{tmp_path}/cases")
    assert get_file_mtimes(tmp_path / "cases") == mtimes_before


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_typed_cases_round_trip_in_each_format(
    spark, awkward_dir, tmp_path, file_format
):
    cases_df = read_archive(spark, awkward_dir)
    table = Table(str(tmp_path / "cases"), file_format)
    table.replace(cases_df)
    assert_same_rows(table.read(spark, schema.ARCHIVE), cases_df)


def test_csv_preserves_quotes_and_newlines_and_rejects_mismatched_header(
    spark, tmp_path
):
    df_schema = build_schema(status=STRING, status_notes=STRING)
    table = Table(str(tmp_path / "notes"), "csv")
    df = from_records(
        spark,
        [{"status": "Open", "status_notes": 'a "quote",\na comma'}, {"status": "x"}],
        df_schema,
    )
    assert_same_rows(table.replace(df), df)
    with pytest.raises(Exception, match="header does not conform"):
        table.read(spark, build_schema(status_notes=STRING, status=STRING)).collect()


def test_malformed_json_raises_instead_of_returning_null_rows(spark, tmp_path):
    # Synthetic example of a truncated export.
    (tmp_path / "export.json").write_text('{"record_id":"a"}\n{"record_id":"b","sta')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Table(str(tmp_path), "json").read(spark, schema.STORE).collect()


def test_read_repartitions_only_files_with_too_few_row_groups(spark, tmp_path):
    arrow_table = pq.read_table(get_archive_table(data_dir("sf0.1")).path)
    for n_row_groups in (1, 20):
        table = Table(f"{tmp_path}/{n_row_groups}.parquet")
        pq.write_table(
            arrow_table,
            table.path,
            row_group_size=arrow_table.num_rows // n_row_groups + 1,
        )
        is_repartitioned = "Exchange" in get_physical_plan(
            table.read(spark, schema.ARCHIVE, spread=True)
        )
        assert is_repartitioned == (
            spark.sparkContext.defaultParallelism > 2 * n_row_groups
        )


def test_store_round_trips_with_download_column_names(spark, awkward_dir, tmp_path):
    store_df = read_store(spark, awkward_dir)
    table = Table(str(tmp_path / "store"), headings=schema.DOWNLOAD_HEADINGS)
    table.replace(store_df)
    assert {"_id", "CaseID", "Status Notes", "point_geom"} <= set(
        spark.read.parquet(table.path).columns
    )
    assert_same_rows(table.read(spark, schema.STORE), store_df)


def test_save_removes_stale_partitions_despite_dynamic_overwrite_mode(spark, tmp_path):
    df_schema = build_schema(value=BIGINT, kind=STRING)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for kind in ("old", "new"):
            df = save(
                from_records(spark, [{"value": 1, "kind": kind}], df_schema),
                str(tmp_path / "table"),
                ["kind"],
            )
    assert [row.kind for row in df.collect()] == ["new"]


def test_table_str_omits_connector_options():
    # Dummy credential. Connector options must not leak into markers or logs.
    assert "hunter2" not in str(Table(format="jdbc", options={"password": "hunter2"}))


@pytest.mark.parametrize(
    "target", ["data/store", "data", "data/store/new", "data/../data/store/"]
)
def test_overlapping_input_and_output_paths_are_rejected(spark, tmp_path, target):
    files.require_disjoint_paths(
        spark, f"{tmp_path}/data/store", f"{tmp_path}/data/store-2"
    )
    with pytest.raises(ValueError, match="apart"):
        files.require_disjoint_paths(
            spark, f"file:{tmp_path}/data/store", f"{tmp_path}/{target}"
        )


def test_run_once_reruns_only_if_marker_is_truncated(spark, tmp_path):
    marker, runs = tmp_path / "done.json", []

    def run(day):
        return files.run_once(
            spark,
            str(marker),
            {"day": day},
            lambda: runs.append(day) or {"runs": len(runs)},
        )

    marker.write_text('{"inputs": {"da')
    assert run(1) == run(1) == {"runs": 1}
    with pytest.raises(ValueError, match="finished run"):
        run(2)


def cases(spark, *pairs):
    return from_records(
        spark,
        ({"case_id": a, "status": b} for a, b in pairs),
        build_schema(case_id=BIGINT, status=STRING),
    )


@pytest.mark.parametrize("layers_per_snapshot", [2, 50])
def test_layers_upsert_rows_by_key(spark, tmp_path, layers_per_snapshot):
    base_df = cases(spark, (1, "a"), (1, "b"), (2, "c"), (2, "d"), (None, "e"))
    table = LayeredTable(
        base_df, str(tmp_path), layers_per_snapshot=layers_per_snapshot
    )
    for i, layer in enumerate([[(1, "f"), (3, "g")], [(3, "h")], [(1, "i")]]):
        table.commit(i * 5, cases(spark, *layer), {"rows": len(layer)})
    reopened = LayeredTable(base_df, str(tmp_path))
    assert_same_rows(
        reopened.read(),
        cases(spark, (1, "i"), (2, "c"), (2, "d"), (3, "h"), (None, "e")),
    )
    assert_same_rows(
        reopened.rows_of(cases(spark, (2, ""), (3, ""))),
        cases(spark, (2, "c"), (2, "d"), (3, "h")),
    )
    assert reopened.log() == [{"rows": 2}, {"rows": 1}, {"rows": 1}]
    assert (tmp_path / "snapshots").exists() == (layers_per_snapshot == 2)


def test_small_batch_reads_and_compacts_only_affected_key_ranges(spark, tmp_path):
    def open_table():
        return IndexedTable(
            base_df, str(tmp_path / "table"), layers_per_fold=2, rows_per_range=100
        )

    base_df = save(
        cases(spark, (None, "a"), *((case_id, "a") for case_id in range(1, 1001))),
        str(tmp_path / "base"),
    )
    df = open_table().rows_of(cases(spark, (950, "")))
    assert (
        len({Path(path).parent for path in df.inputFiles()})
        == 1
        < len(list(tmp_path.glob("table/index/-1/r*")))
    )
    assert not set(df.inputFiles()) & set(base_df.inputFiles())
    for layer_id, layer in enumerate(
        [[(950, "b"), (2000, "b")], [(950, "c")], [(2000, "d"), (-5, "d")]]
    ):
        open_table().commit(layer_id, cases(spark, *layer))
    assert len(list(tmp_path.glob("table/index/1/range=*"))) == 1
    expected_df = cases(spark, (-5, "d"), (7, "a"), (950, "c"), (951, "a"), (2000, "d"))
    assert_same_rows(open_table().rows_of(expected_df), expected_df)
    assert open_table().read().count() == 1003


def test_oversized_key_range_is_split(spark, tmp_path):
    def open_table():
        return IndexedTable(
            base_df, str(tmp_path), layers_per_fold=1, rows_per_range=100
        )

    base_df = cases(spark, *((1000 * i, "a") for i in range(1, 301)))
    gap_ids = range(1001, 1600)
    high_ids = range(10**17, 10**17 + 1000 * 1024, 1024)
    open_table().commit(
        0, cases(spark, *((case_id, "b") for case_id in (*gap_ids, *high_ids)))
    )
    for key in (gap_ids[300], 150_000, high_ids[0], high_ids[-1]):
        df = open_table().rows_of(cases(spark, (key, "")))
        assert df.count() == 1
        assert spark.read.parquet(*df.inputFiles()).count() < 200
    open_table().commit(
        1, cases(spark, (1000, "c"), (150_000, "c"), (high_ids[500], "c"))
    )
    assert open_table().read().count() == 1899
    assert_same_rows(open_table().rows_of(open_table().read()), open_table().read())


def test_splitting_range_with_duplicate_keys_does_not_restore_stale_rows(
    spark, tmp_path
):
    table = IndexedTable(
        cases(spark, *[(5, "a")] * 9, (6, "a")),
        str(tmp_path),
        layers_per_fold=1,
        rows_per_range=10,
    )
    table.commit(0, cases(spark, *((case_id, "b") for case_id in range(6, 17))))
    expected_df = cases(spark, *[(5, "a")] * 9, (6, "b"))
    assert_same_rows(
        table.rows_of(cases(spark, (None, ""), (1, ""), (5, ""), (6, ""))), expected_df
    )


def test_second_writer_cannot_overwrite_committed_layer(spark, tmp_path):
    first_writer, second_writer = (
        LayeredTable(cases(spark, (1, "a")), str(tmp_path)) for _ in range(2)
    )
    first_writer.commit(0, cases(spark, (1, "b")))
    with pytest.raises(ValueError, match="already"):
        second_writer.commit(0, cases(spark, (1, "c")))


def test_layer_without_valid_commit_log_entry_is_ignored(spark, tmp_path):
    base_df = cases(spark, (1, "a"))
    LayeredTable(base_df, str(tmp_path)).commit(0, cases(spark, (1, "b")))
    save(cases(spark, (1, "half done")), f"{tmp_path}/layers/layer=1")
    (tmp_path / "log" / "1.json").write_text("")
    table = LayeredTable(base_df, str(tmp_path))
    assert_same_rows(table.read(), cases(spark, (1, "b")))
    table.commit(1, cases(spark, (2, "c")))
    assert_same_rows(table.read(), cases(spark, (1, "b"), (2, "c")))
    with pytest.raises(ValueError, match="already"):
        table.commit(1, cases(spark))


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(5))
    assert set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 5
    assert scratch.new_scratch_path(spark, "test").startswith(shared_dir)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
