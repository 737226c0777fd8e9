"""Test the daily pipeline and the CLI."""

import datetime as dt
import json

import pytest

from caseflow import cli
from caseflow.catalog import QUERIES
from caseflow.models.forest import ForestSettings
from caseflow.plans.daily import jobs
from caseflow.plans.maps import jobs as map_jobs
from caseflow.sources.data_folder import land_feed, get_store_table
from caseflow.statements import get_sql_statement
from tests.support import (
    data_dir,
    get_file_mtimes,
    read_json,
    run_sql,
    stopping_at,
    write_data_folder,
)


def test_interrupted_run_resumes_and_each_stage_uses_updated_store(spark, tmp_path):
    folder = data_dir("sf0.01")
    output = tmp_path / "run"
    landing = land_feed(spark, folder, f"{tmp_path}/landing")
    forest_settings = ForestSettings(n_trees=10, max_depth=6)

    def run_pipeline():
        return jobs.run(
            spark,
            landing,
            get_store_table(folder),
            str(output),
            dt.date(2025, 2, 10),
            settings=forest_settings,
        )

    with stopping_at(map_jobs, "extract_day"):
        run_pipeline()
    assert sorted(path.stem for path in (output / "completed").glob("*.json")) == [
        "aggregate",
        "ingest",
    ]
    assert not (output / "features").exists()
    mtimes_before = get_file_mtimes(output)
    stages = {row.stage: row for row in run_pipeline().collect()}
    assert mtimes_before.items() <= get_file_mtimes(output).items()

    snapshot = spark.read.parquet(f"{output}/ingest/store").toArrow().to_pylist()
    new_store = write_data_folder(tmp_path / "new", case_store=snapshot)
    ingested, reports, prepared, points, daily_layers, feature_rows = (
        run_sql(get_sql_statement(QUERIES[name]), input_dir).to_pylist()
        for name, input_dir in [
            ("daily_ingest", folder),
            ("aggregate_reports", new_store),
            ("prepare_cases", new_store),
            ("map_day_points", new_store),
            ("map_daily_layers", new_store),
            ("build_feature_table", new_store),
        ]
    )
    assert {
        name: (row.output_rows, row.cases_used) for name, row in stages.items()
    } == {
        "ingest": (len(ingested), sum(row["origin"] != "kept" for row in ingested)),
        "aggregate": (len(reports), len(prepared)),
        "map": (
            len(points),
            next(
                day["opened_cases"]
                for day in daily_layers
                if day["case_date"] == dt.date(2025, 2, 10)
            ),
        ),
        "features": (len(feature_rows), len(ingested)),
        "train": (2, sum(row["features"][7] <= 2021 for row in feature_rows)),
    }
    assert (
        stages["train"].test_r2
        == read_json(output / "train/metrics.json")["test"]["r2"]
        > 0.1
    )


def test_cli_jobs_can_be_chained(spark, tmp_path, capsys):
    store = get_store_table(data_dir("sf0.001")).path
    commands = [
        f"export --store {store} --target {tmp_path}/export --target-format json --target-headings",
        f"features --store {tmp_path}/export --store-format json --store-headings --output {tmp_path}/features",
        f"train --features {tmp_path}/features/table --model-path {tmp_path}/model --metrics-path {tmp_path}/m.json"
        " --trial --n-trees 2 --max-depth 3 --last-train-year 2020",
        f"score --store {store} --indexes {tmp_path}/features/label_indexes --model {tmp_path}/model"
        f" --output {tmp_path}/scores --schema",
    ]
    for command in commands:
        cli.main(command.split())
    assert set(read_json(tmp_path / "m.json")) == {"validation", "test"}
    assert "predicted_hours: double" in capsys.readouterr().out


def test_trial_run_writes_rows_to_custom_target(spark, tmp_path):
    target_args = f"--trial-target {tmp_path}/subset --trial-target-format orc"
    cli.main(
        f"features --store {get_store_table(data_dir('sf0.001')).path} --output {tmp_path} --trial {target_args}".split()
    )
    assert (
        spark.read.orc(f"{tmp_path}/subset").count()
        == read_json(tmp_path / "trial/counts.json")["after_encoding"]
    )


def test_stream_ingest_maps_renamed_source_key(spark, empty_dir, tmp_path, capsys):
    record = {
        "service_request_id": "5",
        "updated_datetime": "2026-03-09T10:00:00.000",
        "area": "Old Docks",
    }
    (tmp_path / "download.json").write_text(json.dumps([record]))
    download_args = (
        f"--download {tmp_path}/download.json --pages --pull-date 2026-03-10"
    )
    cli.main(f"land {download_args} --landing {tmp_path}/landing --show 0".split())
    table_args = f"--landing {tmp_path}/landing/* --landing-format json --store {get_store_table(empty_dir).path}"
    cli.main(
        f"stream-ingest {table_args} --output {tmp_path}/stream --keys neighborhood=area".split()
    )
    assert "Old Docks" in capsys.readouterr().out


def test_ingest_prints_summary_counts(spark, tmp_path, capsys):
    folder = data_dir("sf0.001")
    table_args = (
        f"--landing {folder}/case_feed.parquet --store {folder}/case_store.parquet"
    )
    cli.main(f"ingest {table_args} --output {tmp_path} --look-back-days 30".split())
    assert (
        json.loads(capsys.readouterr().out)
        == read_json(tmp_path / "_COMPLETE.json")["summary"]
    )


def test_query_command_accepts_parameters_and_saves_output_for_sql(
    spark, tmp_path, capsys
):
    cli.main(
        f"query slowest_categories --data-dir {data_dir('sf0.001')} --top 2 --save {tmp_path} --show 0".split()
    )
    cli.main(
        [
            "sql",
            "--cases",
            str(tmp_path),
            "--statement",
            "SELECT 'top ' || max(sort_order) AS found FROM cases",
        ]
    )
    assert "top 2" in capsys.readouterr().out


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in [
        [],
        *([name] for name in cli.JOBS),
        *(["query", name] for name in QUERIES),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: caseflow" in capsys.readouterr().out
