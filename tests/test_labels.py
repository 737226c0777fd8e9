"""Tests for harmonizing respelled and renamed labels."""

import datetime as dt
from collections import defaultdict

import pytest

from caseflow import schema
from caseflow.operators import harmonize
from caseflow.plans.quality import jobs, queries
from caseflow.scratch import materialize
from caseflow.sources.data_folder import get_archive_table, read_archive
from caseflow.sources.tables import from_records
from tests.support import assert_same_rows, at, data_dir, write_table


def make_labeled_cases(category, request_type, day_offsets):
    opened_times = (
        at("2020-01-01") + dt.timedelta(days=offset) for offset in day_offsets
    )
    return [
        {"category": category, "request_type": request_type, "opened": opened}
        for opened in opened_times
    ]


def test_spelling_variants_and_rename_chains_map_to_one_label(spark):
    history = [
        *make_labeled_cases("Meters", "Meter broken - kerb", range(0, 300, 3)),
        *make_labeled_cases("Pay Stations", "meter_broken_kerb", range(300, 500, 3)),
        *make_labeled_cases("Kiosks", "meter_broken_kerb", range(500, 700, 3)),
        *make_labeled_cases("METERS ", "Meter broken - kerb", [10]),
        *make_labeled_cases("Café Terraces", "Chairs", range(0, 700, 5)),
        *make_labeled_cases("café terraces", "Chairs", [20]),
        *make_labeled_cases("Trees", "Branch down", range(0, 400, 4)),
        *make_labeled_cases("Trees", "Fallen limb", range(400, 700, 4)),
        *make_labeled_cases("Trees", "Roots", range(0, 700, 4)),
        *make_labeled_cases("Phone Boxes", "Box damaged", range(0, 300, 3)),
        *make_labeled_cases("Scooters", "Scooter left", range(300, 700, 3)),
        *make_labeled_cases("Snow", "Salt", range(0, 60)),
        *make_labeled_cases("Ice", "Salt", range(640, 700)),
        *make_labeled_cases("", None, [1]),
        *make_labeled_cases(None, " - ", [2]),
        {"category": "Undated"},
    ]
    cases_df = from_records(spark, history, schema.ARCHIVE)
    label_map_df = materialize(harmonize.build_label_map(cases_df))
    changed_rows = label_map_df.where("reason <> 'unchanged'").collect()
    assert {row.label: (row.harmonized_label, row.reason) for row in changed_rows} == {
        "Meters": ("Kiosks", "renamed"),
        "METERS ": ("Kiosks", "renamed"),
        "Pay Stations": ("Kiosks", "renamed"),
        "café terraces": ("Café Terraces", "respelled"),
        "Meter broken - kerb": ("meter_broken_kerb", "respelled"),
        "Branch down": ("Fallen limb", "renamed"),
        "": ("Unknown", "placeholder"),
        " - ": ("Unknown", "placeholder"),
    }
    harmonized_df = materialize(harmonize.apply_label_map(cases_df, label_map_df))
    assert harmonized_df.count() == len(history)
    assert {
        row.reason for row in harmonize.build_label_map(harmonized_df).collect()
    } == {"unchanged"}


def test_prefers_current_spelling_over_more_frequent_old_spelling(spark):
    history = [
        *make_labeled_cases("Bins", "Bin full - park", range(600)),
        *make_labeled_cases("Bins", "bin_full_park", range(600, 700)),
    ]
    cases_df = from_records(
        spark,
        [*history, *make_labeled_cases("Bins", "BIN_FULL_PARK", [701])],
        schema.ARCHIVE,
    )
    assert {
        row.harmonized_label for row in harmonize.build_label_map(cases_df).collect()
    } == {"Bins", "bin_full_park"}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_detects_exactly_the_may_2024_renames(spark, scale):
    renamed_rows = (
        queries.harmonize_renamed_labels(spark, data_dir(scale))
        .where("reason = 'renamed'")
        .collect()
    )
    assert {
        (row.label.strip().lower(), row.harmonized_label) for row in renamed_rows
    } == {
        ("wall markings", "Markings on Walls"),
        ("pavement camps", "Pavement Camp"),
        ("drain trouble", "Drains"),
        ("loud neighbours", "Sound Nuisance"),
        ("meters", "Pay Stations"),
    }


def test_relabel_applies_manual_map_and_preserves_unmapped_labels(
    spark, awkward_dir, tmp_path, either_plan
):
    entries = [
        {"column_name": "category", "label": "Litter", "harmonized_label": "Waste"}
    ]
    label_map_table = write_table(
        tmp_path / "labels.parquet", entries, harmonize.LABEL_MAP_SCHEMA
    )
    relabeled_df = jobs.relabel(
        spark, get_archive_table(awkward_dir), label_map_table.path, f"{tmp_path}/cases"
    )
    assert_same_rows(
        relabeled_df,
        read_archive(spark, awkward_dir).replace("Litter", "Waste", "category"),
    )


@pytest.mark.parametrize("scale", ["sf0.01", None])
def test_harmonized_category_years_match_reference_aggregation(
    spark, awkward_dir, scale
):
    folder = data_dir(scale) if scale else awkward_dir
    label_rows = (
        queries.harmonize_renamed_labels(spark, folder)
        .where("column_name = 'category'")
        .collect()
    )
    label_map = {None: None} | {row.label: row.harmonized_label for row in label_rows}
    groups = defaultdict(list)
    for case in read_archive(spark, folder).where("opened IS NOT NULL").collect():
        groups[label_map[case.category], case.opened.year].append(case)
    result_rows = queries.harmonized_category_years(spark, folder).collect()
    assert len(result_rows) == len(groups)
    for row in result_rows:
        cases = groups[row.category, row.opened_year]
        days_to_close = [
            (case.closed.date() - case.opened.date()).days
            for case in cases
            if case.closed
        ]
        assert row.total_cases == sum(case.case_id is not None for case in cases)
        assert row.open_cases == len(cases) - len(days_to_close)
        assert row.avg_days_to_close == (
            pytest.approx(sum(days_to_close) / len(days_to_close), abs=0.0501)
            if days_to_close
            else None
        )
