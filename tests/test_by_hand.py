"""Test query boundary conditions on small inputs against hand-computed results."""

import datetime as dt
import math

import pytest

from caseflow.catalog import QUERIES
from tests.support import at, write_data_folder

BACKLOG_AS_OF = at("2026-01-01")
TIME_EPSILON = 1e-6


def timestamp_at_day_offset(day_offset):
    return None if day_offset is None else BACKLOG_AS_OF + dt.timedelta(days=day_offset)


def make_case(opened=None, closed=None, updated=None, **fields):
    """Build a case record with timestamps given as day offsets from ``BACKLOG_AS_OF``."""
    return {
        "opened": timestamp_at_day_offset(opened),
        "closed": timestamp_at_day_offset(closed),
        "updated": timestamp_at_day_offset(updated),
        **fields,
    }


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, archive=(), common_fields=None, **tables):
        """Run the named query and return its rows as a set of tuples. Case IDs default to the zero-based row index."""
        cases = [
            {"record_id": f"r{n:02}", "case_id": n, **(common_fields or {}), **row}
            for n, row in enumerate(archive)
        ]
        folder = write_data_folder(
            tmp_path_factory.mktemp(name), case_archive=cases, **tables
        )
        rows = [
            tuple(row.values())
            for row in QUERIES[name](spark, folder).toArrow().to_pylist()
        ]
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_query


def test_resolution_time_by_category_counts_calendar_days_and_rounds_half_away_from_zero(
    run,
):
    slow_cases = [
        make_case(0.99, 1, category="slow", case_id=None),
        *[make_case(0, 0.99, category="slow")] * 3,
    ]
    backdated_cases = [
        make_case(1, 0, category="back"),
        *[make_case(0, 0, category="back")] * 3,
        make_case(0, category="back"),
    ]
    assert run(
        "resolution_time_by_category",
        [
            *slow_cases,
            *backdated_cases,
            make_case(0, 0),
            make_case(0, 0, category="zero"),
        ],
    ) == {
        ("slow", 0.3, 3, 1),
        ("zero", 0.0, 1, 2),
        (None, 0.0, 1, 3),
        ("back", -0.3, 4, 4),
    }


def test_neighborhood_reports_include_open_cases_and_use_coordinates_of_lowest_case_id(
    run, either_plan
):
    archive = [
        make_case(0, 3, neighborhood="B", case_id=1, latitude=math.nan, longitude=1.0),
        make_case(0, neighborhood="B", case_id=2, latitude=0.0, longitude=0.0),
        make_case(0, neighborhood="B", case_id=2, latitude=-5.0, longitude=5.0),
        make_case(0, 0, neighborhood="B", case_id=None, latitude=7.0, longitude=7.0),
        make_case(0, neighborhood="A", case_id=None, latitude=8.0, longitude=9.0),
        make_case(0, neighborhood="a", case_id=None),
        make_case(0, 9),
    ]
    assert run("cases_by_neighborhood", archive) == {
        ("B", 3, 1.5, 0.0, 0.0, 1),
        ("A", 0, None, 8.0, 9.0, 2),
        ("a", 0, None, None, None, 3),
    }
    assert run("resolution_time_by_neighborhood", archive) == {
        ("B", 1.5, 3, 1),
        ("A", None, 0, 2),
        ("a", None, 0, 3),
    }


def test_monthly_mean_skips_empty_years_but_includes_years_with_only_null_ids(run):
    archive = [
        make_case(0),
        make_case(30),
        make_case(30),
        make_case(-730, case_id=None),
        make_case(-TIME_EPSILON),
        make_case(31),
        make_case(),
    ]
    assert run("monthly_case_counts", archive) == {
        (1, 1.5, 1),
        (2, 1.0, 2),
        (12, 1.0, 3),
    }


def test_drilldown_distinguishes_null_labels_from_subtotals(run):
    actual = run(
        "report_drilldown",
        [make_case(0, 2, category="c", case_id=1), make_case(0, case_id=1)],
    )
    assert len(actual) == 12
    assert {
        (3, None, None, None, 1, 1, 1, None),
        (3, "c", None, None, 1, 1, 0, 2.0),
    } < actual
    assert (7, None, None, None, 2, 1, 1, 2.0) in actual


def test_daily_backlog_is_measured_at_end_of_day(run):
    archive = [
        make_case(0, 0),
        make_case(0.5, 2),
        make_case(0.9),
        make_case(1, 1 - TIME_EPSILON),
        make_case(None, 1),
    ]
    assert run("daily_backlog", archive) == {
        (None, timestamp_at_day_offset(0).date(), 3, 1, 2),
        (None, timestamp_at_day_offset(2).date(), 0, 1, 1),
    }


def test_backlog_aging_includes_cases_closed_at_cutoff_and_excludes_cases_opened_at_cutoff(
    run,
):
    archive = [
        *(make_case(-age) for age in (7, 8, 30, 31, 365)),
        make_case(-366, 0),
        make_case(0),
        make_case(-9, -TIME_EPSILON),
    ]
    assert run("backlog_aging", archive) == {(None, 6, 1, 2, 2, 1, 30.5, 366)}


def test_agency_queue_excludes_simultaneous_events_and_includes_lookback_start(run):
    archive = [
        make_case(-9, -7),
        make_case(-9, -7 - TIME_EPSILON),
        make_case(-9, 0),
        make_case(-9, TIME_EPSILON),
        make_case(0),
        make_case(0),
    ]
    actual = run("agency_queue_at_opening", archive, {"responsible_agency": "a"})
    assert actual == {
        *((f"r0{i}", "a", 0, 0) for i in range(4)),
        ("r04", "a", 1, 1),
        ("r05", "a", 1, 1),
    }


def test_survival_censors_open_cases_at_their_current_age(run):
    actual = run(
        "time_to_close_survival",
        [
            make_case(0, 0),
            make_case(0, 1),
            make_case(0, 7),
            make_case(0, 8),
            make_case(7),
        ],
    )
    assert {
        days: (at_risk, round(survival, 9)) for _, days, at_risk, survival in actual
    } == {
        0: (5, 0.8),
        1: (4, 0.6),
        7: (2, 0.3),
        **dict.fromkeys((30, 90, 365), (0, 0.0)),
    }


def test_volume_spike_must_exceed_three_times_trailing_28_day_mean(run):
    def make_daily_cases(neighborhood, daily_counts):
        return [
            make_case(day_offset, neighborhood=neighborhood)
            for day_offset, count in daily_counts.items()
            for _ in range(count)
        ]

    archive = [
        *make_daily_cases("a", {0: 28, 28: 3}),
        *make_daily_cases("b", {0: 28, 29: 3}),
        *make_daily_cases("c", {0: 2}),
    ]
    assert run("volume_spikes", archive) == {
        ("a", timestamp_at_day_offset(0).date(), 28, 0.0),
        ("b", timestamp_at_day_offset(0).date(), 28, 0.0),
        ("b", timestamp_at_day_offset(29).date(), 3, 0.0),
    }


def test_episode_allows_gaps_up_to_seven_days_and_requires_two_distinct_cases(run):
    archive = [
        make_case(0, 20),
        make_case(7),
        make_case(14 + TIME_EPSILON, case_id=5),
        make_case(15, case_id=5),
    ]
    actual = run(
        "repeat_report_episodes", archive, {"address": "1 MAIN ST", "category": "c"}
    )
    assert actual == {
        (
            "1 MAIN ST",
            "c",
            timestamp_at_day_offset(0),
            timestamp_at_day_offset(7),
            2,
            timestamp_at_day_offset(20),
        )
    }


def test_overdue_cases_are_deduplicated_to_latest_version(run, either_plan):
    archive = [
        make_case(-20, -10),
        make_case(-10),
        *[make_case(-11, case_id=None)] * 2,
        *[make_case(-12, case_id=50)] * 2,
        make_case(-30, -20, updated=-20, case_id=60),
        make_case(-30, updated=-30, case_id=60),
        make_case(-99, category="never closed"),
    ]
    assert run("overdue_open_cases", archive) == {
        ("r02", None, None, None, 11, 10.0),
        ("r03", None, None, None, 11, 10.0),
        ("r05", 50, None, None, 12, 10.0),
    }


def test_agency_handoffs_skip_null_agencies(run):
    agency_history = {
        1: ["a", None, "a"],
        2: ["a", None, "b"],
        3: [None, "a", "c", None],
    }
    archive = [
        make_case(updated=day_offset, case_id=case_id, responsible_agency=agency)
        for case_id, agencies in agency_history.items()
        for day_offset, agency in enumerate(agencies)
    ]
    assert run("agency_handoffs", archive) == {
        ("a", "b", 1, timestamp_at_day_offset(2), 0.5),
        ("a", "c", 1, timestamp_at_day_offset(2), 0.5),
    }


def test_hotspots_include_cells_at_twice_the_mean_and_connect_diagonally(
    run, either_plan
):
    cell_counts = {(1, 2): 4, (2, 1): 4, (4, 1): 4, (3, 1): 3} | {
        (50, x): 1 for x in range(7)
    }
    archive = [
        make_case(latitude=(y + 0.5) / 1000, longitude=(x + 0.5) / 1000)
        for (y, x), n in cell_counts.items()
        for _ in range(n)
    ]
    assert run("hotspot_regions", archive) == {
        (1, 2, 4, 1, 2, 2, 8),
        (2, 1, 4, 1, 2, 2, 8),
        (4, 1, 4, 4, 1, 1, 4),
    }


def test_position_repair_fixes_swapped_coordinates_before_imputing_from_address(run):
    positions = [(37.78, -122.42), (37.77, -122.41), (-122.43, 37.76), (None, None)]
    archive = [
        make_case(address="1 MAIN ST", latitude=lat, longitude=lon)
        for lat, lon in positions
    ]
    archive += [
        make_case(address="No address given", latitude=lat, longitude=-122.42)
        for lat in (37.78, 0.0)
    ]
    assert run("repair_case_positions", archive) == {
        ("r02", "swapped", 37.76, -122.43),
        ("r03", "address", 37.77, -122.41),
        ("r05", None, None, None),
    }


def test_label_index_shifts_reports_added_removed_and_reindexed_labels(run):
    archive = [make_case(0, 1, category=label) for label in "aabc"]
    updates = [make_case(0, 1, update_id=1, case_id=2, category="d")]
    assert run("label_index_shifts", archive, case_updates=updates) == {
        ("category", "b", 1, None, 0),
        ("category", "c", 2, 1, 1),
        ("category", "d", None, 2, 1),
    }


def test_label_indexes_exclude_cases_opened_and_closed_in_same_second(run):
    minute_prefix = "2026-01-01T00:00:"
    intervals = {"within": ("00.100", "00.900"), "across": ("00.900", "01.000")}
    store = [
        {
            "record_id": name,
            "category": name,
            "opened": minute_prefix + start,
            "closed": minute_prefix + end,
        }
        for name, (start, end) in intervals.items()
    ]
    assert {
        row[1:]
        for row in run("label_indexes", case_store=store)
        if row[0] == "category"
    } == {("across", 1, 0)}


def test_feature_drift_compares_empirical_cdfs(run):
    latitudes_by_year = {2021: [1, 2, 2, 3], 2022: [2, 5]}
    rows = [
        {
            "features": [float(latitude), *[0.0] * 6, float(year), *[0.0] * 6],
            "resolution_hours": 1.0,
        }
        for year, latitudes in latitudes_by_year.items()
        for latitude in latitudes
    ]
    actual = run("feature_drift", feature_rows=rows)
    assert len(actual) == 15
    assert {
        ("latitude", "validation", 2.0, 3.5, 0.5),
        ("longitude", "validation", 0.0, 0.0, 0.0),
    } < actual
