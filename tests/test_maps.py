"""Tests for map extracts, and for spatial analyses against brute-force implementations."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from caseflow import schema
from caseflow.functions.geo import METRES_PER_LATITUDE, METRES_PER_LONGITUDE
from caseflow.operators import centers, incidents, maps, nearest
from caseflow.plans.maps import jobs, queries
from caseflow.sources.data_folder import read_archive, read_store, get_store_table
from caseflow.sources.tables import from_records
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    data_dir,
    get_physical_plan,
    run_sql,
    write_data_folder,
)

METRES_PER_DEGREE = np.array([METRES_PER_LATITUDE, METRES_PER_LONGITUDE])


def make_case_at_offset(north_m, east_m, **fields):
    return {
        "latitude": 37.77 + north_m / METRES_PER_DEGREE[0],
        "longitude": -122.42 + east_m / METRES_PER_DEGREE[1],
        **fields,
    }


def add_record_ids(cases, rng):
    return [case | {"record_id": f"{rng.getrandbits(64):016x}"} for case in cases]


def test_day_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(
        maps.get_day_points(read_store(spark, awkward_dir), dt.date(2025, 2, 10))
    )
    assert (
        "Or(StringStartsWith(opened,02/10/2025),StringStartsWith(opened,2025-02-10))"
        in plan
    )


def test_day_points_include_open_cases_only_when_requested(spark, awkward_dir):
    documents_df = read_store(spark, awkward_dir)
    day = dt.date(2025, 2, 10)
    with_open_df = maps.get_day_points(documents_df, day, include_open=True)
    assert with_open_df.where("closed IS NULL").count() > 0
    assert_same_rows(
        with_open_df.where("closed IS NOT NULL"), maps.get_day_points(documents_df, day)
    )


def test_exports_markers_as_geojson_with_html_escaped_popups(spark, tmp_path):
    # The HTML in this label is synthetic test data.
    fields = {
        "opened": "02/10/2025 01:00:00 PM",
        "category": "<i>Trees</i>",
        "neighborhood": "Docks & Yards",
    }
    documents = [
        make_case_at_offset(0, 0, record_id="a", **fields),
        {"record_id": "b", "latitude": 0.0, "longitude": 0.0, **fields},
    ]
    store_table = get_store_table(
        write_data_folder(tmp_path / "data", case_store=documents)
    )
    jobs.export_markers(
        spark, store_table, queries.MAP_DAY, f"{tmp_path}/markers", include_open=True
    )
    (marker,) = (
        json.loads(line)
        for path in tmp_path.glob("markers/*.json")
        for line in path.read_text().splitlines()
    )
    assert (marker["type"], marker["id"]) == ("Feature", "a")
    assert marker["geometry"] == {"type": "Point", "coordinates": [-122.42, 37.77]}
    assert marker["properties"]["popup"] == (
        "<b>&lt;i&gt;Trees&lt;/i&gt;</b><br>Docks &amp; Yards<br>Opened 2025-02-10 13:00:00<br>Closed not yet"
    )


def test_layer_matches_daily_extract_and_is_read_with_partition_pruning(
    spark, awkward_dir, tmp_path
):
    jobs.backfill_layers(spark, get_store_table(data_dir("sf0.001")), str(tmp_path))
    index_df = jobs.backfill_layers(spark, get_store_table(awkward_dir), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/points").count() == sum(
        row.n_points for row in index_df.collect()
    )
    layer_df = jobs.read_layer(spark, str(tmp_path), queries.MAP_DAY)
    assert_matches_reference_sql(layer_df, queries.map_day_points, awkward_dir)
    assert "EqualTo(case_date,2025-02-10)" in get_physical_plan(layer_df)
    assert "PartitionFilters: [isnotnull(opened_year" in get_physical_plan(layer_df)


@pytest.mark.parametrize("few_donors", [1, 128])
def test_imputation_finds_nearest_donor_in_dense_cluster_on_ring_and_at_max_distance(
    spark, tmp_path, few_donors
):
    rng = random.Random(2)
    cluster_donors = [
        make_case_at_offset(
            rng.gauss(0, 0.4), rng.gauss(0, 0.4), neighborhood=f"Crowd {i}"
        )
        for i in range(400)
    ]
    ring_donors = [
        make_case_at_offset(
            2000 + 80.5 * math.sin(i), 80.5 * math.cos(i), neighborhood=f"Ring {i}"
        )
        for i in range(300)
    ]
    cases_to_impute = [
        make_case_at_offset(rng.uniform(-260, 260), rng.uniform(-20, 20))
        for _ in range(80)
    ]
    cases_to_impute += [
        make_case_at_offset(0, 0),
        make_case_at_offset(0, 0),
        make_case_at_offset(2000, 0),
        make_case_at_offset(5250.4, 0),
        make_case_at_offset(5250.6, 0),
    ]
    cases = add_record_ids(
        [
            *cluster_donors,
            *ring_donors,
            make_case_at_offset(5000, 0, neighborhood=""),
            *cases_to_impute,
        ],
        rng,
    )
    folder = write_data_folder(tmp_path, case_archive=cases)
    imputed_df = nearest.impute_neighborhoods(
        read_archive(spark, folder), few_donors=few_donors
    )
    assert_matches_reference_sql(imputed_df, queries.fill_missing_neighborhoods, folder)
    distances = {row.record_id: row.distance_m for row in imputed_df.collect()}
    assert [distances[case["record_id"]] for case in cases[-2:]] == [250, None]


@pytest.mark.parametrize("few_reports", [1, 24])
def test_groups_incidents_near_distance_and_time_thresholds(
    spark, tmp_path, few_reports
):
    rng = random.Random(3)
    start = at("2025-02-10")
    reports = []
    for cluster_idx in range(40):
        north = 39.5 * cluster_idx
        east = 39.5 * cluster_idx
        hours = 21 * (cluster_idx % 3)
        for _ in range(30):
            opened = start + dt.timedelta(hours=hours + rng.uniform(0, 8))
            reports.append(
                make_case_at_offset(
                    north + rng.gauss(0, 1.5),
                    east + rng.gauss(0, 1.5),
                    opened=opened,
                    category="Tree",
                )
            )
    reports += [
        make_case_at_offset(
            -900, 0, opened=start + dt.timedelta(days=day), category="Tree"
        )
        for day in (0, 1, 2, 3.0001)
    ]
    folder = write_data_folder(tmp_path, case_archive=add_record_ids(reports, rng))
    grouped_df = incidents.group_incidents(
        read_archive(spark, folder), few_reports=few_reports
    )
    assert_matches_reference_sql(grouped_df, queries.incident_groups, folder)
    assert {1, 3, 30, 60} <= {row.incident_size for row in grouped_df.collect()}


def mean_distance(points, center):
    return np.hypot(*(points - center).T).mean()


def find_min_mean_distance(points):
    """Return the minimum mean distance to the points, using nested golden-section searches (one per axis)."""

    def minimize(cost_fn, low, high):
        ratio = (math.sqrt(5) - 1) / 2
        best = high - ratio * (high - low)
        best_cost = cost_fn(best)
        while abs(high - low) > 1e-3:
            candidate = low + ratio * (high - low)
            if (candidate_cost := cost_fn(candidate)) < best_cost:
                low = best
                best = candidate
                best_cost = candidate_cost
            else:
                low, high = candidate, low
        return best_cost

    (south, west), (north, east) = points.min(axis=0), points.max(axis=0)
    return minimize(
        lambda y: minimize(lambda x: mean_distance(points, (y, x)), west, east),
        south,
        north,
    )


def assert_median_points(result_rows, cases):
    points_by_neighborhood = defaultdict(list)
    for case in cases:
        points_by_neighborhood[case["neighborhood"]].append(
            (case["latitude"], case["longitude"])
        )
    assert len(result_rows) == len(points_by_neighborhood)
    for row in result_rows:
        points_m = (
            np.array(points_by_neighborhood[row.neighborhood]) * METRES_PER_DEGREE
        )
        assert row.n_points == len(points_m)
        median_m = (row.latitude, row.longitude) * METRES_PER_DEGREE
        assert row.mean_distance_m == pytest.approx(
            mean_distance(points_m, median_m), abs=1e-6
        )
        assert (
            row.mean_distance_m <= find_min_mean_distance(points_m) + 0.1
        ), row.neighborhood


def test_geometric_medians_on_edge_case_geometries(spark):
    rng = random.Random(4)
    shapes = {
        "single": [(5, 5)],
        "pair": [(0, 0), (900, 400)],
        "line": [(3 * step, -4 * step) for step in (0, 1, 2, 50, 700, 701)],
        "heavy corner": [(0, 0)] * 14 + [(1000, 0)] * 10 + [(0, 1000)] * 10,
        "obtuse": [(0, 0), (500, 865), (500, -865)],
        "strays": [(rng.gauss(0, 300), rng.gauss(0, 300)) for _ in range(200)]
        + [(4e6, 2e7), (-9e6, 1e6)],
        "two towns": [
            (rng.gauss(0, 500), rng.gauss(0, 500) + 1e6 * (i % 2)) for i in range(100)
        ],
    }
    cases = [
        make_case_at_offset(*offset, neighborhood=name)
        for name, offsets in shapes.items()
        for offset in offsets
    ]
    invalid_cases = [
        make_case_at_offset(0, 0),
        {"neighborhood": "nowhere", "latitude": 0.0, "longitude": 0.0},
        {"neighborhood": "pair"},
    ]
    assert_median_points(
        centers.compute_geometric_medians(
            from_records(spark, cases + invalid_cases, schema.ARCHIVE)
        ).collect(),
        cases,
    )


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def test_geometric_medians_on_full_tables(spark, folder):
    valid_points_sql = """SELECT neighborhood, latitude, longitude FROM case_archive WHERE neighborhood IS NOT NULL
                 AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND (latitude <> 0 OR longitude <> 0)"""
    result_rows = queries.neighborhood_median_points(spark, folder).collect()
    assert_median_points(result_rows, run_sql(valid_points_sql, folder).to_pylist())


def test_service_areas_match_ten_reference_kmeans_iterations(spark, folder):
    cases_pdf = run_sql(
        "SELECT latitude, longitude, supervisor_district FROM case_archive", folder
    ).to_pandas()
    cases_pdf = cases_pdf[
        cases_pdf.latitude.between(37.5, 38)
        & cases_pdf.longitude.between(-122.7, -122.2)
    ]
    points = cases_pdf[["latitude", "longitude"]].to_numpy()
    areas = [
        area for area in range(1, 12) if (cases_pdf.supervisor_district == area).any()
    ]
    centroids = np.array(
        [points[cases_pdf.supervisor_district == area].mean(axis=0) for area in areas]
    )

    def compute_distances():
        return np.linalg.norm((points[:, None] - centroids) * METRES_PER_DEGREE, axis=2)

    for _ in range(10):
        assignments = compute_distances().argmin(axis=1)
        for cluster_idx in set(assignments):
            centroids[cluster_idx] = points[assignments == cluster_idx].mean(axis=0)

    result_rows = sorted(queries.service_area_centers(spark, folder).collect())
    assert [row.area_no for row in result_rows] == areas
    for cluster_idx, row in enumerate(result_rows):
        cluster_distances = compute_distances()[
            compute_distances().argmin(axis=1) == cluster_idx, cluster_idx
        ]
        assert (row.latitude, row.longitude) == pytest.approx(
            centroids[cluster_idx], abs=1e-9
        )
        assert (row.n_rows, row.mean_distance_m) == (
            len(cluster_distances),
            pytest.approx(cluster_distances.mean()) if len(cluster_distances) else None,
        )


def test_centroid_left_empty_by_tie_breaking_is_retained(spark):
    cases_df = from_records(
        spark,
        (make_case_at_offset(0, 0, supervisor_district=area) for area in (4.0, 9.0)),
        schema.ARCHIVE,
    )
    result_rows = centers.cluster_service_areas(cases_df, iterations=2).collect()
    assert [tuple(row) for row in result_rows] == [
        (4, 37.77, -122.42, 2, 0),
        (9, 37.77, -122.42, 0, None),
    ]
