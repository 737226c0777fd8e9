"""Map and spatial analysis queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import centers, incidents, maps, nearest, positions
from caseflow.plans.maps import jobs
from caseflow.scratch import new_scratch_path
from caseflow.sources.data_folder import read_archive, read_store, get_store_table

MAP_DAY = dt.date(2025, 2, 10)


def map_day_points(
    spark: SparkSession, data_dir: str, day: dt.date = MAP_DAY
) -> DataFrame:
    """Write and return map points, including pop-up fields, for the complete cases on ``day``."""
    return jobs.extract_day(
        spark, get_store_table(data_dir), day, new_scratch_path(spark, "map")
    )


def map_day_markers(
    spark: SparkSession, data_dir: str, day: dt.date = MAP_DAY
) -> DataFrame:
    """Export the markers for ``day`` as GeoJSON and return their coordinates and pop-up HTML."""
    features = jobs.export_markers(
        spark, get_store_table(data_dir), day, new_scratch_path(spark, "markers")
    )
    longitude, latitude = (F.get("geometry.coordinates", index) for index in (0, 1))
    return features.select(
        F.col("id").alias("record_id"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        "properties.popup",
    )


def explore_day_cases(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 2, 10)
) -> DataFrame:
    """Return all cases opened on ``day`` with coordinates, category, neighborhood and the case count."""
    return maps.get_day_cases(read_store(spark, data_dir), day)


def map_daily_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill map points for the full history and return the size and bounding box of each daily layer."""
    return jobs.backfill_layers(
        spark, get_store_table(data_dir), new_scratch_path(spark, "layers")
    )


def map_tile_counts(
    spark: SparkSession, data_dir: str, min_zoom: int = 13, max_zoom: int = 17
) -> DataFrame:
    """Count cases per web map tile, for maps with too many points to render individually."""
    return maps.count_cases_by_tile(read_archive(spark, data_dir), min_zoom, max_zoom)


def fill_missing_neighborhoods(
    spark: SparkSession, data_dir: str, max_distance_m: int = 250
) -> DataFrame:
    """Impute missing neighborhoods for geolocated cases from the nearest case that has one."""
    return nearest.impute_neighborhoods(read_archive(spark, data_dir), max_distance_m)


def repair_case_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinates for cases that maps would drop or misplace and feature engineering would zero-fill."""
    return positions.repair_positions(read_archive(spark, data_dir))


def incident_groups(
    spark: SparkSession,
    data_dir: str,
    max_distance_m: float = 50.0,
    max_hours: float = 24.0,
) -> DataFrame:
    """Assign each case to an incident so that reports of the same issue can be counted and mapped once."""
    return incidents.group_incidents(
        read_archive(spark, data_dir), max_distance_m, max_hours
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of high case density, regardless of neighborhood boundaries."""
    return maps.find_hotspots(read_archive(spark, data_dir))


def neighborhood_median_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each neighborhood's cases as a marker location robust to outliers."""
    return centers.compute_geometric_medians(read_archive(spark, data_dir))


def service_area_centers(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Cluster case locations into compact service areas, initialized from the supervisor districts."""
    return centers.cluster_service_areas(read_archive(spark, data_dir), iterations)
