"""Geometric medians and k-means centroids of cases, with distances in metres on a planar projection of the city."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caseflow.functions.geo import (
    METRES_PER_LATITUDE,
    METRES_PER_LONGITUDE,
    planar_offset,
    is_in_city,
    has_valid_coordinates,
)
from caseflow.functions.kernels import refine_median_estimate
from caseflow.operators.skew import join_lookup
from caseflow.schema import BIGINT, DOUBLE, INT, STRING, build_schema
from caseflow.scratch import materialize
from caseflow.sources.tables import from_records

# The city's supervisor districts.
DISTRICTS = range(1, 12)

_MAX_MEDIAN_PASSES = 30
_MEDIAN_ESTIMATE_SCHEMA = build_schema(
    neighborhood=STRING,
    guess_latitude=DOUBLE,
    guess_longitude=DOUBLE,
    n_points=BIGINT,
    mean_distance_m=DOUBLE,
    least_mean_m=DOUBLE,
    north=DOUBLE,
    east=DOUBLE,
)
_CENTRES_SCHEMA = build_schema(
    centres=ArrayType(build_schema(area_no=INT, latitude=DOUBLE, longitude=DOUBLE))
)
_SERVICE_AREA_SCHEMA = build_schema(
    area_no=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    n_rows=BIGINT,
    mean_distance_m=DOUBLE,
)


def compute_geometric_medians(cases: DataFrame, tolerance_m: float = 0.1) -> DataFrame:
    """Find a point per neighborhood whose mean distance to its cases is within ``tolerance_m`` of the minimum.

    Each iteration aggregates a neighborhood's cases into the centroids of a polar grid around the current
    estimate and finds their geometric median. Replacing cases with their centroid never increases the mean
    distance to any point, so this also gives a lower bound for the convergence check. Two or three
    iterations are usually enough.
    """
    points = cases.where(has_valid_coordinates() & F.col("neighborhood").isNotNull())
    points = points.select("neighborhood", "latitude", "longitude")
    axis_medians = (
        F.percentile_approx(axis, 0.5, 100).alias(f"guess_{axis}")
        for axis in ("latitude", "longitude")
    )
    estimates_df = materialize(points.groupBy("neighborhood").agg(*axis_medians))
    converged_dfs = []
    has_converged = (
        F.col("mean_distance_m") - F.col("least_mean_m") <= 0.9 * tolerance_m
    )

    def refine_estimate(cells: pa.Table) -> pa.Table:
        return refine_median_estimate(cells, precision=tolerance_m / 100)

    for iteration in range(1, _MAX_MEDIAN_PASSES + 1):
        cells = _aggregate_polar_cells(
            join_lookup(points, estimates_df, ["neighborhood"], "inner"),
            4 * iteration,
            tolerance_m,
        )
        refined_df = materialize(
            cells.groupBy("neighborhood").applyInArrow(
                refine_estimate, _MEDIAN_ESTIMATE_SCHEMA
            )
        )
        converged_dfs.append(refined_df.where(has_converged))
        estimates_df = refined_df.where(~has_converged).select(
            "neighborhood",
            (F.col("guess_latitude") + F.col("north") / METRES_PER_LATITUDE).alias(
                "guess_latitude"
            ),
            (F.col("guess_longitude") + F.col("east") / METRES_PER_LONGITUDE).alias(
                "guess_longitude"
            ),
        )
        if estimates_df.isEmpty():
            coords = (
                F.col(f"guess_{axis}").alias(axis) for axis in ("latitude", "longitude")
            )
            return reduce(DataFrame.union, converged_dfs).select(
                "neighborhood", "n_points", *coords, "mean_distance_m"
            )
    raise RuntimeError(
        f"The median points weren't within {tolerance_m} m after {_MAX_MEDIAN_PASSES} passes."
    )


def _aggregate_polar_cells(
    points: DataFrame, rings_per_doubling: int, tolerance_m: float
) -> DataFrame:
    """Aggregate points into polar grid cells (rings and sectors) around the current estimate.

    Sectors are narrow enough that the distance from the estimate to a cell's centroid understates the mean
    distance to its points by at most a quarter of the tolerance. The sector count depends only on the distances.
    """
    north, east = planar_offset(F.col("guess_latitude"), F.col("guess_longitude"))
    distance = F.sqrt(north * north + east * east)
    ring = F.ceil(
        F.log2(F.greatest(distance, F.lit(tolerance_m / 10))) * rings_per_doubling
    )
    sector_angle = F.sqrt(2 * tolerance_m / F.pow(2.0, ring / rings_per_doubling))
    sector = F.floor(F.atan2(north, east) / sector_angle)
    return (
        points.groupBy(
            "neighborhood",
            "guess_latitude",
            "guess_longitude",
            ring.alias("ring"),
            sector.alias("sector"),
        )
        .agg(
            F.count("*").alias("n_points"),
            F.avg(north).alias("north"),
            F.avg(east).alias("east"),
            F.sum(distance).alias("distance_sum"),
        )
        .drop("ring", "sector")
    )


def cluster_service_areas(cases: DataFrame, iterations: int = 10) -> DataFrame:
    """Cluster case locations within the city using k-means, initialized with the district centroids.

    Each iteration is a single aggregation over the distinct locations that yields one row per cluster.
    Empty clusters keep their previous centroid.
    """
    spark = cases.sparkSession
    district = F.col("supervisor_district")
    area_no = F.when(district.isin(*DISTRICTS), district.try_cast("int")).alias(
        "area_no"
    )
    locations_df = materialize(
        cases.where(is_in_city())
        .groupBy(area_no, "latitude", "longitude")
        .agg(F.count("*").alias("n_rows"))
    )

    def weighted_mean(column: str) -> Column:
        return F.sum(F.col(column) * F.col("n_rows")) / F.sum("n_rows")

    centroid_aggs = [
        weighted_mean(axis).alias(axis) for axis in ("latitude", "longitude")
    ]
    centroids = _aggregate_by_area(locations_df, centroid_aggs)
    if not centroids:
        return from_records(spark, [], _SERVICE_AREA_SCHEMA)
    nearest = _nearest_centre(len(centroids))

    def assign_clusters() -> DataFrame:
        # Pass the centroids as data rather than literals so the generated code is the same in every iteration.
        centroids_df = from_records(
            spark, [{"centres": list(centroids.values())}], _CENTRES_SCHEMA
        )
        assigned_df = locations_df.withColumn(
            "centres", centroids_df.scalar()
        ).withColumn("nearest", nearest)
        return assigned_df.select("latitude", "longitude", "n_rows", "nearest.*")

    for _ in range(iterations):
        centroids.update(_aggregate_by_area(assign_clusters(), centroid_aggs))
    stats = _aggregate_by_area(
        assign_clusters(),
        [
            F.sum("n_rows").alias("n_rows"),
            weighted_mean("distance").alias("mean_distance_m"),
        ],
    )
    areas = (
        centroid | stats.get(area, {"n_rows": 0})
        for area, centroid in sorted(centroids.items())
    )
    return from_records(spark, areas, _SERVICE_AREA_SCHEMA)


def _aggregate_by_area(
    locations_df: DataFrame, aggregates: Sequence[Column]
) -> dict[int, dict]:
    rows = locations_df.groupBy("area_no").agg(*aggregates).collect()
    return {row.area_no: row.asDict() for row in rows if row.area_no is not None}


def _nearest_centre(n_centroids: int) -> Column:
    """Return the ``distance`` and ``area_no`` of the nearest centroid in ``centres``; ties go to the lowest area."""

    def distance_to(centroid: Column) -> Column:
        north, east = planar_offset(centroid["latitude"], centroid["longitude"])
        return F.struct(
            F.sqrt(north * north + east * east).alias("distance"),
            centroid["area_no"].alias("area_no"),
        )

    return F.array_min(
        F.array(*(distance_to(F.col("centres")[i]) for i in range(n_centroids)))
    )
