"""Nearest-neighbor imputation of missing neighborhoods."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.geo import (
    CARTESIAN_AXES,
    chord_length,
    to_cartesian,
    has_valid_coordinates,
    great_circle_distance,
)
from caseflow.operators.cells import Box, Cells, get_cell_id, grid_partition_key
from caseflow.operators.skew import join_lookup
from caseflow.scratch import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]
_SPLITS_PER_AXIS = 8
_BRUTE_FORCE_THRESHOLD = 128


def impute_neighborhoods(
    cases: DataFrame,
    max_distance_m: int = 250,
    few_donors: int = _BRUTE_FORCE_THRESHOLD,
) -> DataFrame:
    """For each geolocated case without a neighborhood, impute it from the nearest case that has one (the donor).

    Distances are rounded to whole metres, and ties go to the lowest record id. Without a donor within
    ``max_distance_m``, ``neighborhood``, ``donor_id`` and ``distance_m`` are null.

    Uses an exact branch-and-bound search, run once per distinct position. It starts with the surrounding
    grid cells and subdivides only those that could contain a better donor than the current best.
    """
    geolocated = cases.where(has_valid_coordinates())
    recipients = materialize(
        geolocated.where(F.col("neighborhood").isNull()).select(
            "record_id", *_POSITION_COLUMNS
        )
    )
    donors = (
        geolocated.where(F.col("neighborhood").isNotNull())
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            F.min("record_id").alias("record_id"),
            F.min_by("neighborhood", "record_id").alias("neighborhood"),
        )
        .withColumns(to_cartesian())
        .drop(*_POSITION_COLUMNS)
    )
    query_points = (
        recipients.select(*_POSITION_COLUMNS).distinct().withColumns(to_cartesian())
    )
    nearest_donors = materialize(
        _find_nearest_donors(query_points, donors, max_distance_m, few_donors)
    )
    return join_lookup(recipients, nearest_donors, _POSITION_COLUMNS).select(
        "record_id", "best.neighborhood", "best.donor_id", "best.distance_m"
    )


def _find_nearest_donors(
    query_points: DataFrame, donors: DataFrame, max_distance_m: int, few_donors: int
) -> DataFrame:
    cell_size = chord_length(max_distance_m + 1)
    indexes = {
        f"{axis}_index": F.floor(F.col(axis) / cell_size) for axis in CARTESIAN_AXES
    }
    indexed_donors = donors.withColumns(
        {"parent": F.lit(""), "part": grid_partition_key(indexes.values())}
    )
    cells = Cells.of(materialize(indexed_donors), CARTESIAN_AXES)

    probes = query_points
    for name, index in indexes.items():
        probes = probes.withColumn(name, F.explode(F.sequence(index - 1, index + 1)))
    sentinel = _build_candidate(F.lit(max_distance_m + 1), F.lit(""), F.lit(""))
    probes = probes.select(
        *query_points.columns,
        sentinel.alias("best"),
        grid_partition_key(indexes).alias("part"),
    )

    level_results = [_prune_cells(join_lookup(probes, cells.table, ["part"], "inner"))]
    while not (unresolved := level_results[-1].where("in_doubt")).isEmpty():
        cells = cells.split(
            unresolved.select(F.col("parent").alias("name")).distinct(),
            _SPLITS_PER_AXIS,
            few_donors,
        )
        level_results.append(
            _prune_cells(join_lookup(unresolved, cells.table, ["parent"], "inner"))
        )
    best = (
        reduce(DataFrame.union, level_results)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min("best").alias("best"))
    )
    return best.where(F.col("best.distance_m") <= max_distance_m)


def _build_candidate(
    distance_m: Column, donor_id: Column, neighborhood: Column
) -> Column:
    """Build a candidate struct that sorts by distance, then by donor id."""
    return F.struct(
        distance_m.cast("int").alias("distance_m"),
        donor_id.alias("donor_id"),
        neighborhood.alias("neighborhood"),
    )


def _prune_cells(pairs: DataFrame) -> DataFrame:
    """Update each query point's best match from its cells' first donors, and prune cells with a worse lower bound.

    The bound holds because no donor in a cell is closer than its bounding box or has a lower id than its first donor.
    """
    query_point = Box.at(F.struct(*CARTESIAN_AXES))
    cell = F.col("cell")

    def build_candidate_at(box: Box) -> Column:
        distance_m = F.floor(great_circle_distance(query_point.chord(box)) + 0.5)
        return _build_candidate(
            distance_m, get_cell_id(cell), cell["first"]["neighborhood"]
        )

    bound, best = F.col("bound"), F.col("best")
    return materialize(
        pairs.withColumns(
            {
                "bound": build_candidate_at(Box.around(cell)),
                "first": build_candidate_at(Box.at(cell["first"])),
            }
        )
        .where(bound < best)
        .withColumn(
            "best",
            F.least(best, F.min("first").over(Window.partitionBy(*_POSITION_COLUMNS))),
        )
        .where(bound <= best)
        .select(
            *_POSITION_COLUMNS,
            *CARTESIAN_AXES,
            best,
            bound["donor_id"].alias("parent"),
            (bound < best).alias("in_doubt"),
        )
    )
