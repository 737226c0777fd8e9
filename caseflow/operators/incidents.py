"""Spatiotemporal clustering of same-category reports into incidents."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.geo import (
    CARTESIAN_AXES,
    chord_length,
    to_cartesian,
    has_valid_coordinates,
)
from caseflow.functions.numbers import integer_divide
from caseflow.functions.times import MICROS_PER_HOUR, micros
from caseflow.operators.cells import (
    CELL_KEY,
    Box,
    Cells,
    get_cell_id,
    grid_partition_key,
)
from caseflow.operators.components import assign_components
from caseflow.operators.skew import can_broadcast, join_lookup
from caseflow.scratch import materialize

_AXES = (*CARTESIAN_AXES, "t")
# Larger blocks produce more out-of-range candidate pairs, while smaller ones replicate each cell to more blocks.
_CELLS_PER_BLOCK = {"t": 2} | dict.fromkeys(CARTESIAN_AXES, 8)
_NEIGHBOR_STEPS = {"t": (0, 1)} | dict.fromkeys(CARTESIAN_AXES, (2, 2))
_SPLITS_PER_AXIS = 2
_BRUTE_FORCE_THRESHOLD = 24


class _ProximityGrid:
    """Distance and time thresholds for linking reports, and a grid whose cells fit within them."""

    def __init__(self, max_distance_m: float, max_hours: float):
        self.chord = chord_length(max_distance_m)
        self.micros = round(max_hours * MICROS_PER_HOUR)
        if self.chord <= 0 or self.micros <= 0:
            raise ValueError(
                "The distance and the hours that link two reports must be positive."
            )
        self.side = 0.99 * self.chord / math.sqrt(len(CARTESIAN_AXES))

    def covers(self, left: Box, right: Box) -> Column:
        return (left.gap(right, "t") <= self.micros) & (left.chord(right) <= self.chord)

    def indexes(self, point: Column) -> dict[str, Column]:
        spatial_indexes = {
            axis: F.floor(point[axis] / self.side) for axis in CARTESIAN_AXES
        }
        return {"t": integer_divide(point["t"], self.micros)} | spatial_indexes


def group_incidents(
    cases: DataFrame,
    max_distance_m: float = 50,
    max_hours: float = 24,
    few_reports: int = _BRUTE_FORCE_THRESHOLD,
) -> DataFrame:
    """Return each geolocated report's incident id (the incident's lowest record id) and incident size.

    Reports in the same category are linked if they are within both thresholds, and an incident is a
    connected component of those links. The result is exact without enumerating all report pairs: reports
    in the same grid cell are always linked, and a single link is enough to connect two cells.
    """
    grid = _ProximityGrid(max_distance_m, max_hours)
    reports = materialize(
        cases.where(
            has_valid_coordinates()
            & F.col("opened").isNotNull()
            & F.col("category").isNotNull()
        )
        .withColumns(
            to_cartesian() | {"t": micros("opened"), "parent": F.col("category")}
        )
        .select(
            "record_id",
            *_AXES,
            "parent",
            grid_partition_key(grid.indexes(F.struct(*_AXES)).values()).alias("part")
        )
    )
    cells = Cells.of(reports, _AXES)
    nodes = cells.table.select(
        *CELL_KEY,
        get_cell_id(F.col("cell")).alias("node"),
        F.col("cell.size").alias("weight")
    )
    incidents = assign_components(nodes, _find_linked_cells(cells, grid, few_reports))
    multi_report = materialize(
        incidents.select(*CELL_KEY, "group_first", "group_weight").where(
            "group_weight > 1"
        )
    )
    return join_lookup(
        reports.select("record_id", *CELL_KEY), multi_report, CELL_KEY
    ).select(
        "record_id",
        F.coalesce("group_first", "record_id").alias("incident_id"),
        F.coalesce("group_weight", F.lit(1)).alias("incident_size"),
    )


def _find_linked_cells(
    cells: Cells, grid: _ProximityGrid, few_reports: int
) -> DataFrame:
    """Return the ``(src, dst)`` edges between grid cells that contain a linked pair of reports.

    A cell pair is pruned if its bounding boxes are out of range, and linked if its first reports are in
    range. Unresolved pairs are subdivided and checked again.
    """
    left, right = F.col("one"), F.col("other")
    pairs = _find_candidate_pairs(cells.table, grid)
    edges = []
    while True:
        needs_split = ~grid.covers(Box.at(left["first"]), Box.at(right["first"]))
        checked = materialize(
            pairs.where(grid.covers(Box.around(left), Box.around(right)))
            .select(
                "src",
                "dst",
                F.when(needs_split, get_cell_id(left)).alias("parent"),
                F.when(needs_split, right).alias("other"),
            )
            .distinct()
        )
        edges.append(checked.where(right.isNull()).select("src", "dst"))
        unresolved = materialize(
            checked.where(right.isNotNull()).join(edges[-1], ["src", "dst"], "anti")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)
        cell_ids = unresolved.select(
            F.explode(F.array("parent", get_cell_id(right))).alias("name")
        ).distinct()
        cells = cells.split(cell_ids, _SPLITS_PER_AXIS, few_reports)
        pairs = _subdivide_pairs(unresolved, cells.table, grid)


def _find_candidate_pairs(cells: DataFrame, grid: _ProximityGrid) -> DataFrame:
    """Return a superset of the cell pairs at most two grid steps apart in space and one in time.

    Each pair is joined on the grid block that contains the later cell. The number of cells per block is
    bounded regardless of data skew.
    """
    indexes = grid.indexes(F.col("cell.first"))

    def get_block_index(axis: str, offset: int = 0) -> Column:
        return F.floor((indexes[axis] + offset) / _CELLS_PER_BLOCK[axis])

    by_block = cells.select(
        "parent",
        F.col("cell").alias("other"),
        *(get_block_index(axis).alias(axis) for axis in _AXES)
    )
    replicated = cells.select("parent", "cell")
    for axis, (back, ahead) in _NEIGHBOR_STEPS.items():
        replicated = replicated.withColumn(
            axis,
            F.explode(
                F.sequence(get_block_index(axis, -back), get_block_index(axis, ahead))
            ),
        )
    time_diff = F.col("other.low.t") - F.col("one.low.t")
    return (
        replicated.withColumnRenamed("cell", "one")
        .join(by_block.hint("merge"), [*_NEIGHBOR_STEPS, "parent"])
        .withColumns(
            {"src": get_cell_id(F.col("one")), "dst": get_cell_id(F.col("other"))}
        )
        .where((time_diff > 0) | ((time_diff == 0) & (F.col("src") < F.col("dst"))))
    )


def _subdivide_pairs(
    unresolved: DataFrame, subcells: DataFrame, grid: _ProximityGrid
) -> DataFrame:
    """Expand each cell pair into subcell pairs, pruning left subcells out of range of the whole right cell."""
    use_broadcast = can_broadcast(subcells)

    def join_subcells(pairs: DataFrame, side: str) -> DataFrame:
        lookup = subcells.select("parent", F.col("cell").alias(side))
        return join_lookup(pairs, lookup, ["parent"], "inner", small=use_broadcast)

    left, right = F.col("one"), F.col("other")
    in_range = join_subcells(unresolved, "one").where(
        grid.covers(Box.around(left), Box.around(right))
    )
    return join_subcells(
        in_range.select("src", "dst", left, get_cell_id(right).alias("parent")), "other"
    )
