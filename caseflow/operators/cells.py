"""An adaptive spatial grid whose cells are subdivided only where a search needs finer resolution.

Searches compare cell bounding boxes instead of individual points, so their cost depends on the
unresolved area rather than on the density of points in it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.geo import CARTESIAN_AXES
from caseflow.operators.skew import join_lookup
from caseflow.scratch import materialize

# "part" comes first because its high cardinality makes sorting by the key faster.
CELL_KEY = ("part", "parent")


@dataclass(frozen=True)
class Box:
    """An axis-aligned bounding box. Each corner is a struct with one field per axis."""

    low: Column
    high: Column

    @classmethod
    def around(cls, cell: Column) -> "Box":
        """Return the bounding box of a cell."""
        return cls(cell["low"], cell["high"])

    @classmethod
    def at(cls, point: Column) -> "Box":
        """Return the bounding box of a single point."""
        return cls(point, point)

    def gap(self, other: "Box", axis: str) -> Column:
        """Return the minimum distance between this box and ``other`` along ``axis``."""
        return F.greatest(
            other.low[axis] - self.high[axis],
            self.low[axis] - other.high[axis],
            F.lit(0),
        )

    def chord(self, other: "Box") -> Column:
        """Return the minimum 3D Euclidean distance between this box and ``other``."""
        dx2, dy2, dz2 = (F.pow(self.gap(other, axis), 2) for axis in CARTESIAN_AXES)
        return F.sqrt(dx2 + dy2 + dz2)


@dataclass(frozen=True)
class Cells:
    """A grid of ``points``, each with a unique ``record_id`` and a ``CELL_KEY``, and a per-cell summary ``table``.

    The table's ``cell`` struct holds the point count (``size``), the bounding box (``low``, ``high``) and
    the point with the lowest record id (``first``). That record id also serves as the cell id.
    """

    points: DataFrame
    axes: tuple[str, ...]
    table: DataFrame

    @classmethod
    def of(cls, points: DataFrame, axes: Sequence[str]) -> "Cells":
        """Build the summary table by aggregating ``points`` per assigned cell."""
        value_columns = [name for name in points.columns if name not in CELL_KEY]
        cell = F.struct(
            F.count("*").alias("size"),
            F.struct(*(F.min(axis).alias(axis) for axis in axes)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in axes)).alias("high"),
            F.min_by(F.struct(*value_columns), "record_id").alias("first"),
        )
        return cls(
            points,
            tuple(axes),
            materialize(points.groupBy(*CELL_KEY).agg(cell.alias("cell"))),
        )

    def split(
        self, cell_ids_df: DataFrame, bins_per_axis: int, leaf_size: int
    ) -> "Cells":
        """Subdivide the cells whose ids are in the ``name`` column, setting each child's ``parent`` to that id.

        A cell with at most ``leaf_size`` points is split into one cell per point. Larger cells have their
        bounding box divided evenly, which separates the outermost points however close they are.
        """
        cell = F.col("cell")
        parents_df = materialize(
            self.table.join(cell_ids_df, get_cell_id(cell) == F.col("name"), "semi")
        )

        def bin_index(axis: str) -> Column:
            fraction = F.try_divide(
                F.col(axis) - cell["low"][axis], cell["high"][axis] - cell["low"][axis]
            )
            return F.least(F.floor(fraction * bins_per_axis), F.lit(bins_per_axis - 1))

        child_key = F.when(cell["size"] <= leaf_size, F.col("record_id")).otherwise(
            grid_partition_key([bin_index(axis) for axis in self.axes])
        )
        matched_df = join_lookup(self.points, parents_df, CELL_KEY, "inner")
        reassigned_df = matched_df.withColumns(
            {"parent": get_cell_id(cell), "part": child_key}
        ).drop("cell")
        return Cells.of(materialize(reassigned_df), self.axes)


def get_cell_id(cell: Column) -> Column:
    """Return the cell id, which is the lowest record id in the cell."""
    return cell["first"]["record_id"]


def grid_partition_key(indices: Sequence[Column | str]) -> Column:
    """Build the ``part`` key from per-axis grid indices."""
    return F.concat_ws(",", *indices)
