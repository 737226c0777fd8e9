"""Map points, tile aggregates and hotspot detection for cases."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.geo import (
    has_valid_coordinates,
    is_in_mercator_bounds,
    web_tile,
)
from caseflow.functions.numbers import is_number
from caseflow.functions.times import COLUMN_FORMATS, starts_with_day
from caseflow.operators.components import assign_components
from caseflow.operators.parsing import parse_times
from caseflow.scratch import materialize

POINT_COLUMNS = (
    "record_id",
    "opened",
    "closed",
    "latitude",
    "longitude",
    "category",
    "neighborhood",
)

# HTML entities for escaping pop-up text. The ampersand must come first to avoid double escaping.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def filter_opened_on(documents: DataFrame, day: dt.date) -> DataFrame:
    """Return the raw documents opened on ``day``, with ``opened`` parsed. Other days are filtered out before parsing."""
    candidates = documents.where(
        starts_with_day(F.col("opened"), COLUMN_FORMATS["opened"], day)
    )
    return parse_times(candidates, ["opened"]).where(F.col("opened").isNotNull())


def is_map_point(include_open: bool = False) -> Column:
    """Check whether a typed case has coordinates and all pop-up fields. Coordinates are never repaired."""
    has_position = is_number(F.col("latitude")) & is_number(F.col("longitude"))
    is_complete = (
        has_position & F.col("category").isNotNull() & F.col("neighborhood").isNotNull()
    )
    return is_complete if include_open else is_complete & F.col("closed").isNotNull()


def get_day_points(
    documents: DataFrame, day: dt.date, include_open: bool = False
) -> DataFrame:
    """Return the map points for the raw documents opened on ``day``."""
    cases = parse_times(filter_opened_on(documents, day), ["closed"])
    return cases.where(is_map_point(include_open)).select(*POINT_COLUMNS)


def build_markers(points: DataFrame) -> DataFrame:
    """Convert map points with valid coordinates to GeoJSON features, each with an HTML ``popup`` property."""
    popup_columns = ("category", "neighborhood", "opened", "closed")
    popup = F.format_string(
        "<b>%s</b><br>%s<br>Opened %s<br>Closed %s", *map(_escape_html, popup_columns)
    )
    return points.where(has_valid_coordinates()).select(
        F.lit("Feature").alias("type"),
        F.col("record_id").alias("id"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array("longitude", "latitude").alias("coordinates"),
        ).alias("geometry"),
        F.struct(*popup_columns, popup.alias("popup")).alias("properties"),
    )


def _escape_html(name: str) -> Column:
    text = F.coalesce(F.col(name).cast("string"), F.lit("not yet"))
    for character, entity in _HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def get_day_cases(documents: DataFrame, day: dt.date) -> DataFrame:
    """Return all raw documents opened on ``day``, including incomplete ones, with the row count in ``day_total``."""
    cases = materialize(
        filter_opened_on(documents, day).select(*POINT_COLUMNS).drop("closed")
    )
    return cases.withColumn("day_total", cases.agg(F.count("*")).scalar())


def flag_map_points(documents: DataFrame) -> DataFrame:
    """Return the raw documents with a parseable ``opened``, adding ``case_date`` and an ``is_point`` flag."""
    cases = parse_times(documents.select(*POINT_COLUMNS), ["opened", "closed"]).where(
        F.col("opened").isNotNull()
    )
    return cases.withColumns(
        {"case_date": F.to_date("opened"), "is_point": is_map_point()}
    )


def build_day_index(flagged_cases: DataFrame) -> DataFrame:
    """Aggregate ``flag_map_points`` output into daily case counts, map point counts and point bounding boxes."""
    bounds = (
        agg_func(F.when(F.col("is_point"), F.col(axis))).alias(f"{prefix}_{axis}")
        for axis in ("latitude", "longitude")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    )
    return flagged_cases.groupBy("case_date").agg(
        F.count("*").alias("opened_cases"),
        F.count_if("is_point").alias("n_points"),
        *bounds,
    )


def count_cases_by_tile(
    cases: DataFrame, min_zoom: int = 13, max_zoom: int = 17
) -> DataFrame:
    """Return the case count, open case count and most frequent category per zoom level and non-empty web map tile.

    Cases are counted only at ``max_zoom``, and those counts are rolled up to the lower zoom levels.
    """
    tile_x, tile_y = web_tile(max_zoom)
    max_zoom_counts = (
        cases.where(is_in_mercator_bounds())
        .groupBy(tile_x.alias("tile_x"), tile_y.alias("tile_y"), "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("closed").isNull()).alias("open_cases"),
        )
    )
    tile_keys = ["zoom", "tile_x", "tile_y"]
    sums = [F.sum(name).alias(name) for name in ("n_rows", "open_cases")]
    scaled_coords = {
        name: F.call_function("shiftright", name, max_zoom - F.col("zoom"))
        for name in tile_keys[1:]
    }
    by_frequency = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("n_rows"), "category")
    )
    return (
        max_zoom_counts.withColumn(
            "zoom", F.explode(F.lit(list(range(min_zoom, max_zoom + 1))))
        )
        .withColumns(scaled_coords)
        .groupBy(*tile_keys, "category")
        .agg(*sums)
        .groupBy(*tile_keys)
        .agg(*sums, F.min(by_frequency)["category"].alias("top_category"))
    )


def find_hotspots(
    cases: DataFrame, cells_per_degree: int = 1000, density_factor: int = 2
) -> DataFrame:
    """Find grid cells with at least ``density_factor`` times the mean case count of non-empty cells.

    Adjacent dense cells, including diagonal neighbors, are grouped into a region identified by its first cell.
    """
    cell_y, cell_x = (
        F.floor(F.col(axis) * cells_per_degree).cast("int")
        for axis in ("latitude", "longitude")
    )
    cells = materialize(
        cases.where(has_valid_coordinates())
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(F.count("*").alias("weight"))
    )
    n_cells, n_rows = cells.agg(F.count("*"), F.sum("weight")).first()
    min_rows = -(-density_factor * n_rows // n_cells) if n_cells else 0

    # Pack (cell_y, cell_x) into a single node id that preserves their sort order.
    node, row_stride = F.col("node"), 2**32
    dense_cells = cells.where(F.col("weight") >= min_rows).withColumn(
        "node", F.col("cell_y") * row_stride + F.col("cell_x") + row_stride // 2
    )
    forward_neighbors = F.array(
        *(node + offset for offset in (1, row_stride - 1, row_stride, row_stride + 1))
    )
    edges = dense_cells.select(
        node.alias("src"), F.explode(forward_neighbors).alias("dst")
    ).join(dense_cells.select(node.alias("dst")), "dst", "semi")
    region_id = F.col("group_first")
    return assign_components(dense_cells, materialize(edges)).select(
        "cell_y",
        "cell_x",
        F.col("weight").alias("n_rows"),
        F.shiftright(region_id, 32).cast("int").alias("region_y"),
        (F.pmod(region_id, F.lit(row_stride)) - row_stride // 2)
        .cast("int")
        .alias("region_x"),
        F.col("group_nodes").alias("region_cells"),
        F.col("group_weight").alias("region_rows"),
    )
