"""Jobs that write map points for a single day or the full history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import maps
from caseflow.scratch import materialize
from caseflow.session import run_concurrently
from caseflow.sources.files import require_disjoint_paths
from caseflow.sources.tables import Table, load, save

_LAYER_SCHEMA = schema.build_schema(
    **{name: schema.ARCHIVE[name].dataType for name in maps.POINT_COLUMNS},
    case_date=schema.DATE,
    opened_year=schema.INT,
)


def extract_day(
    spark: SparkSession,
    store: Table,
    day: dt.date,
    output: str,
    include_open: bool = False,
) -> DataFrame:
    """Overwrite ``output`` with the map points for ``day`` and return them."""
    require_disjoint_paths(spark, store.path, output)
    return save(
        maps.get_day_points(store.read(spark, schema.STORE), day, include_open).hint(
            "rebalance"
        ),
        output,
    )


def export_markers(
    spark: SparkSession,
    store: Table,
    day: dt.date,
    output: str,
    include_open: bool = False,
) -> DataFrame:
    """Export the markers for ``day`` as line-delimited GeoJSON for map viewers and tile builders."""
    require_disjoint_paths(spark, store.path, output)
    points = maps.get_day_points(store.read(spark, schema.STORE), day, include_open)
    return Table(output, "json").replace(maps.build_markers(points).hint("rebalance"))


def backfill_layers(spark: SparkSession, store: Table, output: str) -> DataFrame:
    """Write ``points`` for all days and a daily ``index`` under ``output``, and return the index.

    Points are partitioned by year, and each file holds a sorted date range, so single-day reads benefit
    from partition pruning and row group skipping. Range partitioning splits high-volume days across
    several files and avoids creating a small file for each low-volume day.
    """
    require_disjoint_paths(spark, store.path, output)
    flagged_cases = materialize(
        maps.flag_map_points(store.read(spark, schema.STORE, spread=True))
    )
    sort_columns = ["opened_year", "case_date", "record_id"]
    points = (
        flagged_cases.where("is_point")
        .withColumn("opened_year", F.year("case_date"))
        .select(*_LAYER_SCHEMA.names)
    )
    sorted_points = points.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    _, index = run_concurrently(
        spark,
        [
            lambda: save(sorted_points, f"{output}/points", ["opened_year"]),
            lambda: save(maps.build_day_index(flagged_cases), f"{output}/index"),
        ],
    )
    return index


def read_layer(spark: SparkSession, layers: str, day: dt.date) -> DataFrame:
    """Read the points for ``day`` from the output of ``backfill_layers``."""
    points = load(spark, f"{layers}/points", _LAYER_SCHEMA)
    return points.where(
        (F.col("opened_year") == day.year) & (F.col("case_date") == day)
    ).select(*maps.POINT_COLUMNS)
