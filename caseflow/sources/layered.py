"""Merge-on-read tables that support frequent small upserts without rewriting a large base table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.ordering import get_last_per_key
from caseflow.operators.skew import can_broadcast, join_lookup
from caseflow.operators.sparse_joins import split_by_keys
from caseflow.schema import BIGINT, extend_schema
from caseflow.scratch import materialize
from caseflow.sources.files import list_directory, read_json, write_json
from caseflow.sources.tables import from_records, load, load_partitions, quoted, save

LAYERS_PER_SNAPSHOT = 50
ROWS_PER_RANGE = 1_000_000

_MAX_INITIAL_RANGES = 10_000
# Maximum number of subranges that a range is split into in one compaction.
_MAX_PARTS = 64


class LayeredTable:
    """A base table plus numbered Parquet layers, whose rows replace all earlier rows with the same key.

    Commits are atomic: a layer becomes visible only once its log entry is written, so an interruption
    never leaves it partially applied. Layers are periodically compacted into a snapshot that replaces
    the base. Superseded layers and snapshots are ignored but never deleted.

    Only one writer at a time is supported. An instance sees the table as of when it was opened, plus its own commits.
    """

    def __init__(
        self,
        base_df: DataFrame,
        folder: str,
        key: str = "case_id",
        layers_per_snapshot: int = LAYERS_PER_SNAPSHOT,
    ):
        self._spark = base_df.sparkSession
        self._base = base_df
        self._folder = folder
        self._key = key
        self._layers_per_snapshot = layers_per_snapshot
        self._snapshots = self._logged("snapshots")
        self._layers = self._logged("log")

    def last_layer(self) -> int:
        """Return the ID of the latest committed layer, or -1 if there is none."""
        return max(self._layers, default=-1)

    def log(self) -> list[dict]:
        """Return the log entries of all committed layers, oldest first."""
        return [
            read_json(self._spark, f"{self._folder}/log/{layer_id}.json")
            for layer_id in self._layers
        ]

    def commit(
        self, layer_id: int, rows: DataFrame, log_entry: Mapping | None = None
    ) -> None:
        """Upsert ``rows`` as layer ``layer_id``. Keys must be unique and non-null; missing columns read as null."""
        entry_path = f"{self._folder}/log/{layer_id}.json"
        if (
            layer_id <= self.last_layer()
            or read_json(self._spark, entry_path) is not None
        ):
            raise ValueError(
                f"{self._folder} already has layer {layer_id} or a later one."
            )
        present_columns = [name for name in self._base.columns if name in rows.columns]
        save(rows.select(*present_columns), f"{self._folder}/layers/layer={layer_id}")
        write_json(self._spark, entry_path, log_entry or {})
        self._layers.append(layer_id)
        self._fold_if_due()

    def snapshot(self) -> str:
        """Compact all layers into a plain Parquet snapshot, unless a current one exists, and return its path."""
        layer_id = self.last_layer()
        path = f"{self._folder}/snapshots/{layer_id}"
        if layer_id not in self._snapshots:
            save(self.read(), path)
            write_json(self._spark, f"{path}.json", {"last_layer": layer_id})
            self._snapshots.append(layer_id)
        return path

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        return self._current(*self._parts())

    def rows_of(self, batch: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``batch``, which must be materialized and have few rows per key."""
        return self._look_up(batch, *self._parts())

    def _fold_if_due(self) -> None:
        if len(self._layers_above(self._last_snapshot())) >= self._layers_per_snapshot:
            self.snapshot()

    def _look_up(
        self, batch: DataFrame, base_df: DataFrame, changes_df: DataFrame | None
    ) -> DataFrame:
        keys_df = batch.select(self._key)
        if changes_df is None:
            return split_by_keys(base_df, keys_df).inside.select(*base_df.columns)
        broadcastable = can_broadcast(keys_df)
        unchanged_df = split_by_keys(
            base_df, keys_df.join(changes_df, self._key, "anti"), small=broadcastable
        ).inside
        matched_changes_df = join_lookup(
            changes_df, keys_df, [self._key], "semi", small=broadcastable
        )
        return self._overlaid(unchanged_df, matched_changes_df).select(*base_df.columns)

    def _current(self, base_df: DataFrame, changes_df: DataFrame | None) -> DataFrame:
        if changes_df is None:
            return base_df
        unchanged_df = split_by_keys(base_df, changes_df.select(self._key)).outside
        return self._overlaid(unchanged_df, changes_df).select(
            *map(quoted, base_df.columns)
        )

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot (or the base table) and the rows of any later layers."""
        snapshot = self._last_snapshot()
        base_df = self._base
        if snapshot >= 0:
            base_df = load(
                self._spark, f"{self._folder}/snapshots/{snapshot}", base_df.schema
            )
        return base_df, self._changes_above(snapshot)

    def _changes_above(self, after_layer: int) -> DataFrame | None:
        partitions = [
            f"layer={layer_id}" for layer_id in self._layers_above(after_layer)
        ]
        schema = self._base.schema
        if not partitions:
            return None
        return load_partitions(
            self._spark,
            f"{self._folder}/layers",
            partitions,
            extend_schema(schema, layer=BIGINT),
        )

    def _overlaid(self, unchanged_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = get_last_per_key(changes_df, [self._key], ["layer"]).drop("layer")
        return unchanged_df.unionByName(latest_df)

    def _last_snapshot(self) -> int:
        return max(self._snapshots, default=-1)

    def _layers_above(self, snapshot: int) -> list[int]:
        return [layer_id for layer_id in self._layers if layer_id > snapshot]

    def _logged(self, subfolder: str) -> list[int]:
        """Return the sorted IDs of the complete log entries in a subfolder. Only trailing entries can be truncated."""
        folder = f"{self._folder}/{subfolder}"
        names = list_directory(self._spark, folder)
        entry_ids = sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )
        while (
            entry_ids
            and read_json(self._spark, f"{folder}/{entry_ids[-1]}.json") is None
        ):
            entry_ids.pop()
        return entry_ids


class IndexedTable(LayeredTable):
    """A layered table indexed on a numeric key, so batch cost scales with the affected ranges, not the table size.

    The lookup columns are copied once into an index partitioned by key range. ``rows_of`` returns only those
    columns and reads only the partitions covering the batch's keys. Layers are periodically compacted into the
    affected partitions, and any range that has doubled in size is split. Only ``snapshot`` rewrites the whole table.
    """

    def __init__(
        self,
        base_df: DataFrame,
        folder: str,
        lookup_columns: Sequence[str] | None = None,
        layers_per_fold: int = LAYERS_PER_SNAPSHOT,
        rows_per_range: int = ROWS_PER_RANGE,
    ):
        super().__init__(base_df, folder, layers_per_snapshot=layers_per_fold)
        self._narrow = base_df.select(*(lookup_columns or base_df.columns)).where(
            F.col(self._key).isNotNull()
        )
        self._rows_per_range = rows_per_range
        index_versions = self._logged("index")
        self._index = (
            read_json(self._spark, f"{folder}/index/{index_versions[-1]}.json")
            if index_versions
            else None
        )

    def rows_of(self, batch: DataFrame) -> DataFrame:
        return self._look_up(
            batch, self._read_ranges(self._ranges_of(batch)), self._unfolded()
        )

    def _fold_if_due(self) -> None:
        index = self._seeded()
        if len(self._layers_above(index["last_layer"])) < self._layers_per_snapshot:
            return
        changes_df = self._unfolded()
        affected_ranges = self._ranges_of(changes_df)
        merged_df = materialize(
            self._current(self._read_ranges(affected_ranges), changes_df)
        )
        unchanged_dirs = {
            start: folder
            for start, folder in index["folders"].items()
            if start not in affected_ranges
        }
        borders = sorted({*index["borders"], *self._further_borders(merged_df)})
        self._write_ranges(
            merged_df,
            self.last_layer(),
            index | {"borders": borders, "folders": unchanged_dirs},
        )

    def _seeded(self) -> dict:
        """Return the index metadata, building the index on first use.

        It holds the range boundaries (``borders``), the target rows per range (``size``), the partition
        directories by lower bound (``folders``) and the last compacted layer (``last_layer``).
        """
        if self._index is None:
            n_rows = self._narrow.count()
            size = max(self._rows_per_range, math.ceil(n_rows / _MAX_INITIAL_RANGES))
            n_ranges = math.ceil(n_rows / size)
            probabilities = [i / n_ranges for i in range(1, n_ranges)]
            borders = (
                self._narrow.approxQuantile(self._key, probabilities, 0.1 / n_ranges)
                if probabilities
                else []
            )
            self._write_ranges(
                self._narrow,
                -1,
                {"borders": sorted({0.0, *borders}), "size": size, "folders": {}},
            )
        return self._index

    def _further_borders(self, rows: DataFrame) -> list[float]:
        """Return split points for the ranges in ``rows`` that have reached twice the target size."""
        size = self._index["size"]
        n_rows = F.count("*")
        key = F.col(self._key).cast("double")
        quantiles = F.percentile_approx(
            key, [i / _MAX_PARTS for i in range(_MAX_PARTS)]
        )
        by_range = self._with_range(
            rows.select(self._key), self._index["borders"]
        ).groupBy("range")
        stats_df = by_range.agg(
            quantiles.alias("marks"), F.ceil(_MAX_PARTS * size / n_rows).alias("step")
        )
        oversized_ranges = stats_df.where(F.col("step") <= _MAX_PARTS // 2).collect()
        return [
            split_point
            for row in oversized_ranges
            for split_point in row.marks[row.step :: row.step]
        ]

    def _write_ranges(self, rows: DataFrame, last_layer: int, earlier: Mapping) -> None:
        path = f"{self._folder}/index/{last_layer}"
        save(
            self._with_range(rows, earlier["borders"]).hint("rebalance", "range"),
            path,
            ["range"],
        )
        names = set(list_directory(self._spark, path))
        starts = enumerate(_format_lower_bounds(earlier["borders"]))
        written_dirs = {
            start: f"{last_layer}/range={i}"
            for i, start in starts
            if f"range={i}" in names
        }
        index = {
            **earlier,
            "folders": earlier["folders"] | written_dirs,
            "last_layer": last_layer,
        }
        write_json(self._spark, f"{path}.json", index)
        self._index = index

    def _with_range(self, rows: DataFrame, borders: Sequence[float]) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *borders, math.inf],
            inputCol=self._key,
            outputCol="range",
        )
        return bucketizer.transform(rows).withColumn(
            "range", F.col("range").cast("int")
        )

    def _ranges_of(self, keys: DataFrame) -> set[str]:
        """Return the lower bounds of the ranges that contain any of ``keys``."""
        borders = self._seeded()["borders"]
        range_rows = (
            self._with_range(keys.select(self._key).dropna(), borders)
            .select("range")
            .distinct()
            .collect()
        )
        starts = _format_lower_bounds(borders)
        return {starts[row.range] for row in range_rows}

    def _read_ranges(self, starts: set[str]) -> DataFrame:
        partition_dirs = self._seeded()["folders"]
        schema = self._narrow.schema
        paths = sorted(
            f"{self._folder}/index/{partition_dirs[start]}"
            for start in starts & partition_dirs.keys()
        )
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else from_records(self._spark, [], schema)
        )

    def _unfolded(self) -> DataFrame | None:
        changes_df = self._changes_above(self._seeded()["last_layer"])
        return (
            None
            if changes_df is None
            else changes_df.select(*self._narrow.columns, "layer")
        )


def _format_lower_bounds(borders: Sequence[float]) -> list[str]:
    """Return each range's lower bound as a string. Unlike its position, this is stable when other ranges split."""
    return [str(bound) for bound in (-math.inf, *borders)]
