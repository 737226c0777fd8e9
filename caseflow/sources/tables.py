"""Table I/O for any format with a Spark connector. Reads always use an explicit schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.functions.times import TIMESTAMP_FORMAT_OPTIONS
from caseflow.schema import DOCUMENT, INGESTED_COLUMNS, build_schema
from caseflow.sources.files import file_size, count_row_groups

# Formats that embed their schema. In other formats, a column exists if any record contains it.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")
_SCHEMA_SAMPLE_ROWS = 100

# By default, Spark reads malformed records as nulls and maps CSV columns by position, ignoring the header.
_TEXT_OPTIONS = TIMESTAMP_FORMAT_OPTIONS | {"mode": "FAILFAST"}
_FORMAT_OPTIONS = {
    "json": _TEXT_OPTIONS | {"ignoreNullFields": "false"},
    "csv": _TEXT_OPTIONS
    | {"header": "true", "enforceSchema": "false", "multiLine": "true", "escape": '"'},
}

# Minimum input size that justifies a task, and maximum file size to repartition for more parallelism.
_MIN_BYTES_PER_TASK = 128 * 1024
_MAX_REPARTITION_BYTES = 128 * 1024**2


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns of its declared schema, which Spark would silently read as null."""


@dataclass(frozen=True)
class Table:
    """A table's location and storage format.

    ``path`` is optional for connectors that locate their data through ``options``. ``headings`` maps
    declared column names to stored column names where they differ.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    headings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, schema: StructType, *, spread: bool = False
    ) -> DataFrame:
        """Read the columns declared in ``schema``. Raise ``MissingColumnsError`` if any are missing.

        Set ``spread`` before expensive per-row work. If the table is a single small Parquet file with too
        few row groups for the available cores, it is repartitioned by its first column, which should be a
        unique ID. Other tables are not shuffled.
        """
        stored_schema = self._as_stored(schema)
        df = self._configured(spark.read).schema(stored_schema).load(self.path)
        missing = self._missing(df, stored_schema.names)
        if missing:
            raise MissingColumnsError(
                f"{self.path} lacks these columns: {', '.join(missing)}"
            )
        return self._with_declared_names(self._spread(df) if spread else df, schema)

    def read_documents(self, spark: SparkSession, *, spread: bool = False) -> DataFrame:
        """Read full documents from a store: the ``DOCUMENT`` columns, followed by any extra columns."""
        stored_schema = self._as_stored(DOCUMENT)
        source_fields = {
            column.name.lower(): column for column in self._own_schema(spark)
        }
        missing = [name for name in INGESTED_COLUMNS if name not in source_fields]
        declared_names = {
            name.lower() for name in (*stored_schema.names, *DOCUMENT.names, "origin")
        }
        present_fields = [column for column in DOCUMENT if column.name not in missing]
        extra_fields = [
            column
            for name, column in source_fields.items()
            if name not in declared_names
        ]
        df = self.read(spark, StructType(present_fields + extra_fields), spread=spread)
        nulls = {name: F.lit(None).cast(DOCUMENT[name].dataType) for name in missing}
        return _select_columns(
            df.withColumns(nulls),
            [*DOCUMENT.names, *(column.name for column in extra_fields)],
        )

    def read_stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        df = (
            self._configured(spark.readStream)
            .schema(self._as_stored(schema))
            .load(self.path)
        )
        return self._with_declared_names(df, schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append", ())

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the whole table with ``df`` and return a DataFrame that reads the saved data."""
        self._write(df, "overwrite", partition_by)
        reader = self._configured(df.sparkSession.read).schema(
            self._as_stored(df.schema)
        )
        return self._with_declared_names(reader.load(self.path), df.schema)

    def _own_schema(self, spark: SparkSession) -> StructType:
        return self._configured(spark.read).load(self.path).schema

    def _missing(self, df: DataFrame, names: Sequence[str]) -> list[str]:
        """Return the columns missing from the table. Run a full scan only if the first rows are inconclusive."""
        if self.format not in _SELF_DESCRIBING_FORMATS:
            sample_null_flags = df.select(
                *(quoted(name).isNull() for name in names)
            ).take(_SCHEMA_SAMPLE_ROWS)
            names = [
                name
                for name, null_flags in zip(names, zip(*sample_null_flags))
                if all(null_flags)
            ]
        if names:
            source_names = {
                name.lower() for name in self._own_schema(df.sparkSession).names
            }
            names = [name for name in names if name.lower() not in source_names]
        return (
            _find_all_null_columns(df, names)
            if names and self.format not in _SELF_DESCRIBING_FORMATS
            else names
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        size_bytes = (
            file_size(spark, self.path)
            if self.path and self.format == "parquet"
            else None
        )
        if size_bytes is None or size_bytes > _MAX_REPARTITION_BYTES:
            return df
        n_tasks = min(
            spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
        )
        return (
            df.repartition(n_tasks, df.columns[0])
            if n_tasks > 2 * count_row_groups(spark, self.path)
            else df
        )

    def _write(self, df: DataFrame, mode: str, partition_by: Sequence[str]) -> None:
        output_df = df.withColumnsRenamed(dict(self.headings)) if self.headings else df
        writer = output_df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        self._configured(writer).save(self.path)

    def _configured(self, reader_or_writer):
        options = {**_FORMAT_OPTIONS.get(self.format, {}), **self.options}
        return reader_or_writer.format(self.format).options(**options)

    def _as_stored(self, schema: StructType) -> StructType:
        return build_schema(
            **{
                self.headings.get(column.name, column.name): column.dataType
                for column in schema
            }
        )

    def _with_declared_names(self, df: DataFrame, schema: StructType) -> DataFrame:
        if self.headings:
            df = df.withColumnsRenamed(
                {stored_name: name for name, stored_name in self.headings.items()}
            )
        return df if df.columns == schema.names else _select_columns(df, schema.names)


def quoted(name: str) -> Column:
    """Return the top-level column ``name``, backtick-quoted to escape special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def _select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*map(quoted, names))


def _find_all_null_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    non_null_counts = df.agg(*(F.count(quoted(name)) for name in names)).first()
    return [name for name, count in zip(names, non_null_counts) if not count]


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads the saved data."""
    return Table(path).replace(df, partition_by)


def load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table that this library wrote with ``schema``. The table may have no data files."""
    return spark.read.schema(schema).parquet(path)


def load_partitions(
    spark: SparkSession, path: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Like ``load``, but read only the given ``column=value`` partitions, without listing the others."""
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*(f"{path}/{name}" for name in partitions))
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only those partitions of a Parquet table that are present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(path)


def file_row_position() -> Column:
    """Return a struct of source file and row index that uniquely identifies Parquet rows, including duplicates."""
    return F.struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of records. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
