"""File system helpers and JSON sidecar files for counts, metrics and completion markers.

All access uses the Hadoop FileSystem API, so any path that Spark can write to is supported.
"""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size in bytes of the file at ``path``, or None for a directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    fs, hadoop_path = _get_fs_and_path(spark, path)
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def require_disjoint_paths(
    spark: SparkSession, source: str | None, target: str | None
) -> None:
    """Raise ``ValueError`` if writing to ``target`` could overwrite ``source`` or add files to it."""
    if source is None or target is None:
        return
    source_prefix, target_prefix = (
        f"{qualify_path(spark, path).rstrip('/')}/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The output {target} must lie apart from the input {source}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified against the session's default file system and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Mapping) -> None:
    """Write ``content`` to a single JSON file, overwriting any existing one."""
    text = json.dumps(content, indent=2, default=str)
    write_bytes(spark, path, f"{text}\n".encode())
    log.info("%s: %s", path, content)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a JSON file. Return None if it is missing or invalid, e.g. truncated by an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def run_once(
    spark: SparkSession, marker: str, inputs: Mapping, work: Callable[[], Mapping]
) -> dict:
    """Run ``work`` and record its summary in ``marker``. If already completed, return the recorded summary.

    ``inputs`` identifies the run's inputs. A marker written for different inputs raises ``ValueError``,
    because skipping the work would present another run's output as this run's.
    """
    serialized_inputs = {name: str(value) for name, value in inputs.items()}
    run_record = read_json(spark, marker)
    if run_record is None:
        run_record = {"inputs": serialized_inputs, "summary": dict(work())}
        write_json(spark, marker, run_record)
    elif run_record["inputs"] != serialized_inputs:
        raise ValueError(
            f"{marker} marks a finished run on {run_record['inputs']}; choose a new output folder."
        )
    return run_record["summary"]
