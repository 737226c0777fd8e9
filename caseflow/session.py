"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings only affect performance and resource usage, not results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # In local mode, the driver heap also holds the split statistics of every random forest training task.
    "spark.driver.memory": "4g",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every version indefinitely, so use RocksDB to keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_ACTIONS = 4
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start_session(
    name: str = "caseflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def partitions_for_one_machine(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in local mode, unless the count is already configured.

    Batch jobs coalesce small partitions automatically. A streaming query keeps its initial partition count,
    so it would otherwise checkpoint state for all 200 default partitions in every micro-batch.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or spark.conf.get(
        SHUFFLE_PARTITIONS_SETTING, None
    ):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks don't leave cores idle.

    Results are returned in input order. Any exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
