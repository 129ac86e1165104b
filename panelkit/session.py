"""Spark session setup, shared storage and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.sources.filesystem import ScratchFolder

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_CONFIG_KEY = "spark.panelkit.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
MAX_CONCURRENT_JOBS = 8
# Default Parquet row group size. A row group is the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 2**20
# Below this input size, Python task startup overhead exceeds the processing time.
MIN_BYTES_PER_TASK = 2**19
# The planner's size estimate for a table with no statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("panelkit").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in one task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONFIG_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def _estimate_size_bytes(frame: DataFrame) -> int:
    return frame._jdf.queryExecution().analyzed().stats().sizeInBytes()


def estimate_num_partitions(frame: DataFrame) -> int:
    """Estimate the partition count for CPU-bound work on ``frame``.

    AQE sizes partitions by bytes and would coalesce such work into a few tasks. Regardless of the
    configured partition count, each task gets at most one row group's worth of source data.
    """
    spark = frame.sparkSession
    leaf_nodes = frame._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    min_partitions = (
        sum(size for size in sizes if size < UNKNOWN_SIZE_BYTES) // ROW_GROUP_BYTES
    )
    max_useful_partitions = _estimate_size_bytes(frame) // MIN_BYTES_PER_TASK
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(shuffle_partitions, max_useful_partitions),
        min_partitions,
    )


def repartition_if_small(
    frame: DataFrame, bytes_per_task: int = ROW_GROUP_BYTES
) -> DataFrame:
    """Repartition ``frame`` if it is too small for its scan to use every core.

    The shuffle is worthwhile when per-row processing is expensive. Larger inputs are not shuffled.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if _estimate_size_bytes(frame) < parallelism * bytes_per_task
        else frame
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, where everything runs on one machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/panelkit-{uuid.uuid4().hex}"


def _write_to_scratch(frame: DataFrame) -> tuple[DataFrame, ScratchFolder]:
    spark = frame.sparkSession
    scratch = ScratchFolder(spark, get_shared_dir(spark))
    frame.write.parquet(f"{scratch.path}/rows")
    return spark.read.schema(frame.schema).parquet(f"{scratch.path}/rows"), scratch


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner size statistics.
    The data is kept until the application exits.
    """
    materialized_df, _ = _write_to_scratch(frame)
    return materialized_df


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data on exit so that micro-batches don't accumulate."""
    materialized_df, scratch = _write_to_scratch(frame)
    try:
        yield materialized_df
    finally:
        scratch.remove()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, waiting for all of them before raising the first failure."""
    if len(actions) == 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
