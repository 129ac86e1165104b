"""Utilities for applying NumPy functions to a DataFrame in size-bounded Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import panelkit

# Serialize the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(panelkit)

Columns = Sequence[np.ndarray | pa.Array | list]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21
# Sized so that the arrays built from one chunk of text fit in a core's CPU cache.
CHUNK_BYTES = 2**19
_ELEMENTS_PER_ROW = 2**15
TASKS_PER_SUM = 1024


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since default-sized text batches use hundreds of megabytes off-heap.

    The config can only be set per session and is read at execution time. It doesn't affect results,
    and a user-provided value is never overridden.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most twice ``chunk_bytes``. An oversized row becomes its own chunk."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > 2 * chunk_bytes:
            n_rows = max(1, len(batch) * chunk_bytes // batch.nbytes)
            yield from split_batches(
                (
                    batch.slice(offset, n_rows)
                    for offset in range(0, len(batch), n_rows)
                ),
                chunk_bytes,
            )
        elif len(batch):
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Pass each partition's chunks to ``func``, which yields any number of column batches matching ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches, chunk_bytes)):
            arrays = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk independently, using ``map_partitions``."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, chunk_bytes)


def text_udf(
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a column one chunk at a time."""

    def run(column: pa.Array) -> pa.Array:
        results = (
            func(chunk[0])
            for chunk in split_batches(
                [pa.record_batch([column], ["value"])], chunk_bytes
            )
        )
        return pa.concat_arrays([pa.array(result) for result in results])

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run, return_type)


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    tasks_per_sum: int = TASKS_PER_SUM,
) -> np.ndarray:
    """Return the element-wise sum of the integer arrays of length ``size`` that ``func`` computes per partition.

    Executors reduce the arrays block by block, so the driver receives one array regardless of the
    partition count. Above ``tasks_per_sum`` partitions, groups of that size are pre-aggregated to limit
    each reducer's fan-in. Integer addition makes the result independent of arrival order.
    """

    def serialize_blocks(values: np.ndarray, base_offset: int = 0) -> Iterator[Columns]:
        for offset in range(0, len(values), _ELEMENTS_PER_ROW):
            block = values[offset : offset + _ELEMENTS_PER_ROW]
            if max_abs := int(np.abs(block).max()):
                downcast = block.astype(np.min_scalar_type(-max_abs - 1))
                yield [base_offset + offset], [downcast.dtype.str], [downcast.tobytes()]

    def deserialize_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (row["start"], np.frombuffer(row["cells"], row["type"]))
            for row in batch.to_pylist()
        )

    def sum_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for start, values in (
            row for chunk in chunks for row in deserialize_blocks(chunk)
        ):
            sums[start] = np.add(sums.get(start, 0), values, dtype=np.int64)
        for start, values in sums.items():
            yield from serialize_blocks(values, start)

    schema = "start long, type string, cells binary"
    partial_df = map_partitions(
        df, lambda chunks: serialize_blocks(func(chunks)), schema
    )
    if df.rdd.getNumPartitions() > tasks_per_sum:
        partial_df = map_partitions(
            partial_df.repartition(
                "start", F.floor(F.spark_partition_id() / tasks_per_sum)
            ),
            sum_blocks,
            schema,
        )
    total = np.zeros(size, np.int64)
    for batch in (
        map_partitions(partial_df.repartition("start"), sum_blocks, schema)
        .toArrow()
        .to_batches()
    ):
        for start, values in deserialize_blocks(batch):
            total[start : start + len(values)] = values
    return total


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each segment."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
