"""Run NumPy code on DataFrame rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import panelkit

# Pickle this package by value so that executors need numpy and pyarrow installed, but not panelkit.
cloudpickle.register_pickle_by_value(panelkit)

# Large enough for NumPy to vectorize across series, small enough to bound task memory.
ROWS_PER_CALL = 48
BYTES_PER_CALL = 2**18
RESULTS_PER_BATCH = 2000


def _from_arrow_array(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type):
        return list(column)
    if pa.types.is_list(column.type):
        return [
            item.values.to_numpy(zero_copy_only=False) if item.is_valid else None
            for item in column
        ]
    return column.to_pylist()


def _to_arrow_array(values: list, dtype: pa.DataType) -> pa.Array:
    if values and all(isinstance(value, pa.ListScalar) for value in values):
        # Avoid ``pa.array``, which would copy these lists element by element and field by field.
        return pa.concat_arrays([pa.repeat(value, 1) for value in values]).cast(dtype)
    return pa.array(values, dtype, from_pandas=True)


def to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows to an Arrow record batch. NaN values and missing fields become null."""
    columns = [
        _to_arrow_array([row.get(field.name) for row in rows], field.type)
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    ):
        yield from (
            _split_batches([chunk], max_rows // 2, max_bytes)
            if max_rows > 1 and chunk.nbytes > max_bytes
            else [chunk]
        )


def map_rows(
    df: DataFrame,
    func: Callable[[list[dict]], Iterable[dict]],
    schema: StructType | str,
    rows_per_call: int = ROWS_PER_CALL,
) -> DataFrame:
    """Apply ``func`` to small batches of rows, passing array columns as NumPy arrays, and return its output rows.

    Intended for rows that Spark has already aggregated, such as one per series. NaN becomes null.
    Arrays of structs remain Arrow scalars, which ``func`` can pass through cheaply.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, rows_per_call, BYTES_PER_CALL * rows_per_call // ROWS_PER_CALL
        ):
            rows = [
                dict(zip(batch.schema.names, values))
                for values in zip(*map(_from_arrow_array, batch.columns))
            ]
            results = iter(func(rows))
            while output_rows := list(islice(results, RESULTS_PER_BATCH)):
                yield to_record_batch(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def for_each_partition(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Like ``DataFrame.foreachPartition``, but with the rows as Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        yield from ()

    df.mapInArrow(process_partition, df.schema).write.format("noop").mode(
        "overwrite"
    ).save()
