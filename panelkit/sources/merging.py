"""Merge batches into stored tables, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialized
from panelkit.sources.tables import Batch, Output, Table


def read_affected_partitions(
    table: Table, changes_df: DataFrame, partition_expr: Column
) -> DataFrame:
    """Read the partitions affected by ``changes_df``. Assumes a low-cardinality partition key, such as year."""
    return table.read(
        row[0] for row in changes_df.select(partition_expr).distinct().collect()
    )


def merge(
    table: Table,
    changes_df: DataFrame,
    partition_expr: Column,
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Rewrite the affected partitions by applying ``combine`` to their existing rows and the changes.

    The new partitions and the ``batch`` are committed atomically, so an interrupted merge
    leaves the table unchanged and replaying a committed batch is a no-op.
    """
    if batch is not None and table.has_batch(batch):
        return
    if not table.exists():
        table.publish_parts(
            table.draft_parts(combine(changes_df), partition_expr), batch
        )
        return
    with materialized(changes_df) as new_df:
        union_df = new_df.unionByName(
            read_affected_partitions(table, new_df, partition_expr).select(
                new_df.columns
            )
        )
        table.publish_parts(table.draft_parts(combine(union_df), partition_expr), batch)


def batch_from_content(*dfs: DataFrame) -> Batch:
    """Return a batch identified by the row count and an order-independent hash of the input rows."""
    hash_dfs = (
        df.select(F.xxhash64(F.to_json(F.struct("*"))).alias("hash")) for df in dfs
    )
    n_rows, checksum = (
        reduce(DataFrame.union, hash_dfs)
        .selectExpr("count(*)", "sum(CAST(hash AS decimal(19)))")
        .first()
    )
    return Batch(f"rows_{n_rows}_{checksum}")


class BatchLog:
    """A log of per-batch rows stored alongside a table.

    Entries are written before the batch is committed, but ``read`` returns them only afterwards,
    so a failure between the two steps has no visible effect.
    """

    def __init__(self, table: Table, name: str):
        self._table = table
        self._entries = Table(table.spark, f"{table.path}/_{name}")

    def record(self, batch: Batch, df: DataFrame) -> DataFrame:
        """Write the batch's rows to the log and read them back."""
        self._entries.publish_part(batch.name, self._entries.draft(Output(df)))
        return self.of(batch)

    def of(self, batch: Batch) -> DataFrame:
        return self._entries.read([batch.name])

    def read(self) -> DataFrame:
        """Return the log entries for all batches committed to the table."""
        return self._entries.read(self._table.version().batches)


def last_batch(table: Table) -> Batch:
    """Return the most recently committed batch, assuming each batch has a unique name."""
    return Batch(list(table.version().batches)[-1])


def make_sum_combiner(
    key_cols: Sequence[str], sum_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that groups by ``key_cols`` and sums ``sum_cols``."""
    return lambda df: df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
