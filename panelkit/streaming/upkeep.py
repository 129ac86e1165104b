"""Aggregate a stream into a stored table with exactly-once semantics.

Corrections can arrive years late and must still be applied, so state cannot be evicted with a
watermark. The table itself therefore holds the state: each micro-batch is reduced to partial
aggregates, which are merged into the affected partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.session import create_local_df
from panelkit.sources.merging import merge
from panelkit.sources.tables import Batch, Output, Table

_STREAM = "stream"
_BUFFERED = "_gathered"


@dataclass(frozen=True)
class StreamingAggregation:
    """An incremental aggregation of ``stream`` into a table.

    ``reduce`` turns a micro-batch into partial aggregates, ``combine`` merges those with existing
    rows, and ``part`` is the partition expression. When every batch affects most partitions, set
    ``fold_every`` to buffer batches alongside the table and merge that many at a time.
    """

    stream: DataFrame
    reduce: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    part: Column
    fold_every: int = 1

    def _waiting(self, table: Table, before_id: float = math.inf) -> list[DataFrame]:
        """Return any buffered partial aggregates from unmerged batches with IDs below ``before_id``."""
        buffer = Table(table.spark, f"{table.path}/{_BUFFERED}")
        if not buffer.exists():
            return []
        batch_id = F.col(_STREAM)
        return [
            buffer.read()
            .filter((batch_id > table.last_batch(_STREAM)) & (batch_id < before_id))
            .drop(_STREAM)
        ]

    def start(self, table: Table, **trigger: object) -> StreamingQuery:
        """Start the streaming query with a trigger such as ``processingTime="1 minute"``.

        The checkpoint is stored in the table's directory so the two cannot be separated by accident.
        Micro-batches that Spark replays after a restart are detected by batch ID.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            target, buffer = (
                Table(batch_df.sparkSession, table.path + suffix)
                for suffix in ("", f"/{_BUFFERED}")
            )
            last_merged_id = target.last_batch(_STREAM)
            changes_df = self.reduce(batch_df)
            if last_merged_id is None or batch_id - last_merged_id >= self.fold_every:
                changes_df = reduce(
                    DataFrame.unionByName, self._waiting(target, batch_id), changes_df
                )
                merge(
                    target,
                    changes_df,
                    self.part,
                    self.combine,
                    Batch(_STREAM, batch_id),
                )
            elif batch_id > last_merged_id:
                buffer.publish_part(
                    batch_id - last_merged_id,
                    buffer.draft(
                        Output(changes_df.withColumn(_STREAM, F.lit(batch_id)))
                    ),
                )

        writer = self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{table.path}/_progress"
        )
        return writer.trigger(**trigger).start()

    def current(self, table: Table) -> DataFrame:
        """Return the table's rows merged with any buffered batches."""
        if not table.exists():
            return self.combine(
                self.reduce(create_local_df(table.spark, [], self.stream.schema))
            )
        result_df = table.read()
        for buffered_df in self._waiting(table):
            result_df = self.combine(
                buffered_df.unionByName(result_df.select(buffered_df.columns))
            )
        return result_df

    def catch_up(self, table: Table) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the ``current`` rows."""
        self.start(table, availableNow=True).awaitTermination()
        return self.current(table)
