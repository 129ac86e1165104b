"""Skew-tolerant operations on the ordered series of a panel.

A window partitioned by series key sends all rows of a series to one task, so ``Series.of`` first
counts the rows per key. Short series use a regular window. Long series are numbered with a
range sort and split into chunks of bounded size, each overlapping the preceding rows by the
computation's lookback. Both paths produce the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.models.lags import PERIOD
from panelkit.models.piece import SeriesChunk
from panelkit.operators.schema import build_keyed_schema
from panelkit.operators.tasks import ROWS_PER_CALL, map_rows
from panelkit.session import get_max_group_rows, materialize, estimate_num_partitions

POSITION = "position"
LENGTH = "length"

# Above this many skewed keys, treat every series as long instead of filtering by key.
MAX_LISTED_KEYS = 1000
# Chunks are a fraction of the maximum group size because they are hash-partitioned and each task holds many.
CHUNKS_PER_GROUP = 4
CHUNKS_PER_RANGE_PARTITION = 80
MAX_BROADCAST_RANGES = 100_000


def last_rows(df: DataFrame, key: str, order: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows of each series, with ``from_end`` as a 1-based reverse row number.

    Spark applies the window group limit in each task before the shuffle, so no skew handling is needed.
    """
    desc_window = Window.partitionBy(key).orderBy(*map(F.desc, order))
    return df.withColumn("from_end", F.row_number().over(desc_window)).filter(
        F.col("from_end") <= count
    )


def number_rows_by_range_partition(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    n_ranges: int,
    few_keys: bool,
    n_aligned: int = 0,
) -> DataFrame:
    """Add position and length columns without shuffling a whole series into one partition.

    After a range sort, each series consists of a few runs of consecutive row IDs. The run lengths give
    the offset from each run's IDs to its positions. Range boundaries are sampled, so the sorted
    data is materialized before being read twice.

    If ``df`` consists of ``n_aligned`` series with similarly distributed ``order`` values, each partition
    holds a run of every series. Rows with the same position are then mostly co-located.
    """
    range_columns = order if n_aligned else [key, *order]
    sorted_df = df.repartitionByRange(n_ranges, *range_columns).sortWithinPartitions(
        key, *order
    )
    id_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_columns))
    series_window = Window.partitionBy("_key")
    n_preceding = F.sum("count").over(series_window.orderBy("_in_range")) - F.col(
        "count"
    )
    offsets_df = (
        indexed_df.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_in_range"))
        .agg(F.count(F.lit(1)).alias("count"), F.min("_slot").alias("first"))
        .withColumns(
            {
                "_shift": n_preceding + 1 - F.col("first"),
                LENGTH: F.sum("count").over(series_window),
            }
        )
        .drop("count", "first")
    )
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_range") == F.col("_in_range")
    )
    # The number of runs is at most partitions plus keys, or partitions times series if they are aligned.
    can_broadcast = few_keys and n_ranges * max(n_aligned, 1) <= MAX_BROADCAST_RANGES
    joined_df = indexed_df.join(
        F.broadcast(offsets_df) if can_broadcast else offsets_df, join_condition
    )
    return joined_df.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(POSITION), LENGTH
    )


@dataclass(frozen=True)
class Series:
    """A panel with one series per ``key``, sorted by ``order``.

    ``rows`` holds all rows. ``short`` holds the series small enough for a single task. ``long``, if set,
    holds the rest, already numbered and to be split into chunks of ``piece_rows`` rows. Both are
    processed in ``tasks`` partitions.
    """

    key: str
    order: Sequence[str]
    rows: DataFrame
    short: DataFrame
    tasks: int
    long: DataFrame | None = None
    piece_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Series:
        """Split ``df`` into short and long series. Triggers a Spark job to count the rows per key."""
        max_group_rows = get_max_group_rows(df.sparkSession)
        n_partitions = estimate_num_partitions(df)
        skewed_df = df.groupBy(key).count().filter(F.col("count") > max_group_rows)
        skewed_counts = (
            skewed_df.orderBy(F.desc("count")).limit(MAX_LISTED_KEYS + 1).collect()
        )
        if not skewed_counts:
            return cls(key, order, df, df, n_partitions)
        few_keys = len(skewed_counts) <= MAX_LISTED_KEYS
        if few_keys:
            skewed_keys = [row[key] for row in skewed_counts]
            is_long = F.coalesce(
                F.col(key).isin([k for k in skewed_keys if k is not None]),
                F.lit(None in skewed_keys),
            )
            n_rows = sum(row["count"] for row in skewed_counts)
        else:
            is_long, n_rows = F.lit(True), df.count()
        chunk_size = math.ceil(max_group_rows / CHUNKS_PER_GROUP)
        n_ranges = max(
            n_partitions, n_rows // (chunk_size * CHUNKS_PER_RANGE_PARTITION)
        )
        long_df = number_rows_by_range_partition(
            df.filter(is_long), key, order, n_ranges, few_keys
        )
        return cls(
            key, order, df, df.filter(~is_long), n_partitions, long_df, chunk_size
        )

    @classmethod
    def single(cls, df: DataFrame, key: str) -> Series:
        """Wrap a single series with at most one row per month, which bounds its length."""
        return cls(key, ["month"], df, df, tasks=1)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*self.order)

    def _short_by_key(self) -> DataFrame:
        return self.short.repartition(self.tasks, self.key)

    def _short_numbered(self) -> DataFrame:
        unbounded = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._short_by_key().withColumns(
            {
                POSITION: F.row_number().over(self._window()).cast("bigint"),
                LENGTH: F.count(F.lit(1)).over(unbounded),
            }
        )

    def _pieces(self, long: DataFrame, look_back: int | Column) -> DataFrame:
        """Assign each row to a chunk (``_piece``) and copy it, flagged ``_borrowed``, to later chunks for lookback."""
        chunk_id = F.expr(f"({POSITION} - 1) DIV {self.piece_rows}")
        max_position = F.least(F.col(POSITION) + look_back, F.col(LENGTH))
        chunked_df = long.withColumn(
            "_piece",
            F.explode(
                F.sequence(chunk_id, F.floor((max_position - 1) / self.piece_rows))
            ),
        )
        return chunked_df.withColumn(
            "_borrowed", F.col("_piece") != chunk_id
        ).repartition(self.tasks, self.key, "_piece")

    def divided_at(self, max_length: int) -> tuple[Series, DataFrame | None]:
        """Return the series of at most ``max_length`` rows, unchunked, and the numbered rows of any longer ones."""
        if self.long is None:
            return self, None
        short_df = self.long.filter(F.col(LENGTH) <= max_length).select(
            self.short.columns
        )
        return replace(
            self, short=self.short.union(short_df), long=None
        ), self.long.filter(F.col(LENGTH) > max_length)

    def last_rows(self, count: int) -> DataFrame:
        """Return the last ``count`` rows of each series."""
        return last_rows(self.rows, self.key, self.order, count).drop("from_end")

    def numbered(self) -> DataFrame:
        """Return all rows with their 1-based ``position`` and the ``length`` of their series."""
        short_df = self._short_numbered()
        return short_df if self.long is None else short_df.unionByName(self.long)

    def windowed(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        look_back: int,
        numbered: bool = False,
    ) -> DataFrame:
        """Apply ``transform`` to add window columns per series. It may read at most ``look_back`` preceding rows."""
        short_df = transform(
            self._short_numbered() if numbered else self._short_by_key(), self._window()
        )
        if self.long is None:
            return short_df
        window = Window.partitionBy(self.key, "_piece").orderBy(POSITION)
        long_df = transform(self._pieces(self.long, look_back), window).filter(
            ~F.col("_borrowed")
        )
        return short_df.unionByName(long_df.select(short_df.columns))

    def modelled(
        self,
        value: str,
        summarize: Callable[[SeriesChunk], np.ndarray],
        finalize: Callable[[list[np.ndarray], list[int]], Iterable[list[dict]]],
        schema: str,
        *,
        look_back: int | Column = 0,
        min_length: int = 1,
        hold_out: int = 0,
        held_out_columns: Sequence[str] = (),
        series_per_call: int = ROWS_PER_CALL,
    ) -> DataFrame:
        """Fit a model to the non-null ``value`` column of each series; return the key and the ``schema`` columns.

        ``summarize`` reduces a chunk to a vector of partial sums, which Spark aggregates per series.
        ``finalize`` takes the totals and lengths for a batch of series of similar length and returns the
        result rows for each. Series shorter than ``min_length`` are skipped. The last ``hold_out`` values
        are never passed to either function. If there are no long series, the ``held_out_columns`` of the
        holdout rows can be returned in the array column ``held_out``.
        """
        key = self.key
        sorted_rows = F.sort_array(
            F.collect_list(
                F.struct(*dict.fromkeys([*self.order, *held_out_columns, value]))
            )
        )
        n_train = F.size("rows") - hold_out
        held_out = (
            [F.slice("rows", n_train + 1, hold_out).alias("held_out")]
            if held_out_columns
            else []
        )
        short_df = (
            self._short_by_key()
            .groupBy(key)
            .agg(sorted_rows.alias("rows"))
            .filter(F.size("rows") >= max(min_length, hold_out + 1))
            .select(
                key,
                *held_out,
                F.slice(F.col("rows")[value], 1, n_train).alias("values"),
            )
            .sortWithinPartitions(F.size("values"), key)
        )
        output_schema = build_keyed_schema(
            short_df, short_df.drop("values").columns, schema
        )

        def build_results(
            rows: list[dict], sums: list[np.ndarray], lengths: list[int]
        ) -> Iterable[dict]:
            for row, results in zip(rows, finalize(sums, lengths)):
                yield from ({**row, **result} for result in results)

        def fit_short_series(rows: list[dict]) -> Iterable[dict]:
            chunks = [SeriesChunk.whole(row["values"]) for row in rows]
            return build_results(
                rows, list(map(summarize, chunks)), [chunk.length for chunk in chunks]
            )

        fitted_df = map_rows(short_df, fit_short_series, output_schema, series_per_call)
        if self.long is None:
            return fitted_df

        def fit_long_series(rows: list[dict]) -> Iterable[dict]:
            return build_results(
                rows, [row["sums"] for row in rows], [row[LENGTH] for row in rows]
            )

        train_df = self.long.filter(
            (F.col(LENGTH) >= min_length)
            & (F.col(POSITION) <= F.col(LENGTH) - hold_out)
        )
        sums_df = self._summed(
            train_df.withColumn(LENGTH, F.col(LENGTH) - hold_out),
            value,
            summarize,
            look_back,
        )
        return fitted_df.unionByName(
            map_rows(
                sums_df.repartition(self.tasks, key), fit_long_series, output_schema
            )
        )

    def _summed(
        self,
        long: DataFrame,
        value: str,
        summarize: Callable[[SeriesChunk], np.ndarray],
        look_back: int | Column,
    ) -> DataFrame:
        """Aggregate the chunk summaries into one row per long series, with its key, length and ``sums``."""
        key = self.key
        diff_sum_sql = f"sum({value} * (int({POSITION} > {LENGTH} - {PERIOD}) - int({POSITION} <= {PERIOD})))"
        yearly_change = F.expr(
            f"{diff_sum_sql} / greatest(count(*) - {PERIOD}, 1) AS yearly_change"
        )
        # Materialize so that a retried task uses exactly the same centring values as the other tasks.
        means_df = materialize(
            long.groupBy(F.col(key).alias("_key")).agg(
                F.avg(value).alias("mean"), yearly_change
            )
        )
        chunks_df = (
            self._pieces(long.select(key, POSITION, LENGTH, value), look_back)
            .groupBy(key, "_piece", LENGTH)
            .agg(
                F.sort_array(F.collect_list(F.struct(POSITION, value)))[value].alias(
                    "values"
                ),
                (F.min(POSITION) - 1).alias("start"),
                F.count_if("_borrowed").alias("borrowed"),
            )
            .join(means_df, F.col(key).eqNullSafe(F.col("_key")))
            .select(key, *SeriesChunk._fields)
        )

        def aggregate_chunks(rows: list[dict]) -> Iterable[dict]:
            totals: dict[tuple, np.ndarray] = {}
            for row in rows:
                group_key = (row.pop(key), row[LENGTH])
                totals[group_key] = totals.get(group_key, 0) + summarize(
                    SeriesChunk(**row)
                )
            return (
                {key: series_id, LENGTH: length, "sums": sums}
                for (series_id, length), sums in totals.items()
            )

        return (
            map_rows(
                chunks_df,
                aggregate_chunks,
                build_keyed_schema(long, [key], f"{LENGTH} bigint, sums array<double>"),
            )
            .select(key, LENGTH, F.posexplode("sums").alias("index", "sum"))
            .groupBy(key, LENGTH, "index")
            .agg(F.sum("sum").alias("sum"))
            .groupBy(key, LENGTH)
            .agg(
                F.sort_array(F.collect_list(F.struct("index", "sum")))["sum"].alias(
                    "sums"
                )
            )
        )
