"""Distributed seasonal ARIMA fitting for series too long for one task, equivalent to an unchunked fit.

The model recursions are linear, so a chunk's final state is its zero-state response plus a fixed
transition matrix times its initial state. Each optimizer step filters all chunks from a zero state,
propagates the states along each series, and filters the chunks again from their true initial
states. Only the aggregated sums for each model are passed to the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.models import sarima
from panelkit.models.lags import PERIOD
from panelkit.models.sarima import (
    DIFFERENCING_OFFSET,
    MAX_FILTER_LAG,
    STATE_SIZES,
    Order,
)
from panelkit.operators.series import LENGTH, POSITION
from panelkit.operators.tasks import map_rows, to_record_batch
from panelkit.session import materialize

# Below this size, a chunk's shuffled states would be larger than its values.
MIN_CHUNK_VALUES = 600
SERIES_PER_BATCH = 500

_STATE_SCHEMA = "model bigint, series bigint, piece bigint, state array<double>"
_SUMS_SCHEMA = "model bigint, sums array<double>"
_N_PRODUCTS = 7 * 7


@dataclass(frozen=True)
class _ChunkEvaluator:
    """Evaluates models on ``years``-long chunks on executors. Each model has a ``series`` ID and ``parameters``."""

    series: np.ndarray
    parameters: np.ndarray
    years: int

    def _filter(
        self, values: np.ndarray, model_ids: np.ndarray, states: np.ndarray
    ) -> tuple[list, np.ndarray]:
        diffs = sarima.difference(values)
        padded = np.pad(diffs, ((self.years + 2) * PERIOD - len(diffs), 0))[
            :, None
        ].repeat(len(model_ids), axis=1)
        with np.errstate(all="ignore"):
            return sarima.run_filter(padded, self.parameters[model_ids], states)

    def from_rest(self, chunks: list[dict]) -> Iterator[dict]:
        for chunk in chunks:
            model_ids = np.flatnonzero(self.series == chunk["series"])
            _, states = self._filter(
                chunk["values"], model_ids, np.zeros((sum(STATE_SIZES), len(model_ids)))
            )
            yield from (
                {**chunk, "model": model_id, "state": state}
                for model_id, state in zip(model_ids, states.T)
            )

    def chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert ``from_rest`` zero-state responses, sorted by model and time, into each chunk's initial state."""
        model_id = None
        for batch in batches:
            rows = batch.to_pylist()
            with np.errstate(all="ignore"):
                for row in rows:
                    if row["model"] != model_id:
                        model_id, state = row["model"], np.zeros(sum(STATE_SIZES))
                        transition = sarima.transition_matrix(
                            self.parameters[model_id], self.years
                        )
                    row["state"], state = state, transition @ state + np.array(
                        row["state"], float
                    )
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    def from_state(self, chunks: list[dict]) -> Iterator[dict]:
        for chunk in chunks:
            model_ids = chunk["models"]
            results, _ = self._filter(
                chunk["values"],
                model_ids,
                chunk["states"].reshape(len(model_ids), -1).T,
            )
            last_residuals = np.where(
                chunk["piece"] == 0, results[-1][-MAX_FILTER_LAG:].T, 0
            )
            sums = np.hstack(
                [
                    sarima.inner_products(results).reshape(len(model_ids), -1),
                    last_residuals,
                ]
            )
            yield from (
                {"model": model_id, "sums": model_sums}
                for model_id, model_sums in zip(model_ids, sums)
            )


@dataclass(frozen=True)
class ChunkedSeries:
    """Materialized chunks in ``rows`` (``series`` ID, ``piece``, ``values``) and series tails by ``key`` in ``ends``.

    Chunks are indexed from the end of the series. Each holds the values needed for ``years`` years of differences.
    """

    rows: DataFrame
    ends: DataFrame
    key: str
    years: int
    tasks: int

    @classmethod
    def of(
        cls,
        indexed_df: DataFrame,
        key: str,
        value_column: str,
        chunk_size: int,
        n_tasks: int,
    ) -> ChunkedSeries:
        years = max(chunk_size, MIN_CHUNK_VALUES) // PERIOD
        # A value contributes to the differences at its own position and up to 13 positions later.
        first_pos = f"greatest({POSITION}, {DIFFERENCING_OFFSET + 1})"
        last_pos = f"least({POSITION} + {DIFFERENCING_OFFSET}, {LENGTH})"
        chunk_id = F.explode(
            F.sequence(
                *(
                    F.expr(f"({LENGTH} - {pos}) DIV {years * PERIOD}")
                    for pos in (last_pos, first_pos)
                )
            )
        )
        values = F.sort_array(F.collect_list(F.struct(POSITION, value_column)))[
            value_column
        ].alias("values")
        is_tail = F.col(POSITION) > F.col(LENGTH) - MAX_FILTER_LAG - DIFFERENCING_OFFSET
        tails = indexed_df.where(is_tail).groupBy(key, LENGTH).agg(values)
        tails = materialize(tails.withColumn("series", F.monotonically_increasing_id()))
        chunks = (
            indexed_df.withColumn("piece", chunk_id)
            .groupBy(F.col(key).alias("_key"), "piece")
            .agg(values)
        )
        chunks = chunks.join(
            tails.select(key, "series"), F.col("_key").eqNullSafe(F.col(key))
        )
        return cls(
            materialize(
                chunks.select("series", "piece", "values").repartition(n_tasks)
            ),
            tails,
            key,
            years,
            n_tasks,
        )

    def _sums(self, series_ids: np.ndarray, parameters: np.ndarray) -> np.ndarray:
        """Compute the inner products and last residuals of each model, given its series ID and parameters."""
        evaluator = _ChunkEvaluator(series_ids, parameters, self.years)
        chunks = self.rows.where(F.col("series").isin(set(series_ids.tolist())))
        initialized_chunks = (
            map_rows(chunks, evaluator.from_rest, _STATE_SCHEMA)
            .repartition("model")
            .sortWithinPartitions("model", F.desc("piece"))
            .mapInArrow(evaluator.chain, _STATE_SCHEMA)
            .repartition(self.tasks, "series", "piece")
            .groupBy("series", "piece")
            .agg(F.collect_list(F.struct("model", "state")).alias("starts"))
            .join(chunks, ["series", "piece"])
            .selectExpr(
                "piece",
                "values",
                "starts.model AS models",
                "flatten(starts.state) AS states",
            )
        )
        terms = map_rows(initialized_chunks, evaluator.from_state, _SUMS_SCHEMA).select(
            "model", F.posexplode("sums").alias("index", "term")
        )
        totals = (
            terms.groupBy("model", "index")
            .agg(F.sum(F.coalesce("term", F.lit(np.nan))))
            .toArrow()
        )
        return (
            totals.sort_by([("model", "ascending"), ("index", "ascending")])[2]
            .to_numpy()
            .reshape(len(series_ids), -1)
        )

    def fit_and_forecast(
        self,
        orders: Sequence[Order],
        horizon: int,
        invertible: bool,
        schema: StructType,
    ) -> Iterator[DataFrame]:
        """Fit and forecast series in batches, yielding a materialized table of keyed ``sarima.report`` rows for each."""
        tail_iterator = self.ends.toLocalIterator()
        while tails := list(islice(tail_iterator, SERIES_PER_BATCH)):
            series_ids = np.array([tail["series"] for tail in tails])

            def compute_inner_products(
                series_indices: np.ndarray, parameters: np.ndarray
            ) -> np.ndarray:
                return self._sums(series_ids[series_indices], parameters)[
                    :, :_N_PRODUCTS
                ].reshape(-1, 7, 7)

            with np.errstate(all="ignore"):
                sample_sizes = [tail[LENGTH] - DIFFERENCING_OFFSET for tail in tails]
                fits = sarima.minimize(
                    compute_inner_products, sample_sizes, orders, invertible=invertible
                )
                residuals = self._sums(series_ids.repeat(len(orders)), fits.parameters)[
                    :, _N_PRODUCTS:
                ].T
                forecasts = sarima.forecast(
                    [np.array(tail["values"]) for tail in tails],
                    fits.parameters,
                    horizon,
                    residuals,
                )
                reports = sarima.report(fits, forecasts, orders)
            rows = [
                {self.key: tail[self.key], **row}
                for tail, report in zip(tails, reports)
                for row in report
            ]
            table = pa.Table.from_batches(
                [to_record_batch(rows, to_arrow_schema(schema))]
            )
            yield materialize(self.rows.sparkSession.createDataFrame(table, schema))
