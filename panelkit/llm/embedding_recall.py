"""Estimate the recall of the vector index against a brute-force search on sampled queries.

The index is tuned on trial pairs, and this checks whether its recall holds on real ones. Each query block
is compared with every vector block in its search space. Each block pair forms its own group, so the work
is distributed however large the space is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import quoted
from panelkit.llm.batches import from_list_array
from panelkit.llm.binary_codes import normalize_rows
from panelkit.llm.embedding_dedup import THRESHOLD, assign_search_spaces
from panelkit.llm.rows import KeyedRows, broadcast_if_small
from panelkit.session import materialize

QUERY_SAMPLING_INTERVAL = 100
BLOCK_ROWS = 2_000


def _count_exact_edges(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = normalize_rows(
        from_list_array(tile["vector"].combine_chunks())[0]
        .reshape(len(tile), -1)
        .astype(float)
    )
    keys = tile["key"].to_numpy()
    is_query = tile["asks"].to_numpy()
    is_match = (unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold) & (
        keys[is_query, None] != keys[~is_query]
    )
    return pa.table({"n_exact": [np.count_nonzero(is_match)]})


def _assign_tiles(corpus: DataFrame, queries: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each side into blocks and replicate it for every block of the other side."""

    def count_blocks(df: DataFrame, block_column: str) -> DataFrame:
        return df.groupBy("space").agg(
            F.ceil(F.count(F.lit(1)) / block_rows).alias(block_column)
        )

    def replicate_blocks(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> DataFrame:
        with_block_ids = df.join(block_counts, "space").withColumn(
            block_column, F.pmod(F.xxhash64("key"), block_column)
        )
        return with_block_ids.withColumn(
            other_block_column,
            F.explode(F.sequence(F.lit(0), F.col(other_block_column) - 1)),
        )

    block_counts = broadcast_if_small(
        materialize(
            count_blocks(corpus, "row").join(count_blocks(queries, "column"), "space")
        )
    )
    tiled_queries = replicate_blocks(queries, "column", "row").withColumn(
        "asks", F.lit(True)
    )
    return tiled_queries.unionByName(
        replicate_blocks(corpus, "row", "column").withColumn("asks", F.lit(False))
    )


def estimate_edge_recall(
    vectors: DataFrame,
    dedup_results: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    threshold: float = THRESHOLD,
    one_query_in: int = QUERY_SAMPLING_INTERVAL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row with ``n_queries``, the edge counts ``n_found`` and ``n_exact``, and their ratio, ``recall``.

    ``dedup_results`` is the output of ``find_near_duplicate_vectors`` for the same arguments. The queries are
    all rows, including duplicates, whose integer id is divisible by ``one_query_in``. Rows with a null id
    can be matched but are never queries. Vectors excluded from deduplication are also excluded here.
    Recall is null if the brute-force search finds no edges.
    """
    keyed = KeyedRows.of(vectors, id_column)
    corpus = assign_search_spaces(keyed, vector_column, group_column)
    query_keys = keyed.select(id=id_column).filter(F.col("id") % one_query_in == 0)
    tiles = _assign_tiles(
        corpus, corpus.join(query_keys, "key", "left_semi"), block_rows
    ).groupBy("space", "row", "column")
    exact_counts = tiles.applyInArrow(
        lambda tile: _count_exact_edges(tile, threshold), "n_exact long"
    )
    query_results = dedup_results.filter(F.col(quoted(id_column)) % one_query_in == 0)
    counts = query_results.selectExpr(
        "1 AS n_queries", "n_links AS n_found"
    ).unionByName(exact_counts, allowMissingColumns=True)
    totals = counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns)
    )
    return totals.withColumn("recall", F.try_divide("n_found", "n_exact"))
