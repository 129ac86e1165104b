"""Find near-duplicate vectors, retrieving candidates by binary code and verifying them by cosine similarity.

Retrieval uses multi-index hashing (Norouzi et al., 2012): each substring of a vector's code is its key
in one hash table. Only the code's leading substrings, its signature, are shuffled to every table. Full
vectors are joined in only for buckets where the signature has a neighbour within the Hamming radius,
and those pairs are reranked in double precision. Each pair is counted in the first table where it collides.

Large groups of near duplicates skip pairwise comparison. Vectors within half the threshold angle of a
pivot (``hub``) all match each other, so edge counts within that cluster (``ball``) follow from its size.
The rest of an oversized bucket is split into tiles, each of which emits edge counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    Columns,
    from_list_array,
    map_partitions,
    lengths_to_offsets,
    to_list_array,
)
from panelkit.llm.binary_codes import BinaryCodes, fit_codes, normalize_rows
from panelkit.llm.components import (
    connected_components,
    compute_star_edges,
    with_components,
)
from panelkit.llm.rows import (
    KeyedRows,
    ScratchSpace,
    bounded_sample,
    broadcast_if_small,
)
from panelkit.session import materialize

THRESHOLD = 0.93
RECALL = 0.995
MAX_TRAINING_ROWS = 5_000
TILE_SIZE = 500
_BUCKET_KEYS = ["space", "table", "substring"]


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return from_list_array(list_array)[0].reshape(len(list_array), -1)


def _group_by_dimension(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        dims = batch["vector"].value_lengths().to_numpy()
        yield from (batch.filter(dims == dim) for dim in np.unique(dims))


def _to_unit_vectors(list_array: pa.ListArray) -> np.ndarray:
    return normalize_rows(_to_matrix(list_array).astype(float))


def _encode(codes: BinaryCodes, parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in _group_by_dimension(parts):
        substrings = codes.encode(_to_unit_vectors(batch["vector"]))
        yield batch["key"], batch["space"], to_list_array(
            substrings.ravel(), np.arange(len(batch) + 1) * codes.n_tables
        )


def _filter_near_pivot(
    threshold: float, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _group_by_dimension(parts):
        similarities = (
            _to_unit_vectors(batch["vector"]) * _to_unit_vectors(batch["centre"])
        ).sum(axis=1)
        yield batch.select(["key", "copies", "hub"]).filter(
            similarities >= np.sqrt((1 + threshold) / 2) + 1e-12
        ).columns


def _iter_tile_candidates(
    parts: Iterator[pa.RecordBatch], radius: int
) -> Iterator[tuple[dict, pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield each tile that has candidate pairs, with its members and the pairs' left and right indices.

    Members on side 0 are compared with those on side 1, or with each other if ``within`` is set.
    """
    for batch in parts:
        members = batch["members"].flatten()
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        signatures = _to_matrix(members.field("signature"))
        sides, cluster_ids = (
            members.field("side").to_numpy(),
            members.field("ball").to_numpy(),
        )
        for tile, start, end in zip(batch["tile"].to_pylist(), offsets, offsets[1:]):
            left, right = (
                np.flatnonzero(sides[start:end] == side)
                for side in (0, not tile["within"])
            )
            distances = np.bitwise_count(
                signatures[start + left].T[:, :, None]
                ^ signatures[start + right].T[:, None, :]
            )
            is_candidate = (
                distances.sum(axis=0, dtype=np.int16) <= radius
            ) & distances[: tile["table"]].all(axis=0)
            is_candidate &= (
                cluster_ids[start + left, None] != cluster_ids[start + right]
            )
            rows, columns = np.nonzero(
                np.triu(is_candidate, 1) if tile["within"] else is_candidate
            )
            if len(rows):
                yield tile, members[start:end], left[rows], right[columns]


def _retrieve_candidates(
    radius: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tile, members, left, right in _iter_tile_candidates(parts, radius):
        candidates = members.take(np.union1d(left, right))
        yield [tile] * len(candidates), *candidates.flatten()


def _rerank(
    codes: BinaryCodes, threshold: float, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tile, members, left, right in _iter_tile_candidates(parts, codes.radius):
        keys = members.field("key").to_numpy()
        copies = members.field("copies").to_numpy()
        unit_vectors = _to_unit_vectors(members.field("vector"))
        is_match = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
        for earlier_substrings in _to_matrix(members.field("code")).T[
            codes.signature_tables : tile["table"]
        ]:
            is_match &= earlier_substrings[left] != earlier_substrings[right]
        left, right = left[is_match], right[is_match]
        n_links = np.bincount(left, copies[right], len(keys)) + np.bincount(
            right, copies[left], len(keys)
        )
        leaves, roots = compute_star_edges(left, right)
        root_keys = keys.copy()
        root_keys[leaves] = keys[roots]
        yield keys[n_links > 0], root_keys[n_links > 0], n_links[n_links > 0].astype(
            np.int64
        )


def _assign_pivot_clusters(
    oversized_entries: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Assign a cluster (``ball``) to each vector that is near the pivot of one of its oversized buckets."""
    pivot_pairs = (
        oversized_entries.select("key", "hub")
        .distinct()
        .join(points, "key")
        .join(points.selectExpr("key AS hub", "vector AS centre"), "hub")
    )
    near_pivot = map_partitions(
        pivot_pairs,
        partial(_filter_near_pivot, threshold),
        "key long, copies long, hub long",
    )
    return near_pivot.groupBy("key", "copies").agg(
        F.min_by("hub", F.xxhash64("hub")).alias("ball")
    )


def _plan_bucket_blocks(oversized_entries: DataFrame, tile_side: int) -> DataFrame:
    """Return each oversized bucket's largest cluster (``core``) and the block counts outside and inside it."""
    sizes_by_bucket = (
        oversized_entries.groupBy(*_BUCKET_KEYS, "ball").count().groupBy(_BUCKET_KEYS)
    )
    return sizes_by_bucket.agg(
        F.max(F.struct("count", "ball"))["ball"].alias("core"),
        F.ceil((F.sum("count") - F.max("count")) / tile_side).alias("n_outer"),
        F.ceil(F.max("count") / tile_side).alias("n_inner"),
    )


def _assign_tiles(entries: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Replicate entries to one tile per pair of blocks in their bucket, skipping pairs within its largest cluster."""
    entries = entries.join(broadcast_if_small(block_plan), _BUCKET_KEYS, "left").fillna(
        {"n_outer": 1, "n_inner": 0}
    )
    in_core = F.col("ball").eqNullSafe(F.col("core"))
    salt = F.xxhash64("key", "table")
    block_id = F.when(in_core, F.col("n_outer") + F.pmod(salt, "n_inner")).otherwise(
        F.pmod(salt, "n_outer")
    )
    n_paired_blocks = F.col("n_outer") + F.when(in_core, 0).otherwise(F.col("n_inner"))
    entries = entries.withColumn("own", block_id).withColumn(
        "other",
        F.explode(
            F.when(n_paired_blocks > 0, F.sequence(F.lit(0), n_paired_blocks - 1))
        ),
    )
    tile_name = F.concat_ws(
        " ", "substring", F.least("own", "other"), F.greatest("own", "other"), "space"
    )
    tile = F.struct(
        tile_name.alias("name"), "table", F.expr("own = other").alias("within")
    )
    return entries.select(
        tile.alias("tile"),
        "key",
        "ball",
        F.expr("int(own > other)").alias("side"),
        "signature",
    )


def _gathered(entries: DataFrame) -> DataFrame:
    members = F.collect_list(F.struct(*entries.drop("tile").columns)).alias("members")
    return (
        entries.repartition("tile")
        .groupBy("tile")
        .agg(members)
        .filter(F.size("members") > 1)
    )


def _find_similarity_edges(
    points: DataFrame,
    codes: BinaryCodes,
    threshold: float,
    tile_side: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each matched ``key`` with its local root (``joined``) and edge count (``n_links``), per cluster or tile."""

    def explode_codes(df: DataFrame) -> DataFrame:
        signature = F.slice("code", 1, codes.signature_tables).alias("signature")
        return (
            df.select("*", signature)
            .select("*", F.posexplode("code").alias("table", "substring"))
            .drop("code")
        )

    encoded = scratch.store(
        map_partitions(
            points, partial(_encode, codes), "key long, space string, code array<int>"
        )
    )
    buckets = (
        explode_codes(encoded)
        .groupBy(_BUCKET_KEYS)
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.min_by("key", F.xxhash64("key")).alias("hub"),
        )
    )
    oversized_buckets = broadcast_if_small(
        scratch.store(buckets.filter(F.col("size") > tile_side))
    )
    clusters = scratch.store(
        _assign_pivot_clusters(
            explode_codes(encoded).join(oversized_buckets, _BUCKET_KEYS),
            points,
            threshold,
        )
    )
    entries = explode_codes(
        encoded.join(broadcast_if_small(clusters), "key", "left").withColumn(
            "ball", F.coalesce("ball", "key")
        )
    )
    tiles = _assign_tiles(
        entries,
        scratch.store(
            _plan_bucket_blocks(
                entries.join(oversized_buckets, _BUCKET_KEYS), tile_side
            )
        ),
    )
    candidates = map_partitions(
        _gathered(tiles),
        partial(_retrieve_candidates, codes.radius),
        tiles.schema.simpleString(),
    )
    with_vectors = _gathered(
        candidates.join(points.drop("space"), "key").join(encoded.drop("space"), "key")
    )
    tile_edges = map_partitions(
        with_vectors,
        partial(_rerank, codes, threshold),
        "key long, joined long, n_links long",
    )
    cluster_sizes = scratch.store(
        clusters.groupBy("ball").agg(F.sum("copies").alias("weight"))
    )
    return scratch.store(
        tile_edges.union(
            clusters.join(cluster_sizes, "ball").selectExpr(
                "key", "ball", "weight - copies"
            )
        )
    )


def _train_binary_codes(
    points: DataFrame, threshold: float, recall: float, max_training_rows: int
) -> BinaryCodes:
    """Fit binary codes on vectors of the most common dimension, sized for the largest search space."""
    space_counts = points.groupBy("space", F.size("vector").alias("length")).count()
    dim_counts = space_counts.groupBy("length").agg(
        F.sum("count").alias("count"), F.max("count").alias("largest")
    )
    most_common, max_space_size = dim_counts.agg(
        F.max(F.struct("count", "length")), F.max("largest")
    ).first()
    if most_common is None:
        return BinaryCodes(np.zeros(1), np.zeros((1, 0)), n_tables=1, width=0)
    eligible_points = points.filter(F.size("vector") == most_common["length"])
    sample = (
        bounded_sample(eligible_points, "key", max_training_rows, most_common["count"])
        .toArrow()
        .sort_by("key")
    )
    return fit_codes(
        _to_unit_vectors(sample["vector"].combine_chunks()),
        threshold,
        max_space_size,
        recall,
    )


def assign_search_spaces(
    keyed: KeyedRows, vector_column: str, group_column: str | None
) -> DataFrame:
    """Return each row's ``key``, ``vector`` and search ``space``. The space is null for rows excluded from matching."""
    df = keyed.select(
        vector=vector_column, **({"group": group_column} if group_column else {})
    )
    is_finite = F.forall(
        "vector",
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    space = F.concat(
        F.size("vector").cast("string"),
        F.lit(" "),
        F.col("group").cast("string") if group_column else F.lit(""),
    )
    return df.select("key", "vector", F.when(is_valid, space).alias("space"))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    max_training_rows: int = MAX_TRAINING_ROWS,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Two vectors match if they have the same dimension and ``group_column`` value, and a cosine similarity
    of at least ``threshold``. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. The codes are trained on a
    hash-based sample of ``max_training_rows`` vectors, and all vectors are indexed.

    A row has no matches if its group or vector is null, or its vector is empty, all zeros or contains a
    null or non-finite value. Duplicate rows match each other and one is kept; null ids rank last.
    Empty input returns no rows, and other columns are ignored.
    """
    keyed = KeyedRows.of(vectors, id_column)
    df = assign_search_spaces(keyed, vector_column, group_column)
    with ScratchSpace(vectors.sparkSession) as scratch:
        by_vector = df.dropna(subset="space").groupBy("space", "vector")
        points = scratch.store(
            by_vector.agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"))
        )
        edges = _find_similarity_edges(
            points,
            _train_binary_codes(points, threshold, recall, max_training_rows),
            threshold,
            tile_side,
            scratch,
        )
        components = connected_components(
            edges.filter("key != joined").select("key", "joined"), scratch
        )
        point_stats = with_components(points, components).join(
            edges.groupBy("key").agg(F.sum("n_links").alias("n_links")), "key", "left"
        )
        result = df.join(point_stats.drop("key"), ["space", "vector"], "left").select(
            "key",
            (
                F.coalesce("n_links", F.lit(0))
                + F.coalesce(F.col("copies") - 1, F.lit(0))
            ).alias("n_links"),
            F.coalesce("component", "key").alias("component_id"),
        )
        return keyed.with_ids(
            materialize(result.withColumn("kept", F.expr("key = component_id"))),
            "component_id",
        )
