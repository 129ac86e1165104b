"""Candidate generation for an exact Jaccard similarity join on lines (PPJoin; Xiao et al., 2008).

When every line's tokens are sorted in the same global order, rarest first, two similar lines share
a token in their prefixes. Each prefix token emits a posting, and the postings of a token form its
posting list. Within a list, pairs must pass the length filter, the positional filter and a parity
bitmap filter. None of these filters produces false negatives.

A DataFrame of lines has the columns ``key``, ``line_no``, ``size``, ``bitmap`` and ``prefix``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    BATCH_BYTES,
    Columns,
    from_binary_array,
    from_list_array,
    map_chunks,
    segment_ids,
    concat_ranges,
    segment_start_mask,
    sum_over_partitions,
    to_binary_array,
)
from panelkit.llm.rows import broadcast_if_small
from panelkit.llm.words import chain, mix64

LINE_KEYS = ["key", "line_no"]
MATCH_KEYS = ["match_key", "match_line_no"]
BITMAP_WORDS = 3
# Longer posting lists are split into slices of roughly this many postings.
POSTINGS_PER_SLICE = 1000
MAX_SLICED_LISTS = 1_000_000

# Postings outnumber lines ten to one, so they are shuffled as packed records, one row per bucket of lists.
_POSTING_DTYPE = np.dtype(
    [
        ("list", "u4"),
        ("bitmap", "u8", BITMAP_WORDS),
        ("key", "i8"),
        ("line_no", "i4"),
        ("size", "i4"),
        ("position", "i4"),
        ("role", "u4"),
    ]
)
_SEEKS, _OFFERS, _SLICED = 1, 2, 4
_POSTINGS_PER_BUCKET = 30_000
_PAIRS_PER_BATCH = 500_000
_SAMPLES_PER_SLICE = 20
_PROBE_FILTER_SLOTS = 2**22
_CANDIDATE_SCHEMA = (
    "key long, line_no int, distance long, match_key long, match_line_no int"
)


class _RoutedPostings(NamedTuple):
    """Indices of the postings to emit (``sent``), with each one's target ``cell`` and ``role`` flags."""

    sent: np.ndarray
    cell: np.ndarray
    role: np.ndarray


# Routes postings given their tokens, their salts and whether their lines are on the probe side.
Router = Callable[[np.ndarray, np.ndarray, np.ndarray], _RoutedPostings]


@dataclass(frozen=True)
class _SliceCounts:
    """Number of slices per long posting list. This only distributes work, so a sampled estimate is enough."""

    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lines: DataFrame, slice_postings: int) -> _SliceCounts:
        sampling_interval = max(1, slice_postings // _SAMPLES_PER_SLICE)
        hot_tokens_df = (
            lines.filter(F.pmod(F.xxhash64("key", "line_no"), sampling_interval) == 0)
            .select(F.explode("prefix").alias("token"))
            .groupBy("token")
            .agg(
                F.ceil(F.count(F.lit(1)) * sampling_interval / slice_postings).alias(
                    "slices"
                )
            )
            .filter("slices > 1")
            .orderBy(F.desc("slices"), "token")
            .limit(MAX_SLICED_LISTS)
        )
        tokens, counts = (
            column.to_numpy()
            for column in hot_tokens_df.toArrow().sort_by("token").columns
        )
        # Append a sentinel that matches no token, so binary searches always stay in bounds.
        return cls(np.append(tokens, np.iinfo(np.int64).max), np.append(counts, 1))

    def count(self, tokens: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.tokens, tokens)
        return np.where(self.tokens[idx] == tokens, self.counts[idx], 1)


def _route_within_slices(
    slices: _SliceCounts, tokens: np.ndarray, draws: np.ndarray, _: np.ndarray
) -> _RoutedPostings:
    """Route each posting to one slice of its list, as both probe side (``_SEEKS``) and build side (``_OFFERS``)."""
    n_slices = slices.count(tokens)
    return _RoutedPostings(
        np.arange(len(tokens)),
        draws % n_slices,
        np.where(n_slices > 1, _SLICED, 0) | _SEEKS | _OFFERS,
    )


def _route_across_slices(
    wanted: np.ndarray,
    seeking: _SliceCounts,
    offering: _SliceCounts,
    tokens: np.ndarray,
    draws: np.ndarray,
    seeks: np.ndarray,
) -> _RoutedPostings:
    """Replicate postings over a grid of probe slices by build slices, so each probe is compared with its whole list."""
    build_idx = np.flatnonzero(wanted[tokens % _PROBE_FILTER_SLOTS])
    probe_idx = build_idx[seeks[build_idx]]
    n_rows = seeking.count(tokens[build_idx])
    n_columns = offering.count(tokens[probe_idx])
    build_cells = concat_ranges(0, n_rows) << 32 | np.repeat(
        draws[build_idx] % offering.count(tokens[build_idx]), n_rows
    )
    probe_cells = np.repeat(
        draws[probe_idx] % seeking.count(tokens[probe_idx]), n_columns
    ) << 32 | concat_ranges(0, n_columns)
    return _RoutedPostings(
        np.concatenate([np.repeat(build_idx, n_rows), np.repeat(probe_idx, n_columns)]),
        np.concatenate([build_cells, probe_cells]),
        np.repeat([_OFFERS, _SEEKS], [len(build_cells), len(probe_cells)]),
    )


def _emit_postings(route: Router, n_buckets: int, part: pa.RecordBatch) -> Columns:
    tokens, lengths = from_list_array(part["prefix"])
    lines = np.zeros(len(part), _POSTING_DTYPE)
    line_idx = segment_ids(lengths)
    position = concat_ranges(0, lengths)
    lines["bitmap"] = np.frombuffer(
        from_binary_array(part["bitmap"])[0], np.uint64
    ).reshape(len(part), -1)
    for name in ("key", "line_no", "size"):
        lines[name] = part[name].to_numpy()
    token_hashes = mix64(tokens.view(np.uint64))
    salts = mix64(
        part["draw"].to_numpy().view(np.uint64)[line_idx] + token_hashes
    ).view(np.int64)
    routed_idx, cell, role = route(
        tokens, salts, part["seeks"].to_numpy(zero_copy_only=False)[line_idx]
    )
    cell_hashes = mix64(chain(token_hashes[routed_idx], cell.view(np.uint64))).view(
        np.int64
    )
    bucket, order = np.divmod(
        np.sort((cell_hashes >> 32) % n_buckets << 32 | np.arange(len(routed_idx))),
        2**32,
    )
    postings = lines.take(line_idx[routed_idx[order]])
    postings["list"], postings["role"], postings["position"] = (
        cell_hashes[order],
        role[order],
        position[routed_idx[order]],
    )
    starts = np.flatnonzero(segment_start_mask(bucket))
    return bucket[starts], to_binary_array(
        postings.view(np.uint8),
        np.append(starts, len(routed_idx)) * _POSTING_DTYPE.itemsize,
    )


def _iter_candidate_pairs(
    postings: np.ndarray, ratio: tuple[int, int]
) -> Iterator[np.ndarray]:
    """Yield batches of (later index, earlier index, bitmap distance) for postings sorted by list and size."""
    numerator, denominator = ratio
    size, key, line_no, role = (
        postings[name].astype(np.int64) for name in ("size", "key", "line_no", "role")
    )
    # Positional filter: if no token before this position is shared, a match can be no larger than this.
    max_size = (size - postings["position"]) * (
        denominator + numerator
    ) // numerator - size
    list_ids = np.cumsum(segment_start_mask(postings["list"])) << 32
    n_pairs = np.maximum(
        np.searchsorted(list_ids | size, list_ids | max_size, side="right")
        - np.arange(len(size))
        - 1,
        0,
    )
    bitmaps = np.ascontiguousarray(postings["bitmap"].T)
    active = np.flatnonzero(n_pairs)
    for batch in np.split(
        active,
        np.flatnonzero(np.diff(np.cumsum(n_pairs[active]) // _PAIRS_PER_BATCH)) + 1,
    ):
        small, large = np.repeat(batch, n_pairs[batch]), concat_ranges(
            batch + 1, n_pairs[batch]
        )
        # Each unshared token flips one bit, so the Hamming distance is at most the size of the symmetric difference.
        distance = sum(
            np.bitwise_count(word[small] ^ word[large]).astype(np.int64)
            for word in bitmaps
        )
        passing_idx = np.flatnonzero(
            distance * (denominator + numerator)
            <= (size[small] + size[large]) * (denominator - numerator)
        )
        small, large, distance = (
            small[passing_idx],
            large[passing_idx],
            distance[passing_idx],
        )
        is_later = np.where(
            key[small] == key[large],
            line_no[small] > line_no[large],
            key[small] > key[large],
        )
        later = np.where(is_later, small, large)
        earlier = np.where(is_later, large, small)
        is_candidate = (
            (size[small] <= max_size[large])
            & (role[later] & _SEEKS > 0)
            & (role[earlier] & _OFFERS > 0)
        )
        is_candidate &= (key[later] != key[earlier]) | (
            line_no[later] != line_no[earlier]
        )
        yield np.column_stack([later, earlier, distance])[is_candidate]


def _join_bucket(ratio: tuple[int, int], best_only: bool, table: pa.Table) -> pa.Table:
    postings = np.frombuffer(
        from_binary_array(table["postings"].combine_chunks())[0], _POSTING_DTYPE
    )
    postings = postings.take(
        np.argsort(postings["list"].astype(np.int64) << 31 | postings["size"])
    )

    def select_best_pairs(pairs: np.ndarray) -> np.ndarray:
        earlier = pairs[:, 1]
        pairs = pairs[
            np.lexsort(
                [
                    postings["line_no"][earlier],
                    postings["key"][earlier],
                    pairs[:, 2],
                    pairs[:, 0],
                ]
            )
        ]
        return pairs[segment_start_mask(pairs[:, 0])]

    pair_batches = [
        select_best_pairs(pairs) if best_only else pairs
        for pairs in _iter_candidate_pairs(postings, ratio)
    ]
    later, earlier, distance = np.concatenate(pair_batches).T
    # A line with no candidate in its slice may have one in another, so emit it with null match columns.
    lines = postings.take(
        np.append(
            later, np.setdiff1d(np.flatnonzero(postings["role"] & _SLICED), later)
        )
    )

    def pad_with_nulls(column: np.ndarray) -> pa.Array:
        return pa.array(
            np.pad(column, (0, len(lines) - len(later))),
            mask=np.arange(len(lines)) >= len(later),
        )

    line_columns = {name: lines[name].copy() for name in LINE_KEYS}
    match_columns = {
        f"match_{name}": pad_with_nulls(postings[name][earlier]) for name in LINE_KEYS
    }
    return pa.table(
        {**line_columns, "distance": pad_with_nulls(distance), **match_columns}
    )


class PrefixJoin:
    """Similarity self-join of materialized, distinct ``lines`` at a Jaccard threshold of ``ratio``."""

    def __init__(
        self,
        lines: DataFrame,
        ratio: tuple[int, int],
        slice_postings: int = POSTINGS_PER_SLICE,
    ):
        self._lines = lines
        self._ratio = ratio
        self._slice_postings = slice_postings
        self._slices = _SliceCounts.of(lines, slice_postings)
        n_postings = (
            lines.agg(F.sum(F.col("size") * (1 - ratio[0] / ratio[1]) + 1)).first()[0]
            or 0
        )
        n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._n_buckets = max(
            2 * n_partitions, math.ceil(n_postings / _POSTINGS_PER_BUCKET)
        )

    @property
    def has_long_lists(self) -> bool:
        return self._slices.counts.max() > 1

    def _candidates(
        self, lines: DataFrame, route: Router, best_only: bool
    ) -> DataFrame:
        ratio = self._ratio
        schema = "bucket long, postings binary"
        lines = lines.select(
            *LINE_KEYS,
            "size",
            "bitmap",
            "prefix",
            "seeks",
            F.xxhash64(*LINE_KEYS).alias("draw"),
        )
        postings_df = map_chunks(
            lines, partial(_emit_postings, route, self._n_buckets), schema, BATCH_BYTES
        )
        return postings_df.groupBy("bucket").applyInArrow(
            lambda table: _join_bucket(ratio, best_only, table), _CANDIDATE_SCHEMA
        )

    def likeliest(self) -> DataFrame:
        """Return the best same-slice candidate, or nulls, for each line that may have an earlier match.

        The cost is linear in the number of postings. Lines absent from the result have no earlier match.
        """
        lines = self._lines.withColumn("seeks", F.lit(True))
        pairs_df = self._candidates(
            lines, partial(_route_within_slices, self._slices), best_only=True
        )
        candidate = F.when(
            F.col("distance").isNotNull(), F.struct("distance", *MATCH_KEYS)
        )
        return (
            pairs_df.groupBy(LINE_KEYS)
            .agg(F.min(candidate).alias("best"))
            .select(*LINE_KEYS, "best.*")
            .drop("distance")
        )

    def exhaustive(self, probe_df: DataFrame) -> DataFrame:
        """Return all earlier candidates for each line in ``probe_df``, a materialized subset of the lines."""

        def build_probe_filter(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            slots = np.zeros(_PROBE_FILTER_SLOTS, np.int8)
            for part in batches:
                slots[from_list_array(part["prefix"])[0] % _PROBE_FILTER_SLOTS] = 1
            return slots

        probe_filter = (
            sum_over_partitions(
                probe_df.select("prefix"), build_probe_filter, _PROBE_FILTER_SLOTS
            )
            > 0
        )
        route = partial(
            _route_across_slices,
            probe_filter,
            _SliceCounts.of(probe_df, self._slice_postings),
            self._slices,
        )
        probe_flags_df = broadcast_if_small(
            probe_df.select(*LINE_KEYS, F.lit(True).alias("seeks"))
        )
        lines = self._lines.join(probe_flags_df, LINE_KEYS, "left").fillna(
            False, "seeks"
        )
        return (
            self._candidates(lines, route, best_only=False).drop("distance").distinct()
        )
