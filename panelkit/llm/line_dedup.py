"""Exact and near-duplicate line removal across a corpus.

A line's tokens are its distinct words. A line is removed if its Jaccard similarity with any earlier
line, ordered by document id and then line number, is at least the threshold. ``prefix_join``
generates candidate pairs with no false negatives, and the candidates are verified against the text.

One match is enough to remove a line, so only its best candidate is verified at first. Only lines
that remain unresolved are compared with all their candidates. A cluster of near duplicates therefore
costs one comparison per line instead of an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    Columns,
    map_chunks,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_start_mask,
    segment_sums,
    sum_over_partitions,
    to_binary_array,
    to_list_array,
)
from panelkit.llm.prefix_join import (
    BITMAP_WORDS,
    LINE_KEYS,
    MATCH_KEYS,
    POSTINGS_PER_SLICE,
    PrefixJoin,
)
from panelkit.llm.rows import KeyedRows, ScratchSpace, broadcast_if_small
from panelkit.llm.words import Words, mix64
from panelkit.session import materialize

THRESHOLD = 0.8

# Hash bits used to bucket words for counting. Collisions are safe: any token order gives the same matches.
_FREQUENCY_HASH_BITS = 22
# A token packs 6 frequency bits followed by 46 hash bits, leaving the top 12 bits for sorting by line.
_HASH_BITS, _TOKEN_BITS = 46, 52
_LINES_PER_SORT = 2 ** (64 - _TOKEN_BITS)


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FREQUENCY_HASH_BITS)).view(np.int64)


def _frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return the corpus-wide word count of each hash bucket, on a log scale from 0 to 63."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2**_FREQUENCY_HASH_BITS, np.int32)
        for batch in batches:
            np.add.at(
                counts, _hash_buckets(Words.of(batch["text"]).hashes()), np.int32(1)
            )
        return counts

    counts = sum_over_partitions(
        texts.select("text"), count_words, 2**_FREQUENCY_HASH_BITS
    )
    return (np.log1p(counts) * (63 / np.log1p(counts.max() + 1))).astype(np.uint8)


def _extract_line_features(
    levels: np.ndarray, ratio: tuple[int, int], part: pa.RecordBatch
) -> Columns:
    """Return the ``prefix_join`` input columns and a 128-bit fingerprint of the words in each non-blank line."""
    words = Words.of(part["text"])
    newlines = np.flatnonzero(words.lowered == ord("\n"))
    n_lines = np.diff(np.searchsorted(newlines, words.text_offsets)) + 1
    n_words = np.diff(
        np.searchsorted(
            words.starts, np.sort(np.concatenate([words.text_offsets, newlines + 1]))
        )
    )
    has_words = n_words > 0
    hashes = words.hashes()
    offsets = lengths_to_offsets(n_words[has_words])
    fingerprints = (
        segment_sums(values, offsets).view(np.int64)
        for values in (hashes, mix64(hashes))
    )

    tokens = levels[_hash_buckets(hashes)].astype(np.uint64) << np.uint64(
        _HASH_BITS
    ) | hashes >> np.uint64(64 - _HASH_BITS)
    tokens |= segment_ids(n_words[has_words]).view(np.uint64) << np.uint64(_TOKEN_BITS)
    for chunk in np.split(tokens, offsets[_LINES_PER_SORT::_LINES_PER_SORT]):
        chunk.sort()
    distinct_mask = segment_start_mask(tokens)
    sizes = segment_sums(distinct_mask, offsets, np.int64)
    tokens = (tokens[distinct_mask] & np.uint64(2**_TOKEN_BITS - 1)).view(np.int64)
    starts = lengths_to_offsets(sizes)[:-1]

    bit_index = (tokens & 0xFFFF) * (64 * BITMAP_WORDS) >> 16
    bit_mask = 1 << (bit_index & 63)
    word_index = (bit_index >> 6).astype(np.uint8)
    bitmaps = np.column_stack(
        [
            np.bitwise_xor.reduceat(bit_mask * (word_index == n), starts)
            for n in range(BITMAP_WORDS)
        ]
    )
    bitmaps = to_binary_array(
        bitmaps.ravel().view(np.uint8), np.arange(len(sizes) + 1) * 8 * BITMAP_WORDS
    )
    prefix_lengths = sizes * (ratio[1] - ratio[0]) // ratio[1] + 1
    prefixes = to_list_array(
        tokens[concat_ranges(starts, prefix_lengths)],
        lengths_to_offsets(prefix_lengths),
    )
    keys = np.repeat(part["key"].to_numpy(), n_lines)
    line_nos = concat_ranges(0, n_lines)
    return keys[has_words], line_nos[has_words], sizes, bitmaps, prefixes, *fingerprints


def _filter_similar_pairs(ratio: tuple[int, int], pairs: pa.RecordBatch) -> Columns:
    def is_similar(line: bytes, candidate: bytes) -> bool:
        line_tokens = set(line.lower().split())
        candidate_tokens = set(candidate.lower().split())
        return (
            len(line_tokens & candidate_tokens) * ratio[1]
            >= len(line_tokens | candidate_tokens) * ratio[0]
        )

    similar_mask = list(
        map(is_similar, pairs["line"].to_pylist(), pairs["match"].to_pylist())
    )
    return (
        pairs.select([*LINE_KEYS, *MATCH_KEYS]).filter(pa.array(similar_mask)).columns
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, ratio: tuple[int, int], scratch: ScratchSpace
) -> DataFrame:
    """Filter materialized candidate pairs by exact Jaccard similarity, re-reading their lines from ``texts``."""
    if pairs.isEmpty():
        return pairs
    line_nos_by_doc = (
        pairs.select(LINE_KEYS)
        .union(pairs.select(MATCH_KEYS))
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("wanted"))
    )
    # Force a sort-merge join: these lists grow with the corpus, but the planner sees only compressed keys and underestimates them.
    split_docs = texts.join(line_nos_by_doc.hint("merge"), "key").select(
        "key", "wanted", F.split("text", "\n").alias("lines")
    )
    line = F.get("lines", "line_no").cast("binary").alias("line")
    lines = scratch.store(
        split_docs.withColumn("line_no", F.explode("wanted")).select(*LINE_KEYS, line)
    )
    line_pairs = pairs.join(lines, LINE_KEYS).join(
        lines.toDF(*MATCH_KEYS, "match"), MATCH_KEYS
    )
    return scratch.store(
        map_chunks(
            line_pairs,
            partial(_filter_similar_pairs, ratio),
            pairs.schema.simpleString(),
        )
    )


def _verify_remaining_pairs(
    pairs: DataFrame, texts: DataFrame, ratio: tuple[int, int], scratch: ScratchSpace
) -> DataFrame:
    """Verify candidates for unresolved lines. The semi-join usually keeps nearly all texts out of the shuffle."""
    pairs = scratch.store(pairs)
    needed_keys = broadcast_if_small(
        pairs.select("key").union(pairs.select("match_key"))
    )
    return _verify(pairs, texts.join(needed_keys, "key", "left_semi"), ratio, scratch)


def _lines(
    texts: DataFrame, ratio: tuple[int, int], scratch: ScratchSpace
) -> DataFrame:
    """Return all non-blank lines, matching lines with identical words to their first occurrence."""
    schema = "key long, line_no int, size int, bitmap binary, prefix array<long>, print_a long, print_b long"
    fingerprint_cols = ["print_a", "print_b"]
    line_id = F.struct(*LINE_KEYS)
    with ScratchSpace(texts.sparkSession) as temp_scratch:
        lines = temp_scratch.store(
            map_chunks(
                texts,
                partial(_extract_line_features, _frequency_levels(texts), ratio),
                schema,
            )
        )
        groups = lines.groupBy(fingerprint_cols).agg(
            F.min(line_id).alias("first"), F.count(F.lit(1)).alias("count")
        )
        joined = lines.join(
            temp_scratch.store(groups.filter("count > 1")), fingerprint_cols, "left"
        )
        match_cols = (
            F.when(F.col("first") < line_id, F.col("first")[name]).alias(
                f"match_{name}"
            )
            for name in LINE_KEYS
        )
        return scratch.store(
            joined.select(*lines.drop(*fingerprint_cols).columns, *match_cols)
        )


def _find_duplicate_lines(
    texts: DataFrame, threshold: float, slice_postings: int
) -> DataFrame:
    """Return each duplicate line paired with an earlier line that it matches."""
    ratio = Fraction(str(threshold)).limit_denominator(10**6).as_integer_ratio()
    with ScratchSpace(texts.sparkSession) as scratch:
        lines = _lines(texts, ratio, scratch)
        matches = [lines.select(*LINE_KEYS, *MATCH_KEYS).dropna()]
        distinct_lines = lines.filter("match_key IS NULL").drop(*MATCH_KEYS)
        prefix_join = PrefixJoin(distinct_lines, ratio, slice_postings)
        candidates = scratch.store(prefix_join.likeliest())
        matches.append(_verify(candidates.dropna(), texts, ratio, scratch))
        unresolved_keys = scratch.store(
            candidates.select(LINE_KEYS).join(matches[-1], LINE_KEYS, "left_anti")
        )
        unresolved, prev_n_unresolved = (
            scratch.store(
                distinct_lines.join(broadcast_if_small(unresolved_keys), LINE_KEYS)
            ),
            math.inf,
        )
        # In a very large cluster, the first line of each slice is still unresolved. Match these against each other in the same way.
        while 0 < (n_unresolved := unresolved.count()) < prev_n_unresolved / 2:
            if (
                unresolved_join := PrefixJoin(unresolved, ratio, slice_postings)
            ).has_long_lists:
                matches.append(
                    _verify_remaining_pairs(
                        unresolved_join.likeliest().dropna(), texts, ratio, scratch
                    )
                )
                unresolved = scratch.store(
                    unresolved.join(matches[-1], LINE_KEYS, "left_anti")
                )
            prev_n_unresolved = n_unresolved
        if n_unresolved:
            verified = _verify_remaining_pairs(
                prefix_join.exhaustive(unresolved), texts, ratio, scratch
            )
            matches.append(
                verified.groupBy(LINE_KEYS)
                .agg(F.min(F.struct(*MATCH_KEYS)).alias("first"))
                .select(*LINE_KEYS, "first.*")
            )
        return materialize(reduce(DataFrame.union, matches))


def remove_duplicate_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
    slice_postings: int = POSTINGS_PER_SLICE,
) -> DataFrame:
    """Return each row's id, deduplicated ``text``, original ``n_lines``, ``n_removed`` and ``removed`` lines.

    Lines are split on line feeds and numbered from 0. Each removed line is listed with the id and line
    number of an earlier line that it matches; that line may have been removed too. Blank lines are
    preserved, and null text stays null with zero lines. Among duplicate rows, the first keeps its lines.
    Rows with a null id are ordered last. Empty input returns no rows, and other columns are ignored.
    """
    keyed = KeyedRows.of(docs, id_column)
    texts = keyed.select(text=text_column)
    matches = _find_duplicate_lines(texts, threshold, slice_postings)
    removed_entry = F.struct(
        "line_no", F.col("match_key").alias("match_id"), "match_line_no"
    )
    matches_by_doc = keyed.keys_to_ids(matches, "match_key").groupBy("key")
    removed = matches_by_doc.agg(
        F.sort_array(F.collect_list(removed_entry)).alias("removed")
    )
    joined = texts.join(removed, "key", "left").withColumns(
        {"removed": F.coalesce("removed", F.array()), "lines": F.split("text", "\n")}
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed.line_no"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    count_cols = F.coalesce(F.array_size("lines"), F.lit(0)).alias(
        "n_lines"
    ), F.array_size("removed").alias("n_removed")
    return keyed.with_ids(
        joined.select("key", deduped_text.alias("text"), *count_cols, "removed")
    )
