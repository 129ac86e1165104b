"""Near-duplicate detection by Jaccard similarity of word shingles, using bottom-k MinHash sketches.

One hash function is applied to all shingles, and a document's sketch keeps the k smallest values.
Documents that share a sketch value appear in the same posting list. Candidate pairs from a list are
filtered using the sketch of their union, then verified against their full shingle sets.

Posting lists can be huge, so all-pairs comparison is avoided. Each member is compared with the list's
most central member (the pivot), which connects a cluster of near duplicates in linear time. After that,
only cross-component pairs matter. In long lists these are pruned by an exact prefix filter on the full
sets, which has no false negatives and eliminates documents that only share a passage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    Columns,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    segment_start_mask,
    segment_sums,
    to_list_array,
)
from panelkit.llm.components import connected_components, with_components
from panelkit.llm.rows import KeyedRows, ScratchSpace, broadcast_if_small
from panelkit.llm.words import Words, chain, mix64
from panelkit.session import materialize

# Posting lists up to this length skip the prefix filter; their remaining pairs are checked directly.
MAX_SHORT_LIST_LENGTH = 8
# While more than this many pairs per posting remain, try new pivots as long as they reduce the work.
PAIRS_PER_ENTRY = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. ``miss`` bounds the probability that the sketches miss a matching pair."""

    shingle_words: int = 5
    threshold: float = 0.75
    sketch_size: int = 64
    miss: float = 1e-7

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()

    def least_shared(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap within the union's sketch between a set of ``size`` and any match.

        That sketch is either a uniform sample of the union or the whole union, so the overlap is bounded
        both by a binomial tail and by the number of shingles in which the two sets can differ.
        """
        (num, denom), k, t = self.ratio, self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, overlap) * t**overlap * (1 - t) ** (k - overlap)
            for overlap in range(k)
        )
        binomial_bound = max(1, sum(prob <= self.miss for prob in cdf))
        return np.minimum(
            -(-size * num // denom),
            np.maximum(binomial_bound, k - size * (denom - num) // num),
        )

    def reach(self, position: Column) -> Column:
        """Return the maximum size of a matching set, given no overlap before ``position``."""
        num, denom = self.ratio
        return F.floor((F.col("size") - position) * (denom + num) / num) - F.col("size")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = Words.of(texts)
    counts = words.counts
    # Zero-pad each text so that a short text forms a single shingle, distinct from any other word sequence.
    padded_offsets = lengths_to_offsets(counts + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    ngram_hashes = padded
    for shift in range(1, shingle_words):
        ngram_hashes = chain(ngram_hashes[:-1], padded[shift:])
    n_shingles = np.maximum(counts - shingle_words + 1, counts > 0)
    values = mix64(ngram_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]).view(
        np.int64
    )
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    distinct_mask = segment_start_mask(values)
    distinct_mask[offsets[:-1][n_shingles > 0]] = True
    return values[distinct_mask], lengths_to_offsets(
        segment_sums(distinct_mask, offsets, np.int64)
    )


def _compute_sketches(similarity: SimilarityConfig, part: pa.RecordBatch) -> Columns:
    values, offsets = shingle_sets(part["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    sketches = to_list_array(
        values[concat_ranges(offsets[:-1], sketch_sizes)],
        lengths_to_offsets(sketch_sizes),
    )
    fingerprints = segment_sums(values, offsets), segment_sums(
        mix64(values.view(np.uint64)).view(np.int64), offsets
    )
    return part["key"], sizes, *fingerprints, similarity.least_shared(sizes), sketches


def _compute_full_shingle_sets(
    similarity: SimilarityConfig, part: pa.RecordBatch
) -> Columns:
    return part["key"], to_list_array(
        *shingle_sets(part["text"], similarity.shingle_words)
    )


def _join_pair_rows(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Join ``rows`` on the ``left`` and ``right`` keys, adding them as structs ``a`` and ``b``."""
    for join_key, struct_name in (("left", "a"), ("right", "b")):
        pairs = pairs.join(
            rows.select(
                F.col("key").alias(join_key),
                F.struct("*").dropFields("key").alias(struct_name),
            ),
            join_key,
        )
    return pairs


class _SimilaritySearch:
    """Similarity self-join over distinct shingle sets, given a materialized table of their sketches."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        similarity: SimilarityConfig,
        scratch: ScratchSpace,
    ):
        self.similarity = similarity
        self.scratch = scratch
        self.lists = scratch.store(self._inverted_lists(sketches))
        indexed_keys = broadcast_if_small(
            scratch.store(self.lists.select("key").distinct())
        )
        self.sketches = scratch.store(
            sketches.join(indexed_keys, "key").select(
                "key", "size", "least_shared", "sketch"
            )
        )
        full_sets = map_chunks(
            texts.join(indexed_keys, "key"),
            partial(_compute_full_shingle_sets, similarity),
            "key long, set array<long>",
        )
        self.sets = scratch.store(full_sets)

    def _with_frequency(self, postings: DataFrame) -> DataFrame:
        """Keep the postings whose ``value`` occurs more than once, and add its ``count``."""
        shared_values = self.scratch.store(
            postings.groupBy("value").count().filter("count > 1")
        )
        return postings.join(shared_values, "value")

    def _inverted_lists(self, sketches: DataFrame) -> DataFrame:
        """Build posting lists. Sketches sharing s values share one besides their s - 1 most frequent, so those are skipped."""
        postings = self._with_frequency(
            sketches.withColumn("value", F.explode("sketch")).drop("sketch")
        )
        documents = postings.groupBy("key", "size", "least_shared", "copies").agg(
            F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                "rarest_first"
            ),
            (F.sum("count") + F.col("copies")).alias("centrality"),
        )
        prefix_length = F.greatest(
            F.size("rarest_first") - F.col("least_shared") + 1, F.lit(0)
        )
        return documents.select(
            F.explode(F.slice("rarest_first", 1, prefix_length)).alias("value"),
            "key",
            "size",
            "centrality",
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        num, denom = self.similarity.ratio
        pairs = pairs.select(
            F.least("key", "other").alias("left"),
            F.greatest("key", "other").alias("right"),
        )
        union_sketch = F.slice(
            F.sort_array(F.array_union("a.sketch", "b.sketch")),
            1,
            self.similarity.sketch_size,
        )
        sketch_overlap = F.size(
            F.array_intersect(F.array_intersect("a.sketch", "b.sketch"), union_sketch)
        )
        candidates = _join_pair_rows(
            pairs.filter("left < right").distinct(), self.sketches
        ).filter(
            (
                F.least("a.size", "b.size") * denom
                >= F.greatest("a.size", "b.size") * num
            )
            & (sketch_overlap >= F.greatest("a.least_shared", "b.least_shared"))
        )
        overlap = F.size(F.array_intersect("a.set", "b.set")).cast("long")
        is_match = (
            overlap * (denom + num)
            >= (F.size("a.set").cast("long") + F.size("b.set")) * num
        )
        return self.scratch.store(
            _join_pair_rows(candidates.select("left", "right"), self.sets)
            .filter(is_match)
            .select("left", "right")
        )

    def _hubs(self, postings: DataFrame) -> DataFrame:
        """Return each posting list's pivot (the key with the highest centrality) as ``other``."""
        pivot_key = F.max(F.struct("centrality", "key"))["key"]
        return self.scratch.store(
            postings.groupBy("value").agg(pivot_key.alias("other"))
        )

    def _divided(self, postings: DataFrame, components: DataFrame) -> DataFrame:
        """Return posting lists that span multiple components, flagging entries outside a list's largest one as ``outsider``."""
        labeled = with_components(postings, components)
        component_counts = (
            labeled.groupBy("value", "component").count().groupBy("value")
        )
        list_stats = component_counts.agg(
            F.sum("count").alias("members"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        joined = labeled.join(
            self.scratch.store(list_stats.filter("largest.count < members")), "value"
        )
        return self.scratch.store(
            joined.withColumn(
                "outsider", F.expr("component != largest.component")
            ).drop("largest")
        )

    def _exact_lists(self, documents: DataFrame) -> DataFrame:
        """Index each document's rarest shingles, so that every matching pair shares a posting list."""
        shingles = (
            self.sets.join(documents, "key")
            .withColumn("value", F.explode("set"))
            .drop("set")
        )
        frequency_rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.desc("count"), F.desc("value"))
        )
        postings = self._with_frequency(shingles).withColumn(
            "reach", self.similarity.reach(F.col("size") - frequency_rank)
        )
        num, denom = self.similarity.ratio
        return postings.filter(F.col("reach") * denom >= F.col("size") * num)

    @staticmethod
    def _open_pairs(postings: DataFrame) -> DataFrame:
        """Return cross-component pairs passing the size and positional filters, without self-joining a list's largest component."""
        smaller = postings.filter("size <= reach")
        larger = postings.select("value", F.struct("*").alias("b"))
        candidates = smaller.filter("outsider").join(larger, "value")
        candidates = candidates.union(
            smaller.filter("NOT outsider").join(larger.filter("b.outsider"), "value")
        )
        pair_filter = "component != b.component AND size <= b.size AND b.size <= reach AND size <= b.reach"
        return candidates.filter(
            f"{pair_filter} AND (size < b.size OR key < b.key)"
        ).selectExpr("key", "b.key AS other")

    def stars(self) -> DataFrame:
        """Return the ``component`` of each ``key`` that is connected to a smaller key."""
        components = connected_components(
            self._confirm(self.lists.join(self._hubs(self.lists), "value")),
            self.scratch,
        )
        unresolved = self._divided(
            self.lists.withColumn("reach", self.similarity.reach(F.lit(0))), components
        )
        columns = [*self.lists.columns, "reach"]
        long_list_docs = (
            unresolved.filter(F.col("members") > MAX_SHORT_LIST_LENGTH)
            .select("key", "size", "centrality")
            .distinct()
        )
        short_lists = unresolved.filter(
            F.col("members").between(3, MAX_SHORT_LIST_LENGTH)
        )
        postings = self.scratch.store(
            short_lists.select(columns).union(
                self._exact_lists(long_list_docs).select(columns)
            )
        )
        prev_n_pairs = math.inf
        while True:
            unresolved = self._divided(postings, components)
            is_probe = F.expr("outsider AND size <= reach")
            n_postings, n_pairs = unresolved.agg(
                F.count(F.lit(1)), F.sum(F.when(is_probe, F.col("members") * 1.0))
            ).first()
            if not PAIRS_PER_ENTRY * n_postings < (n_pairs or 0) < prev_n_pairs * 0.75:
                break
            pivots = self._hubs(unresolved.filter(is_probe))
            pivot_pairs = unresolved.join(pivots, "value", "left")
            components = connected_components(
                components.union(self._confirm(pivot_pairs.dropna(subset="other"))),
                self.scratch,
            )
            postings = pivot_pairs.filter("NOT key <=> other").select(columns)
            prev_n_pairs = n_pairs
        return (
            connected_components(
                components.union(self._confirm(self._open_pairs(unresolved))),
                self.scratch,
            )
            if n_postings
            else components
        )


def _find_duplicate_clusters(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    schema = "key long, size long, print_a long, print_b long, least_shared int, sketch array<long>"
    fingerprint_cols = ["size", "print_a", "print_b"]
    with ScratchSpace(texts.sparkSession) as scratch:
        sketches = scratch.store(
            map_chunks(texts, partial(_compute_sketches, similarity), schema)
        )
        groups = sketches.filter("size > 0").groupBy(
            *fingerprint_cols, "least_shared", "sketch"
        )
        distinct = scratch.store(
            groups.agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"))
        )
        components = _SimilaritySearch(texts, distinct, similarity, scratch).stars()
        joined = sketches.join(
            with_components(distinct, components).select(
                *fingerprint_cols, "component"
            ),
            fingerprint_cols,
            "left",
        )
        result = joined.select(
            "key",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "key").alias("component_id"),
        )
        return materialize(result.withColumn("kept", F.expr("key = component_id")))


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    A text shorter than the shingle size forms one shingle. A null or blank text has no shingles and
    matches nothing. Identical sets, identified by size and a 128-bit fingerprint, are deduplicated
    before the search, so one of each group of non-blank duplicate rows is kept. Null ids have the
    lowest priority. Empty input returns no rows, and other columns are ignored.
    """
    keyed = KeyedRows.of(docs, id_column)
    return keyed.with_ids(
        _find_duplicate_clusters(keyed.select(text=text_column), similarity),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` marks as ``kept``, with all their columns."""
    keyed = KeyedRows.of(docs, id_column)
    return keyed.without(
        _find_duplicate_clusters(keyed.select(text=text_column), similarity).filter(
            "NOT kept"
        )
    )
