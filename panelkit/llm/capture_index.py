"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its captures into runs by URL key and timestamp. All runs are range-partitioned on
the same splitter keys, and one task merges the segments of each range with a loser tree.
The sort key ends with the record's file and offset, so ranges stay balanced even when one URL
accounts for a third of all captures.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_chunks,
    lengths_to_offsets,
    to_list_array,
)
from panelkit.llm.rows import ScratchSpace, bounded_sample
from panelkit.llm.warc import RECORD_SCHEMA
from panelkit.session import materialize

CAPTURES_PER_RANGE = 100_000
MAX_SAMPLED_KEYS = 1_000_000
_SAMPLES_PER_RANGE = 50

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: str) -> Column:
    """A URL as web archives sort it: ``http://www.Example.com/a?y&x#top`` is ``com,example)/a?x&y``."""
    host, port, path, query = (
        F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _URL_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, re.escape("."))), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs with a loser tree, using one comparison per level for each item.

    Each internal node stores the run that lost the comparison there. After an item is yielded, only
    the nodes on the path from its run to the root are updated. The merge is stable: ties go to the earlier run.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def precedes(run: int, other: int) -> bool:
        if heads[run] is sentinel or heads[other] is sentinel:
            return heads[other] is sentinel
        return (
            not heads[other] < heads[run] if run < other else heads[run] < heads[other]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], sentinel), (winner + k) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _partition_sorted_run(splitters: list[bytes], captures: pa.RecordBatch) -> Columns:
    run = captures.sort_by("sort_key")
    row_range_ids = np.array(
        [bisect_left(splitters, key) for key in run["sort_key"].to_pylist()]
    )
    range_ids, lengths = np.unique(row_range_ids, return_counts=True)
    return range_ids, to_list_array(run.to_struct_array(), lengths_to_offsets(lengths))


def _merge_range(segments: pa.Table, schema: StructType) -> pa.Table:
    runs = segments["run"].combine_chunks()
    captures = pa.Table.from_struct_array(runs.flatten())
    offsets = lengths_to_offsets(runs.value_lengths().to_numpy())
    keys = captures["sort_key"].to_pylist()
    merged = merge_runs(
        [
            zip(keys[start:end], range(start, end))
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    sorted_captures = captures.drop_columns("sort_key").take(
        [row_idx for _, row_idx in merged]
    )
    columns = [
        *sorted_captures.columns,
        pa.repeat(segments["range"][0], len(keys)),
        np.arange(len(keys)),
    ]
    return pa.table(columns, schema=to_arrow_schema(schema))


def _sample_range_bounds(captures: DataFrame, captures_per_range: int) -> list[bytes]:
    n_captures = captures.count()
    n_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(math.ceil(n_captures / captures_per_range), n_partitions)
    n_sampled = min(n_ranges * _SAMPLES_PER_RANGE, MAX_SAMPLED_KEYS)
    sample = bounded_sample(
        captures.select("sort_key"), "sort_key", n_sampled, n_captures
    )
    keys = sorted(sample.toArrow()["sort_key"].to_pylist())
    step = max(1, len(keys) // n_ranges)
    return keys[step::step]


def build_capture_index(
    records: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index the records from ``warc.read_archives``, dropping the payload and adding four columns.

    ``position`` is the 1-based global row number, ordered by ``url_key`` and date. ``capture_no`` is the
    row number within a URL key, and ``n_captures`` is that key's row count. Ties are broken by record id,
    file and offset. Null URLs are treated as empty, and null dates sort first. Duplicate records are
    indexed as separate captures. Empty input returns no rows.
    """
    columns = [
        name for name in StructType.fromDDL(RECORD_SCHEMA).names if name != "payload"
    ]
    # Flip the sign bit so that hex-encoded timestamps sort chronologically.
    time_hex, offset_hex = (
        F.lpad(F.hex(number), 16, "0")
        for number in (F.unix_micros("date").bitwiseXOR(-(2**63)), "offset")
    )
    key_parts = (
        F.coalesce(part, F.lit(""))
        for part in ("url_key", time_hex, "record_id", "file", offset_hex)
    )
    keyed = records.select(*columns, url_key("url").alias("url_key"))
    with ScratchSpace(records.sparkSession) as scratch:
        captures = scratch.store(
            keyed.withColumn("sort_key", F.concat_ws("\0", *key_parts).cast("binary"))
        )
        partition_run = partial(
            _partition_sorted_run, _sample_range_bounds(captures, captures_per_range)
        )
        segments = map_chunks(
            captures,
            partition_run,
            f"range long, run array<{captures.schema.simpleString()}>",
            BATCH_BYTES,
        )
        schema = (
            captures.drop("sort_key").schema.add("_range", "long").add("_place", "long")
        )
        merged = scratch.store(
            segments.groupBy("range").applyInArrow(
                lambda runs: _merge_range(runs, schema), schema
            )
        )
        # The unpartitioned window is small: one row per range, bounded by the number of sampled keys.
        range_offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
        range_offsets = F.broadcast(
            scratch.store(
                merged.groupBy("_range")
                .count()
                .select("_range", range_offset.alias("_before"))
            )
        )
        numbered = merged.join(range_offsets, "_range").select(
            *columns, "url_key", F.expr("_before + _place + 1 AS position")
        )
        url_stats = numbered.groupBy("url_key").agg(
            F.min("position").alias("_first"), F.count(F.lit(1)).alias("n_captures")
        )
        joined = numbered.join(scratch.store(url_stats), "url_key")
        return materialize(
            joined.select(
                *numbered.columns,
                F.expr("position - _first + 1 AS capture_no"),
                "n_captures",
            )
        )
