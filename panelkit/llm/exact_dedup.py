"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, which are sorted so that equal blocks get the same integer id (``name``).
Pairs of adjacent ids are then assigned ids in the same way until each text has a single id. Ids are
assigned by comparing bytes, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import Columns, map_partitions
from panelkit.llm.rows import KeyedRows, ScratchSpace
from panelkit.llm.words import WHITESPACE
from panelkit.session import materialize

BLOCK_BYTES = 1024


def remove_whitespace(text: Column | str) -> Column:
    """Normalize text for comparison by removing ASCII whitespace. Null is treated as empty."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE,
        F.coalesce(text, F.lit("")),
    )


def _assign_sorted_value_ids(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Assign each value in a sorted partition the row id (``slot``) of its first occurrence.

    Values with the partition's first or last hash may also occur in an adjacent partition. They are
    emitted again as rows with a null key, so that their ids can be reconciled across partitions.
    """
    last_value, last_id, first_hash, boundary_entries = None, 0, None, []
    for batch in parts:
        values, hashes = batch["value"], batch["hash"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.append(values[0].as_py() != last_value, value_changed)
        value_ids = np.maximum.accumulate(
            np.where(is_new, batch["slot"].to_numpy(), last_id)
        )
        yield batch["key"], batch["position"], batch["length"], value_ids, pa.nulls(
            len(batch)
        )
        last_value = values[-1].as_py()
        last_id = value_ids[-1]
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_entries = [
            entry for entry in boundary_entries if entry[0] in boundary_hashes
        ]
        boundary_entries += [
            (hashes[i], value_ids[i], values[i].as_py())
            for i in np.flatnonzero(is_new & np.isin(hashes, boundary_hashes))
        ]
    for _, value_id, value in boundary_entries:
        yield [None], [None], [None], [value_id], [value]


def _with_value_ids(blocks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace ``value`` with an id (``name``) that two rows share if and only if their values are equal.

    The hash is only used to sort equal values together. Equal values can span range partitions, which
    avoids skew: a block that accounts for a third of all rows is spread over a third of the tasks.
    """
    sorted_blocks = (
        blocks.withColumn("hash", F.xxhash64("value"))
        .repartitionByRange("hash", "key", "position")
        .sortWithinPartitions("hash", "value")
        .withColumn("slot", F.monotonically_increasing_id())
    )
    local_ids = scratch.store(
        map_partitions(
            sorted_blocks,
            _assign_sorted_value_ids,
            "key long, position long, length long, name long, value binary",
        )
    )
    # Small enough to broadcast: about two rows per partition.
    boundary_ids = local_ids.filter("key IS NULL").select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    )
    reconciled = local_ids.filter("key IS NOT NULL").join(
        F.broadcast(boundary_ids), "name", "left"
    )
    return reconciled.select(
        "key", "position", "length", F.coalesce("agreed", "name").alias("name")
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    normalized = texts.select(
        "key", remove_whitespace("text").cast("binary").alias("content")
    )
    with_block_counts = normalized.withColumn(
        "length", F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1))
    )
    exploded = with_block_counts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    block = F.substring(
        "content", (F.col("position") * block_bytes + 1).cast("int"), F.lit(block_bytes)
    )
    return exploded.select("key", "position", "length", block.alias("value"))


def _merge_adjacent_pairs(block_ids: DataFrame) -> DataFrame:
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    parent_columns = F.expr("position div 2").alias("position"), F.expr(
        "(length + 1) div 2"
    ).alias("length")
    return block_ids.groupBy("key", *parent_columns).agg(
        F.concat_ws(",", left, right).cast("binary").alias("value")
    )


def _compute_content_ids(
    texts: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """For each ``key``, return the ``level`` at which its text reduces to a single id, and that id (``name``)."""
    block_ids = _with_value_ids(_split_into_blocks(texts, block_bytes), scratch)
    level_results = []
    max_blocks = block_ids.agg(F.max("length")).first()[0] or 1
    for level in count():
        level_results.append(
            block_ids.filter("length = 1").select(
                "key", F.lit(level).alias("level"), "name"
            )
        )
        if 2**level >= max_blocks:
            return reduce(DataFrame.union, level_results)
        block_ids = _with_value_ids(
            _merge_adjacent_pairs(block_ids.filter("length > 1")), scratch
        )


def _find_duplicate_groups(texts: DataFrame, block_bytes: int) -> DataFrame:
    with ScratchSpace(texts.sparkSession) as scratch:
        negated_lengths = texts.select(
            "key", (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness")
        )
        content_ids = scratch.store(
            _compute_content_ids(texts, block_bytes, scratch).join(
                negated_lengths, "key"
            )
        )
        groups = content_ids.groupBy("level", "name").agg(
            F.min(F.struct("shortness", "key"))["key"].alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        )
        # Materialize the groups so that the join shuffles both sides and AQE can split a skewed group.
        joined = content_ids.join(scratch.store(groups), ["level", "name"])
        return materialize(
            joined.select(
                "key", "keep_id", "group_size", F.expr("key = keep_id").alias("kept")
            )
        )


def duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns each row's id, ``keep_id``, ``group_size`` and ``kept``. Each group keeps the row with the
    most code points, breaking ties by smallest id, with null ids last. Null, empty and blank texts
    form one group. Identical rows count as duplicates, and only one is kept. Empty input returns
    no rows, and other columns are ignored.
    """
    keyed = KeyedRows.of(docs, id_column)
    return keyed.with_ids(
        _find_duplicate_groups(keyed.select(text=text_column), block_bytes), "keep_id"
    )


def drop_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``duplicate_groups`` keeps, with all their columns."""
    keyed = KeyedRows.of(docs, id_column)
    return keyed.without(
        _find_duplicate_groups(keyed.select(text=text_column), block_bytes).filter(
            "NOT kept"
        )
    )
