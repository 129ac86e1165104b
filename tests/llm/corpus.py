"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "size",
    "count",
    "copies",
    "score",
    "kept",
    "label",
    "value",
    "ids",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "o n e",
    "one two three four",
    "one two three four five",
    "É é     \x85 \x1c",
    "nul\0 nul \0",
    "😀 日本語 é",
    "x" * 70_000,
    "x" * 70_000 + "y",
    "again " * 30_000,
    "\n\n\nlast\n",
]


def generate_words(n_words: int, seed: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=n_words)
    ]


def apply_random_edits(words: Sequence[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random deletions or substitutions."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], [f"e{seed}x{edit_index}"]])
    return words


def make_documents_df(
    spark: SparkSession, rows: Iterable, partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) tuples or plain texts, which use their index as ``doc_id``."""
    rows = [
        row if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_sample_column(sample_dir: str, table_name: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicates(texts: Sequence[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    ]
    return [
        (i, len(shingle_sets[i]), min_id, i == min_id)
        for i, min_id in smallest_reachable(range(len(shingle_sets)), edges).items()
    ]
