"""Helpers for surrogate keys, row sampling and materializing intermediate tables."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from panelkit.functions.text import quoted
from panelkit.session import materialize, setting, get_shared_dir
from panelkit.sources.filesystem import ScratchFolder

MAX_BROADCAST_ROWS = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has few rows; otherwise joins shuffle it."""
    return (
        F.broadcast(df)
        if (df.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS
        else df
    )


def bounded_sample(
    df: DataFrame, hash_column: str, max_rows: int, n_rows: int | None = None
) -> DataFrame:
    """Return all rows if there are at most ``max_rows``, else sample nearly that many by hashing ``hash_column``.

    The sample is a filter whose row count has been verified, so the rows are not shuffled.
    """
    sample_df = df
    fraction = 1.0
    n_rows = df.count() if n_rows is None else n_rows
    while n_rows > max_rows:
        fraction *= max_rows / (1 + 3 / math.sqrt(max_rows)) / n_rows
        sample_df = df.filter(
            F.pmod(F.xxhash64(hash_column, F.lit("sample")), 2**52)
            < int(2**52 * fraction)
        )
        n_rows = sample_df.count()
    return sample_df


def most_frequent(counts_df: DataFrame, max_rows: int) -> DataFrame:
    """Filter a materialized DataFrame to the rows above a ``count`` cutoff that leaves at most ``max_rows``.

    The cutoff comes from a histogram of the counts. N items have fewer than sqrt(2N) distinct counts.
    """
    running_total = F.sum("n_rows").over(Window.orderBy(F.desc("count")))
    histogram_df = (
        counts_df.groupBy("count")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("at_least", running_total)
    )
    cutoff = (
        histogram_df.filter(F.col("at_least") > max_rows).agg(F.max("count")).first()[0]
    )
    return counts_df.filter(F.col("count") > (cutoff or 0))


def _has_unique_ids(df: DataFrame, ids: Column) -> bool:
    """Return whether all ids are unique and non-null. Only the id column is scanned."""
    return df.agg(F.count(F.lit(1)) == F.count_distinct(ids)).first()[0]


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label: str,
    max_rows: int,
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` labelled documents, ignoring null labels.

    Each labelled id gives one example. Rows that share an id are deduplicated to the text that sorts last.
    """
    sampled_labels_df = bounded_sample(
        resolve_labels(labels, id_column, label), "id", max_rows
    )
    texts_df = docs.select(
        F.col(quoted(id_column)).alias("id"), F.col(quoted(text_column)).alias("text")
    )
    examples_df = texts_df.join(broadcast_if_small(sampled_labels_df, max_rows), "id")
    if not _has_unique_ids(examples_df, F.col("id")):
        examples_df = examples_df.groupBy("id", "label").agg(
            F.max("text").alias("text")
        )
    return examples_df.select("text", "label")


def resolve_labels(labels: DataFrame, id_column: str, label: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``id``. Conflicting labels resolve to 1."""
    binary_label = (F.col(quoted(label)).cast("int") != 0).cast("int")
    return (
        labels.groupBy(F.col(quoted(id_column)).alias("id"))
        .agg(F.max(binary_label).alias("label"))
        .dropna()
    )


class ScratchSpace:
    """Context manager that stores intermediate tables in a new shared folder and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ScratchFolder(spark, get_shared_dir(spark))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. This truncates its lineage, so its shuffle files are cleaned up."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class KeyedRows:
    """Rows with a unique integer key that increases in id order.

    Unique integer ids are used as keys directly. Otherwise the rows are sorted by id (nulls last) and
    content hash, assigned a surrogate key and materialized.
    """

    rows: DataFrame
    id_column: str
    key_column: str

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> KeyedRows:
        ids = F.col(quoted(id_column))
        if isinstance(
            df.select(ids).schema[0].dataType, IntegralType
        ) and _has_unique_ids(df, ids):
            return cls(df, id_column, id_column)
        sort_keys = ids.asc_nulls_last(), F.xxhash64(
            F.to_json(F.struct(*map(quoted, df.columns)))
        )
        key_column = f"key_{uuid.uuid4().hex}"
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        return cls(
            materialize(
                sorted_df.withColumn(key_column, F.monotonically_increasing_id())
            ),
            id_column,
            key_column,
        )

    @property
    def _key(self) -> Column:
        return self.rows[quoted(self.key_column)].cast("long")

    def select(self, **columns: str) -> DataFrame:
        """Select ``key`` and the given columns, each aliased to its keyword name."""
        return self.rows.select(self._key, *map(quoted, columns.values())).toDF(
            "key", *columns
        )

    def keys_to_ids(self, result: DataFrame, column: str) -> DataFrame:
        """Replace the keys in ``column`` of ``result`` with the original ids."""
        if self.key_column == self.id_column:
            return result
        id_lookup_df = self.select(its_id=self.id_column).withColumnRenamed(
            "key", column
        )
        return (
            result.join(id_lookup_df, column, "left")
            .withColumn(column, F.col("its_id"))
            .select(*result.columns)
        )

    def with_ids(self, result: DataFrame, *foreign_key_columns: str) -> DataFrame:
        """Map ``key`` and ``foreign_key_columns`` back to ids, and rename ``key`` to the id column."""
        for column in ("key", *foreign_key_columns):
            result = self.keys_to_ids(result, column)
        return result.withColumnRenamed("key", self.id_column)

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in ``excluded_df``."""
        keys_df = broadcast_if_small(materialize(excluded_df.select("key")))
        return self._original(
            self.rows.join(keys_df, self._key == keys_df["key"], "left_anti")
        )

    def repeated(self, copies_df: DataFrame) -> DataFrame:
        """Replicate each original row ``copies`` times, as given for its ``key`` in ``copies_df``."""
        copies_df = copies_df.filter("copies > 0").select("key", "copies")
        row_columns = [self.rows[quoted(name)] for name in self.rows.columns]
        copy_column = f"copy_{uuid.uuid4().hex}"
        joined_df = self.rows.join(copies_df, self._key == copies_df["key"])
        exploded_df = joined_df.select(
            *row_columns,
            F.explode(F.sequence(F.lit(1), copies_df["copies"])).alias(copy_column),
        )
        return self._original(exploded_df.drop(copy_column))

    def _original(self, df: DataFrame) -> DataFrame:
        return df if self.key_column == self.id_column else df.drop(self.key_column)
