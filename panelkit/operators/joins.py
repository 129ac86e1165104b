"""Join helpers for skewed keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import get_max_group_rows

SALT_COLUMN = "salt"
LOOKUP_SALT_BUCKETS = 32


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with a low-cardinality join ``key``, which would limit the parallelism of a plain shuffle join."""

    rows: DataFrame
    key: str
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> LookupTable:
        """Run a job to check the size. A table within the group row limit is collected to avoid recomputation."""
        spark = df.sparkSession
        collected = df.limit(get_max_group_rows(spark) + 1).toArrow()
        if len(collected) > get_max_group_rows(spark):
            return cls(df, key, is_small=False)
        return cls(spark.createDataFrame(collected, df.schema), key, is_small=True)

    def attach_to(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Left join the lookup to ``df``, broadcasting it if small and otherwise salting by ``spread_by``."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.key, "left")
        salted = df.withColumn(
            SALT_COLUMN, F.pmod(F.hash(spread_by), LOOKUP_SALT_BUCKETS)
        )
        replicated = self.rows.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated, [self.key, SALT_COLUMN], "left").drop(
            SALT_COLUMN
        )


def salt_skewed_keys(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both sides, so that joining on ``key`` and ``salt`` splits skewed keys.

    Adaptive query execution splits join partitions with large inputs, but not small ones that
    fan out. This hashes each skewed key's rows in ``skewed_df`` into buckets of about
    ``rows_per_salt`` rows and replicates the matching ``lookup_df`` rows for each bucket.
    Rows with other keys are not replicated.
    """
    skewed_keys = (
        skewed_df.groupBy(key)
        .agg(F.ceil(F.count(F.lit(1)) / rows_per_salt).alias("n_salts"))
        .filter(F.col("n_salts") > 1)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted = skewed_df.join(skewed_keys, key, "left").withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*skewed_df.columns), n_salts)
    )
    replicated = lookup_df.join(skewed_keys, key, "left").withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("n_salts"), replicated.drop("n_salts")
