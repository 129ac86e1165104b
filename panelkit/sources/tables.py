"""Versioned tables with atomic full-table and partition overwrites.

Spark's overwrite mode deletes the old rows before the new ones exist. Here Spark writes every
change to a new directory, and a versioned JSON manifest then lists the directories that make up
the table. A run that fails before writing the manifest leaves the table unchanged. Nothing is
deleted, so a DataFrame read earlier stays valid; ``Table.unused_folders`` lists what can be expired.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.errors import EmptyResultError
from panelkit.functions.text import safe_directory_name, quoted
from panelkit.session import run_concurrently, create_local_df
from panelkit.sources import csv_folders
from panelkit.sources.filesystem import Folder

# Standard CSV that round-trips any string: quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# A null sentinel that never occurs in the data distinguishes quoted empty strings from nulls.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0panelkit:null"},
}

_VERSION_FILE = "version-{}.json"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = "whole"
_SQL_NAMES = "_sql_names"


def replace_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create or replace the view ``database.name`` from a SQL query. The database must already exist."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}")


def create_view(
    spark: SparkSession,
    database: str,
    name: str,
    columns: Iterable[str],
    paths: Iterable[str],
) -> None:
    """Create or replace a view that selects the SQL expressions in ``columns`` from the Parquet ``paths``."""
    scans = (
        f"SELECT {', '.join(columns)} FROM parquet.{quoted(path)}" for path in paths
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    replace_view(spark, database, name, " UNION ALL ".join(scans))


class Batch(NamedTuple):
    """An idempotency key for a write. Batches with the same name arrive in increasing ``number`` order."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table manifest listing the directory for each partition and the committed batches."""

    format: str
    schema: dict
    parts: dict[str, str]
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Output:
    """A DataFrame to publish and its write options.

    ``split_by`` partitions the output by a column. ``required`` rejects an empty result.
    ``measures`` are aggregate metrics observed during the write, without an extra pass.
    """

    rows: DataFrame
    format: str = "parquet"
    split_by: str | None = None
    required: bool = False
    measures: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but not yet committed. ``measures`` includes n_rows."""

    folder: str
    format: str
    schema: dict
    measures: dict


class Table:
    """A versioned table stored in its own directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def _latest(self) -> tuple[int, TableVersion | None]:
        """Return the latest version number and its manifest.

        Version numbers are contiguous, so exponential search avoids listing the thousands a stream can create.
        """

        def is_missing(version_number: int) -> bool:
            return not self.folder.has(_VERSION_FILE.format(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version_number = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        if version_number == 0:
            return 0, None
        return version_number, TableVersion(
            **json.loads(self.folder.read_text(_VERSION_FILE.format(version_number)))
        )

    def version(self) -> TableVersion | None:
        """Return the latest version, or None if nothing has been published."""
        return self._latest()[1]

    def exists(self) -> bool:
        return self.version() is not None

    def last_batch(self, name: str) -> int | None:
        """Return the last committed batch number for ``name``, or None if there is none."""
        version = self.version()
        return version.batches.get(name) if version else None

    def has_batch(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one with the same name, has been committed."""
        last_committed = self.last_batch(batch.name)
        return last_committed is not None and last_committed >= batch.number

    def data_paths(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [
            f"{self.path}/{directory}" for directory in self._current().parts.values()
        ]

    def split_folder(self, column: str) -> Column:
        """Return the partition path for each value, for a table partitioned by ``safe_directory_name(column)``."""
        return F.concat(
            F.lit(f"{self.data_paths()[0]}/{column}="), safe_directory_name(column)
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and interrupted runs, for a retention policy to expire."""
        version = self.version()
        used = (
            {directory.split("/")[0] for directory in version.parts.values()}
            if version
            else set()
        )
        return [
            f"{self.path}/{name}"
            for name in self.folder.names()
            if name.startswith("data-") and name not in used
        ]

    def _current(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self._current()
        schema = StructType.fromJson(version.schema).toNullable()
        names = (
            version.parts
            if partitions is None
            else {str(value) for value in partitions} & set(version.parts)
        )
        if not names:
            return create_local_df(self.spark, [], schema)
        reader = (
            self.spark.read.format(version.format)
            .schema(schema)
            .options(**READ_OPTIONS[version.format])
        )
        # Partition discovery applies only to full-table writes, where subdirectory names encode a table column.
        reader = reader.option(
            "recursiveFileLookup", _UNPARTITIONED not in version.parts
        )
        df = reader.load(sorted(f"{self.path}/{version.parts[name]}" for name in names))
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def draft(self, output: Output) -> PendingWrite:
        """Write the output to a new data directory without committing it."""
        data_dir = f"data-{uuid.uuid4().hex}"
        df = (
            output.rows.hint("rebalance", output.split_by)
            if output.split_by
            else output.rows
        )
        observation = Observation()
        metric_exprs = {"n_rows": F.count(F.lit(1)), **output.measures}
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
        target = Folder(self.spark, f"{self.path}/{data_dir}")
        options = WRITE_OPTIONS[output.format]
        if (
            output.split_by
            and output.format == "csv"
            and (mounted_path := target.mounted_path())
        ):
            target.create()
            csv_folders.write(observed_df, output.split_by, mounted_path, options)
        else:
            writer = observed_df.write.format(output.format).options(**options)
            (writer.partitionBy(output.split_by) if output.split_by else writer).save(
                target.path
            )
        metrics = observation.get
        if output.required and metrics["n_rows"] == 0:
            raise EmptyResultError(
                f"{self.path} was not replaced: its input is empty or has no usable row"
            )
        return PendingWrite(
            data_dir, output.format, output.rows.schema.jsonValue(), metrics
        )

    def _commit(
        self,
        pending: PendingWrite,
        partitions: dict[str, str],
        batch: Batch | None,
        keep: bool,
    ) -> None:
        version_number, latest = self._latest()
        base = (
            latest
            if keep and latest
            else TableVersion(pending.format, pending.schema, {})
        )
        new_batches = {batch.name: batch.number} if batch else {}
        version = replace(
            base, parts=base.parts | partitions, batches=base.batches | new_batches
        )
        self.folder.write_new(
            _VERSION_FILE.format(version_number + 1), json.dumps(asdict(version))
        )
        for sql_name in self.folder.names(_SQL_NAMES):
            self._point_view(*sql_name.split("."))

    def register(self, database: str, name: str) -> None:
        """Register a Parquet table as the view ``database.name``. Later commits by any writer update the view."""
        self._point_view(database, name)
        Folder(self.spark, f"{self.path}/{_SQL_NAMES}/{database}.{name}").create()

    def _point_view(self, database: str, name: str) -> None:
        version = self._current()
        root = self.folder.absolute_path()
        columns = [quoted(field["name"]) for field in version.schema["fields"]]
        create_view(
            self.spark,
            database,
            name,
            columns,
            [f"{root}/{subdir}" for subdir in version.parts.values()],
        )

    def publish(self, pending: PendingWrite, batch: Batch | None = None) -> None:
        """Commit the pending write as a full-table overwrite."""
        self._commit(pending, {_UNPARTITIONED: pending.folder}, batch, keep=False)

    def replace(self, output: Output, batch: Batch | None = None) -> dict:
        """Overwrite the table and return the metrics observed during the write."""
        pending = self.draft(output)
        self.publish(pending, batch)
        return pending.measures

    def publish_part(self, partition: object, pending: PendingWrite) -> None:
        """Commit the pending write as one partition, overwriting it if present so retries add no duplicates."""
        self._commit(pending, {str(partition): pending.folder}, None, keep=True)

    def draft_parts(self, df: DataFrame, partition_expr: Column) -> PendingWrite:
        """Write uncommitted data partitioned by ``partition_expr``, a low-cardinality integer such as year."""
        pending = self.draft(
            Output(
                df.withColumn(_PARTITION_COLUMN, partition_expr),
                split_by=_PARTITION_COLUMN,
            )
        )
        return replace(pending, schema=df.schema.jsonValue())

    def publish_parts(self, pending: PendingWrite, batch: Batch | None = None) -> None:
        """Overwrite the partitions written by ``draft_parts``, leaving the others unchanged."""
        dirs = [
            name
            for name in self.folder.names(pending.folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        self._commit(
            pending,
            {name.partition("=")[2]: f"{pending.folder}/{name}" for name in dirs},
            batch,
            keep=True,
        )


class Layer:
    """A namespace of tables, such as raw, staging or mart. Its directory is created if missing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.folder.create()

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder.path}/{name}")

    def table_names(self) -> list[str]:
        """List the published tables in this layer."""
        return [name for name in self.folder.names() if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, name: str, output: Output) -> DataFrame:
        """Overwrite one table and read it back."""
        table = self.table(name)
        table.replace(output)
        return table.read()

    def draft_all(
        self, outputs: Mapping[str, Callable[[], Output]]
    ) -> dict[str, PendingWrite]:
        """Plan and write several tables concurrently without committing them."""

        def write_pending(name: str) -> PendingWrite:
            return self.table(name).draft(outputs[name]())

        return run_concurrently(
            self.spark, {name: partial(write_pending, name) for name in outputs}
        )

    def publish_all(
        self, pending_writes: Mapping[str, PendingWrite], batch: Batch | None = None
    ) -> None:
        """Commit each pending write as a full-table overwrite, in the order given."""
        for name, pending in pending_writes.items():
            self.table(name).publish(pending, batch)

    def replace_all(
        self, outputs: Mapping[str, Callable[[], Output]], batch: Batch | None = None
    ) -> dict[str, dict]:
        """Overwrite several tables, committing only after all writes succeed, and return each table's metrics."""
        pending_writes = self.draft_all(outputs)
        self.publish_all(pending_writes, batch)
        return {name: pending.measures for name, pending in pending_writes.items()}

    def register(self, database: str) -> None:
        """Register the Parquet tables as ``database.table`` views that track later commits."""
        for name in self.table_names():
            if (
                version := self.table(name).version()
            ).format == "parquet" and version.parts:
                self.table(name).register(database, name)
