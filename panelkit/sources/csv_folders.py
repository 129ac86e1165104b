"""Write CSV partitioned by a high-cardinality key to a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for each directory, file and checksum it
creates there, which takes far longer than writing a small file. Here Spark still shuffles, sorts and
formats the rows, but each task writes its files directly, using the same Hive-style partition layout.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import quoted
from panelkit.operators.tasks import for_each_partition

# Encode partition values in directory names the way Spark's readers expect.
_ESCAPE_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def _escape_path_name(name: str) -> str:
    return re.sub(_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", name)


def _iter_chunks_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the key and concatenated lines for each run of consecutive equal keys in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["key"])
        lines = batch["line"].cast(pa.string())
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines), ""
        )
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))


def write_partition(
    batches: Iterable[pa.RecordBatch],
    root: str,
    partition_column: str,
    header: str,
    partition_id: int,
) -> None:
    """Write a Spark partition that is sorted by key. Each file is written atomically, and retries reuse its name."""
    temp_name = f".unfinished-{uuid.uuid4().hex}"
    for key, chunks in groupby(_iter_chunks_by_key(batches), itemgetter(0)):
        partition_dir = Path(
            root, f"{_escape_path_name(partition_column)}={_escape_path_name(key)}"
        )
        # Fails if the root isn't mounted on this executor, rather than writing files no reader would find.
        partition_dir.mkdir(exist_ok=True)
        with (partition_dir / temp_name).open("wb") as file:
            file.write(header.encode())
            file.writelines(chunk for _, chunk in chunks)
        (partition_dir / temp_name).replace(
            partition_dir / f"part-{partition_id:05d}.csv"
        )


def write(
    df: DataFrame, partition_column: str, root: str, options: Mapping[str, str]
) -> None:
    """Write the equivalent of ``df.write.partitionBy(partition_column).csv(root)``, with headers.

    ``root`` must be a new directory mounted on all executors.
    """
    data_columns = [name for name in df.columns if name != partition_column]
    line_sep = F.lit(options["lineSep"])
    header_expr, line_expr = (
        F.concat(F.to_csv(F.struct(*fields), dict(options)), line_sep)
        for fields in (map(F.lit, data_columns), map(quoted, data_columns))
    )
    (header,) = df.sparkSession.range(1, numPartitions=1).select(header_expr).first()
    key = F.coalesce(
        F.nullif(F.col(quoted(partition_column)).cast("string"), F.lit("")),
        F.lit(_DEFAULT_PARTITION_NAME),
    )
    for_each_partition(
        df.select(key.alias("key"), line_expr.alias("line")).sortWithinPartitions(
            "key"
        ),
        lambda batches: write_partition(
            batches, root, partition_column, header, TaskContext.get().partitionId()
        ),
    )
