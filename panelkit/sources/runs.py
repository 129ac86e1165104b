"""Track job runs so that an interrupted run can be resumed."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from panelkit.sources.filesystem import Folder
from panelkit.sources.inputs import get_source_fingerprint
from panelkit.sources.tables import Batch


@contextmanager
def resumable_run(
    spark: SparkSession, path: str, job: str, *sources: str
) -> Iterator[Batch]:
    """Yield an unfinished run of the job under ``path`` if its ``sources`` are unchanged, otherwise a new run.

    A job publishes each table with the run as its batch and skips tables that have already
    committed it. The run is marked finished when the block exits without an exception.
    """
    journal = Folder(spark, f"{path}/_runs/{job}")
    markers = set(journal.names())
    fingerprint = "\n".join(get_source_fingerprint(spark, source) for source in sources)
    started_ids = (
        marker.removesuffix(".started")
        for marker in sorted(markers)
        if marker.endswith(".started")
    )
    unfinished_ids = (
        run_id for run_id in started_ids if f"{run_id}.finished" not in markers
    )
    run_id = next(
        (
            run_id
            for run_id in unfinished_ids
            if journal.read_text(f"{run_id}.started") == fingerprint
        ),
        None,
    )
    if run_id is None:
        run_id = uuid.uuid4().hex
        journal.write_new(f"{run_id}.started", fingerprint)
    yield Batch(run_id)
    journal.write_new(f"{run_id}.finished", "")
