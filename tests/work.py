"""Collect Spark job and task counts for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict populated on exit with the job count (``jobs``) and maximum tasks per stage (``widest_stage``)."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    metrics.update(
        jobs=len(jobs),
        widest_stage=max((stage.numTasks for stage in stages), default=0),
    )
