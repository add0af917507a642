"""Collect Spark execution metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    n_tasks: int = 0
    n_rows_read: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Count completed tasks and input rows. The metrics are populated when the block exits."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = WorkMetrics()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = store.lastStageAttempt(stage_id)
        metrics.n_tasks += stage.numCompleteTasks()
        metrics.n_rows_read += stage.inputRecords()
