"""Helpers for collecting shuffle, output and memory metrics from the Spark jobs run in a code block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def total_shuffle_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def total_shuffle_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


def max_rows_per_scan_task(stages: list) -> float:
    """Return the highest average input rows per task among file scan stages with high-cardinality aggregations."""
    shuffle_stages = (
        stage
        for stage in stages
        if stage.shuffleWriteRecords() > stage.inputRecords() / 10
    )
    return max(
        stage.inputRecords() / stage.numTasks()
        for stage in shuffle_stages
        if stage.peakExecutionMemory()
    )
