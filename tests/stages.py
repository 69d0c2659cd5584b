"""Test helper for counting executed Spark stages."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_executed_stages(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark stages it executes, excluding skipped stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        1
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    )
