"""Test helper for counting the Spark tasks that a block of code runs."""

import uuid
from contextlib import contextmanager


@contextmanager
def tasks_per_stage(spark):
    """Yield a list that is filled with each stage's completed task count when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    task_counts.extend(stage.numCompletedTasks for stage in stages if stage)
