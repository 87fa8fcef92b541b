"""Collect scan and shuffle metrics for Spark jobs."""

import uuid
from collections import Counter
from contextlib import contextmanager

from tests.support.frames import settings


@contextmanager
def shuffled(spark):
    """Count the ``rows`` and ``bytes`` the block shuffles, with auto broadcast joins disabled.

    ``scanned`` counts the rows read from files, including intermediate tables.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first, so they may be missing.
    for stage_id in filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    ):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
        metrics.update(scanned=stage.inputRecords())
