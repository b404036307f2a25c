"""Helpers for collecting shuffle metrics from Spark jobs."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tests.tables import NO_BROADCAST_CONF

# With these settings, roughly 10,000 rows need more partitions than the session's small default.
SMALL_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"
}


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics set on exit: shuffle write `rows` and `bytes`, and `most_tasks` in a stage."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics["most_tasks"] = max(metrics["most_tasks"], stage.numCompleteTasks())
