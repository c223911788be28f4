"""Measure the data transferred by the Spark jobs in a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measure_data_transfer(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of shuffle write bytes (``shuffled``) and task result bytes (``returned``), populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    transfer_bytes = Counter()

    def get_stage_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusStore().jobsList(None).take(200).toVector()
        return {
            int(stage_id)
            for n in range(jobs.size())
            for stage_id in jobs.apply(n).stageIds().mkString(" ").split()
        }

    last_stage_id = max(get_stage_ids(), default=-1)
    yield transfer_bytes
    for stage_id in get_stage_ids():
        if stage_id > last_stage_id and spark.sparkContext.statusTracker().getStageInfo(
            stage_id
        ):
            metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
            transfer_bytes.update(
                shuffled=metrics.shuffleWriteBytes(), returned=metrics.resultSize()
            )
    assert transfer_bytes.total(), "no job was seen"
