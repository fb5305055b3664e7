"""Collect shuffle metrics from the Spark stages run by a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated with `shuffled_rows` and `shuffled_bytes` when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while stages.hasNext() and (stage := stages.next()).stageId() >= first_stage_id:
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
