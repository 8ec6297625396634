"""Measure shuffle and output volume using Spark's per-stage task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0


def _iter_stages(spark: SparkSession, after_stage_id: int) -> Iterator:
    """Yield stages with an ID greater than ``after_stage_id``, newest first."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    status_store = spark_context.statusStore()
    stages = status_store.stageList(
        None,
        *(
            getattr(status_store, f"stageList$default${position}")()
            for position in range(2, 6)
        ),
    )
    stage_iter = stages.iterator()
    while (
        stage_iter.hasNext() and (stage := stage_iter.next()).stageId() > after_stage_id
    ):
        yield stage


@contextmanager
def traffic(spark: SparkSession) -> Iterator[StageMetrics]:
    """Aggregate metrics for all stages run within the block. The yielded object is populated on exit."""
    metrics = StageMetrics()
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark, -1)), -1)
    yield metrics
    for stage in _iter_stages(spark, last_stage_id):
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_rows += stage.outputRecords()
