"""Collect stage metrics for the Spark jobs run inside a ``with`` block."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics populated on exit: ``read``, ``wrote`` and ``shuffled`` row counts, and max ``tasks`` per stage."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages() -> Iterator:
        """Yield stages from the status store, newest first."""
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= last_stage_id:
            break
        metrics.update(
            read=stage.inputRecords(),
            wrote=stage.outputRecords(),
            shuffled=stage.shuffleWriteRecords(),
        )
        metrics["tasks"] = max(metrics["tasks"], stage.numCompleteTasks())
