"""Collect Spark's input, shuffle and result size metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics for the stages run in the block, populated when the block exits.

    ``read_rows``, ``shuffled_rows`` and ``shuffled_bytes`` are totals; ``result_bytes`` is the maximum across stages.
    """
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_newest_first() -> Iterator:
        scala_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            scala_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
        metrics["read_rows"] += stage.inputRecords()
        metrics["result_bytes"] = max(metrics["result_bytes"], stage.resultSize())
