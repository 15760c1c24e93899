"""Collect shuffle write metrics for a block of code."""

from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class ShuffleMetrics:
    """Shuffle write totals in rows and bytes."""

    rows: int = 0
    bytes: int = 0


@contextmanager
def measuring_shuffles(spark):
    """Yield a ``ShuffleMetrics``, populated on exit with totals for the stages run in the block."""
    metrics = ShuffleMetrics()
    last_stage_id = max((stage.stageId() for stage in _get_stages(spark)), default=-1)
    yield metrics
    for stage in _get_stages(spark):
        if stage.stageId() > last_stage_id:
            metrics.rows += stage.shuffleWriteRecords()
            metrics.bytes += stage.shuffleWriteBytes()


def _get_stages(spark):
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    any_status = []
    stages = context.statusStore().stageList(
        None, False, False, no_quantiles, any_status
    )
    return [stages.apply(index) for index in range(stages.size())]
