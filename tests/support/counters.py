"""Input and shuffle metrics for the Spark jobs run inside a ``with`` block."""

from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class Counters:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


def _list_stages(spark):
    """Yield the stages retained in Spark's status store, newest first."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def counting(spark):
    """Yield counters that are populated from stage metrics when the block exits."""
    counters = Counters()
    baseline_stage_id = next((stage.stageId() for stage in _list_stages(spark)), -1)
    yield counters
    for stage in _list_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        counters.rows_read += stage.inputRecords()
        counters.rows_shuffled += stage.shuffleWriteRecords()
        counters.bytes_shuffled += stage.shuffleWriteBytes()
