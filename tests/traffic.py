"""Measure the shuffle bytes written by jobs in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleWriteMetrics:
    """Total shuffle bytes written."""

    shuffled: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[ShuffleWriteMetrics]:
    """Measure shuffle writes within a ``with`` block. The metrics are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = ShuffleWriteMetrics()
    baseline_bytes = get_total_shuffle_bytes()
    yield metrics
    metrics.shuffled = get_total_shuffle_bytes() - baseline_bytes
