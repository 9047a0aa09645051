"""Simulate executor loss in a local session by dropping shuffle output while jobs run."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Drop every second map output of each shuffle, once, as soon as the shuffle completes.

    Spark must then combine the remaining output with recomputed output. The block fails unless
    some dropped output was actually recomputed.
    """
    sc, stop_event = spark.sparkContext, Event()
    shuffle_statuses = sc._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    shuffles_by_id = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        shuffle_statuses
    )

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def inject_faults(excluded_ids: set[int]) -> list[JavaObject]:
        affected_shuffles = []
        while not stop_event.wait(0.005):
            for shuffle_id in sorted(get_shuffle_ids() - excluded_ids, reverse=True):
                shuffle = shuffles_by_id.get(shuffle_id)
                if shuffle is not None and _is_complete(shuffle):
                    excluded_ids.add(shuffle_id)
                    if _drop_half_of_map_outputs(shuffle):
                        affected_shuffles.append(shuffle)
        return affected_shuffles

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_faults, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    recomputed_count = sum(map(_is_complete, future.result()))
    log.info(
        "%d of %d damaged shuffles were rebuilt", recomputed_count, len(future.result())
    )
    assert recomputed_count, "no lost output had to be computed again"


def _is_complete(shuffle: JavaObject) -> bool:
    return shuffle.findMissingPartitions().isEmpty()


def _drop_half_of_map_outputs(shuffle: JavaObject) -> bool:
    """Unregister every second map output and return whether any partitions are now missing."""
    map_statuses = shuffle.mapStatuses()
    for map_index in range(0, len(map_statuses), 2):
        if status := map_statuses[map_index]:
            shuffle.removeMapOutput(map_index, status.location())
    return not _is_complete(shuffle)
