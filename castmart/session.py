"""SparkSession setup, shared scratch storage and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from castmart.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These never affect results. They reduce task skew and keep streaming state off the heap.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each materialized DataFrame's path, and the paths created in the active ``materialize_with_cleanup``.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_paths: ContextVar[list[str] | None] = ContextVar("steps", default=None)

# Parquet expands about tenfold when decoded, and a task that sorts its input must hold all of it.
_SORTED_SCAN_BYTES = 32 * 2**20
# Per session: the number of active ``short_scans`` contexts, and the stack that restores the config.
_short_scan_ref_counts: Counter[SparkSession] = Counter()
_short_scan_overrides: dict[SparkSession, ExitStack] = {}
_SHORT_SCAN_LOCK = threading.Lock()


def build_session(
    app_name: str = "castmart", extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; master and resources come from spark-submit."""
    config = {**RECOMMENDED_SETTINGS, **(extra_config or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may do without one; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="castmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the checkpoint directory. Data written there lasts until JVM exit."""
    return f"{folders.create_temp_folder(spark, get_checkpoint_dir(spark))}/{label}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, truncating its lineage.

    The copy survives executor loss. It uses Parquet rather than an RDD checkpoint so that later
    scans can prune columns and the planner sees the actual size when deciding whether to broadcast.
    """
    spark = df.sparkSession
    path = folders.create_temp_folder(spark, get_checkpoint_dir(spark))
    if (cleanup_paths := _intermediate_paths.get()) is not None:
        cleanup_paths.append(path)
    df.write.parquet(f"{path}/step")
    materialized_df = spark.read.schema(df.schema).parquet(f"{path}/step")
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete the scratch files backing a ``materialize`` result. It must not be read afterwards."""
    folders.remove_owned_folder(
        materialized_df.sparkSession, _materialized_paths.pop(materialized_df)
    )


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediates it materialized."""
    cleanup_paths: list[str] = []
    token = _intermediate_paths.set(cleanup_paths)
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    materialized_df = materialize(df)
    for path in filter(folders.is_own, cleanup_paths):
        folders.remove_owned_folder(df.sparkSession, path)
    return materialized_df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order.

    All jobs finish before the first failure is raised, so no write is left in progress.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Cap input partition size so tasks can sort in memory. Contexts may overlap across threads."""
    with _SHORT_SCAN_LOCK:
        if not _short_scan_ref_counts[spark]:
            max_bytes = min(spark._jconf.filesMaxPartitionBytes(), _SORTED_SCAN_BYTES)
            stack = _short_scan_overrides[spark] = ExitStack()
            stack.enter_context(
                settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})
            )
        _short_scan_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _SHORT_SCAN_LOCK:
            _short_scan_ref_counts[spark] -= 1
            if not _short_scan_ref_counts[spark]:
                del _short_scan_ref_counts[spark]
                _short_scan_overrides.pop(spark).close()
