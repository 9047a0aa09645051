"""Test checkpoint storage, temporary Spark config overrides and concurrent jobs."""

from __future__ import annotations

import time
from unittest.mock import Mock

import pytest

from castmart import schemas, session
from castmart.sources import folders
from castmart.sources.tables import VersionedTable


def session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = session_without_checkpoints("yarn", "hdfs:///shared")
    assert session.get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(session_without_checkpoints("yarn", None))


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    df = session.materialize(spark.range(10))
    assert df.count() == 10
    checkpoint_dir = session.get_checkpoint_dir(spark).removeprefix("file:")
    assert df.inputFiles() and all(checkpoint_dir in path for path in df.inputFiles())


def test_materialize_with_cleanup_deletes_intermediates_and_keeps_result(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(session.materialize(spark.range(10)))
        return intermediate_dfs[0].filter("id < 3")

    result_df = session.materialize_with_cleanup(compute)
    assert result_df.count() == 3 and not folders.exists(
        spark, intermediate_dfs[0].inputFiles()[0]
    )
    session.release_materialized(result_df)
    assert not folders.exists(spark, result_df.inputFiles()[0])


def test_cleanup_only_removes_directories_created_by_current_run(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "version=00000001"))
    table = VersionedTable(spark, str(tmp_path), schemas.schema(id=schemas.NUMBER))
    for _ in range(4):
        table.replace(spark.range(1))
    table.retire_own_versions(keep=1)
    assert (table.current_version(), table.earlier_versions()) == (5, [4, 1])
    with pytest.raises(ValueError, match="not made in this run"):
        folders.remove_owned_folder(spark, str(tmp_path))


def test_settings_are_restored_after_a_failure(spark):
    original_value = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError):
        with session.settings(
            spark, {"spark.sql.shuffle.partitions": "3", "test.unset": "x"}
        ):
            raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_value
    assert spark.conf.get("test.unset", None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []

    def run_slow_job() -> None:
        time.sleep(0.2)
        finished.append(True)

    assert session.run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert finished
