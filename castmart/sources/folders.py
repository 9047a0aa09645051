"""Folder utilities that use the Spark session's Hadoop file systems and credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrameWriter, SparkSession

_owned_paths: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named subfolder of ``parent``; only the subfolder is deleted on JVM exit."""
    path = f"{parent.rstrip('/')}/castmart-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not make the new folder {path}")
    file_system.deleteOnExit(hadoop_path)
    _owned_paths.add(path)
    return path


def write_new_folder(writer: DataFrameWriter, path: str) -> None:
    """Write Parquet to a folder that must not exist yet, and mark it as owned by this process."""
    writer.mode("errorifexists").parquet(path)
    _owned_paths.add(path)


def is_own(path: str) -> bool:
    """Return whether ``create_temp_folder`` or ``write_new_folder`` created ``path`` in this run."""
    return path in _owned_paths


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by this process; raise ``ValueError`` for any other path."""
    if not is_own(path):
        raise ValueError(f"{path} was not made in this run")
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)
    _owned_paths.remove(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partition folders directly under ``path``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_children(spark, path)
        if name.startswith(prefix)
    ]
