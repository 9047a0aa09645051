"""Rewrite day partitions in place without losing data if the job is interrupted.

Spark overwrites a partition by deleting its folder and then moving the new one in. If the table is
the only source of those rows, a failure between the two steps would lose them. The rows are
therefore first written in full to a staging table, from which the next run restores any lost data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from castmart.session import short_scans
from castmart.sources import folders
from castmart.sources.tables import empty_dataframe
from castmart.sources.warehouse import Warehouse


@contextmanager
def staged(warehouse: Warehouse, name: str, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a table's new rows and yield the staged copy, clearing it if the block succeeds."""
    path = _staging_path(warehouse, name)
    _write_parquet(rows, path)
    yield warehouse.spark.read.schema(rows.schema).parquet(path)
    _write_parquet(empty_dataframe(warehouse.spark, rows.schema), path)


def restore_lost_days(warehouse: Warehouse, name: str) -> None:
    """Restore missing partitions from staging, where leftover rows mean an incomplete overwrite."""
    spark = warehouse.spark
    path = _staging_path(warehouse, name)
    table = warehouse.table(name)
    if not folders.exists(spark, f"{path}/_SUCCESS"):
        return
    staged_df = spark.read.parquet(path)
    if days := [day for (day,) in staged_df.select(table.day).distinct().collect()]:
        existing_partitions = (
            table.whole(days).read(days).select(*table.partitions).distinct()
        )
        table.append(staged_df.join(existing_partitions, table.partitions, "left_anti"))
        _write_parquet(empty_dataframe(spark, staged_df.schema), path)


def _staging_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.state_path(f"rewrite/{name}")


def _write_parquet(rows: DataFrame, path: str) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    # Keep files small: each becomes the input of a task that sorts it by partition.
    with short_scans(rows.sparkSession):
        writer.mode("overwrite").parquet(path)
