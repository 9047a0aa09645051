"""Test table storage and readers for externally written files."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when
from castmart.plans.landing import import_flat_files
from castmart.schemas import FLAG, NUMBER, TEXT, TEXT_LIST, schema
from castmart.sources.dataset import read_table
from castmart.sources.drifted import read_folder_with_schema
from castmart.sources.tables import DayPartitionedTable, VersionedTable
from castmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.made_up import make_dataframe

SCHEMA = schema(day=TEXT, n=NUMBER)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, "day string, n int", values)


def inject_task_failure(df, failing_value):
    """Return a DataFrame that fails any task processing a row with ``n == failing_value``."""
    failing_col = when(col("n") == failing_value, raise_error("lost")).otherwise(
        col("n")
    )
    return df.repartition(4).withColumn("n", failing_col)


def test_partition_overwrite_and_append_preserve_declared_schema(spark, tmp_path, rows):
    table = DayPartitionedTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    assert table.read().collect() == [] and table.days() == []
    table.replace_days(rows(("20240101", 1), ("20240102", 2)))
    table.replace_days(rows(("20240102", 3)))
    table.append(rows(("20240101", 1)))
    assert_same_rows(
        table.read().collect(), [("20240101", 1), ("20240101", 1), ("20240102", 3)]
    )
    assert table.read().schema == SCHEMA


def test_reading_selected_days_prunes_partitions(spark, tmp_path, rows):
    table = DayPartitionedTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    table.append(rows(("20240101", 1), ("20240102", 2)))
    filtered_df = table.read([20240102, "20240103"])
    assert filtered_df.collect() == [("20240102", 2)]
    assert all("day=20240102" in path for path in filtered_df.inputFiles())


def test_failed_partition_overwrite_preserves_existing_rows(spark, tmp_path, rows):
    table = DayPartitionedTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    table.append(rows(*[("20240101", n) for n in range(9)]))
    with pytest.raises(Exception, match="lost"):
        table.replace_days(inject_task_failure(table.read(), 8), by_day=True)
    assert sorted(row.n for row in table.read().collect()) == list(range(9))


def test_uncommitted_versions_are_not_visible_to_readers(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("first", 1)))
    with pytest.raises(Exception, match="lost"):
        table.replace(inject_task_failure(rows(*[("failed", n) for n in range(9)]), 8))
    interrupted_commit_dir = tmp_path / "version=00000003"
    interrupted_commit_dir.mkdir()
    pq.write_table(
        pa.table({"day": ["half"], "n": [0]}), interrupted_commit_dir / "part.parquet"
    )
    assert table.read().collect() == [("first", 1)]

    table.replace(table.read().withColumn("n", col("n") + 1))
    assert table.read().collect() == [("first", 2)]
    assert table.read(version=1).collect() == [("first", 1)]
    with pytest.raises(ValueError, match="no finished version 3"):
        table.read(version=3)


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="root"):
        Warehouse(spark, str(tmp_path)).read("root")
    with pytest.raises(FileNotFoundError, match="streams_fct"):
        read_table(spark, str(tmp_path), "streams_fct")


def write_file(path: Path, **columns: object) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=2)


def test_files_with_schema_drift_align_by_column_name(spark, tmp_path):
    write_file(
        tmp_path / "a.parquet", id=["a"], n=[1], tags=[["x", None]], mature=[True]
    )
    write_file(
        tmp_path / "b.parquet", extra=["?"], mature=[None], tags=[None], n=[2.0], id=[7]
    )
    write_file(
        tmp_path / "c.parquet", id=pa.array(["c"]).dictionary_encode(), tags=[[]]
    )
    write_file(
        tmp_path / "d [1].parquet", id=["d"], tags=pa.array([None], pa.float64())
    )
    write_file(tmp_path / "deep/e.parquet", other=pa.array([1, 2], pa.timestamp("ns")))
    write_file(
        tmp_path / "f.parquet", tags=pa.array([["y"]], pa.large_list(pa.large_string()))
    )
    (tmp_path / "notes.txt").write_text("not data")

    target_schema = schema(id=TEXT, n=NUMBER, tags=TEXT_LIST, mature=FLAG)
    df = read_folder_with_schema(spark, str(tmp_path), target_schema)
    assert df.schema.simpleString() == target_schema.simpleString()
    expected = [
        ("a", 1, ["x", None], True),
        ("7", 2, None, None),
        ("c", None, [], None),
        ("d", None, None, None),
        (None, None, ["y"], None),
    ]
    assert_same_rows(df.collect(), expected + [(None,) * 4] * 2)


def test_incompatible_column_type_raises_instead_of_dropping_values(spark, tmp_path):
    write_file(tmp_path / "a.parquet", tags=["not a list"])
    with pytest.raises(Exception, match="column tags"):
        read_folder_with_schema(spark, str(tmp_path), schema(tags=TEXT_LIST)).collect()


@pytest.fixture
def flat_folder(tmp_path):
    folder = tmp_path / "flat_20240103"
    for timestamp, viewers in [
        ("20240101_T000005Z", [10, 12, 11]),
        ("20240102_T040007Z", [20]),
    ]:
        key_columns = {
            "id": ["s1"] * len(viewers),
            "snapshot_datetime": [timestamp] * len(viewers),
        }
        path = folder / f"streams_{timestamp}.parquet"
        write_file(
            path, **key_columns, viewer_count=viewers, tags=[None] * len(viewers)
        )
    write_file(folder / "games_20240103_T000005Z.parquet", id=["g1"])
    write_file(folder / "streams_20240103.parquet", id=["not a snapshot"])
    (folder / "notes_20240103.txt").write_text("not data")
    return str(folder)


def test_missing_flat_file_error_includes_requested_day(spark, tmp_path, flat_folder):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(FileNotFoundError, match="file for 20240103$"):
        import_flat_files(
            warehouse, flat_folder, "streams", days=["20240102", "20240103"]
        )
    assert warehouse.raw_streams.days() == []
