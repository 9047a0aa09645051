"""Tests for erasure, compaction, single-stage runs, unknown-column imports and failure recovery."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit

from castmart.functions.times import extract_file_stamp
from castmart.plans import erasure, landing, maintenance, stages
from castmart.plans.checks import BadDays
from castmart.quality.contents import unknown_column_coverage
from castmart.sources.tables import DayPartitionedTable, is_clustered_by_partition
from castmart.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_same_rows

LISTINGS = [
    ("gone", "20240101_T000000Z"),
    ("stays", "20240101_T000000Z"),
    ("gone", "20240101_T040000Z"),
    (None, "20240101_T080000Z"),
    ("gone", "20240102_T000000Z"),
    ("gone ", "20240103_T000000Z"),
    ("", "20240103_T000000Z"),
]


def landed(spark, root: Path, database: str | None = None) -> Warehouse:
    warehouse = Warehouse(spark, str(root), database)
    warehouse.create()
    rows = [
        dict(id=user_id, user_id=user_id, viewer_count=1, stamp=stamp)
        for user_id, stamp in LISTINGS
    ]
    raw_df = made_up.raw(spark, "streams", *rows).withColumn("unheard_of", lit("kept"))
    warehouse.raw_streams.append(
        raw_df.withColumn("snapshot", extract_file_stamp("file_name"))
    )
    return warehouse


@pytest.fixture
def requests(spark):
    return made_up.make_dataframe(
        spark, "user_id string", zip(["gone", "gone", "", None, "unknown"])
    )


def streamers_on_disk(warehouse: Warehouse) -> set[str | None]:
    tables = [
        pq.ParquetFile(path).read() for path in Path(warehouse.root).rglob("*.parquet")
    ]
    return {row.get("user_id") for table in tables for row in table.to_pylist()}


def assert_only_target_streamer_erased(warehouse: Warehouse) -> None:
    for table_name in (*erasure.DAY_TABLES, erasure.DIMENSION):
        remaining_rows = warehouse.read(table_name).select("user_id").collect()
        assert_same_rows(remaining_rows, zip(["stays", None, "gone ", ""]))
    assert "gone" not in streamers_on_disk(warehouse)


def test_detects_whether_rows_are_clustered_by_day(unbroadcast):
    df = unbroadcast.range(1000, numPartitions=10)
    assert is_clustered_by_partition(df.withColumn("day", floor(col("id") / 70)), "day")
    assert not is_clustered_by_partition(df.withColumn("day", col("id") % 15), "day")
    assert unbroadcast.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_compaction_sizes_files_per_day_and_recovers_from_failure(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    duplicate_row = made_up.fact(None, datetime(2024, 1, 1), tags=[" a", None])
    other_day_rows = [made_up.fact("s", datetime(2024, 1, day)) for day in (2, 3)]
    for i in range(7):
        rows = (
            [duplicate_row] * 5 + other_day_rows[: 2 - i]
            if i < 2
            else [duplicate_row] * 5
        )
        warehouse.streams_fct.append(made_up.table(spark, "streams_fct", rows))
    original_rows = warehouse.read("streams_fct").collect()
    untouched_files = warehouse.streams_fct.read([20240103]).inputFiles()

    with patch.object(DayPartitionedTable, "replace_days", side_effect=ConnectionError):
        with pytest.raises(ConnectionError):
            maintenance.compact_days(warehouse, rows_per_file=10)
    report_df = maintenance.compact_days(warehouse, rows_per_file=10)
    assert sorted(report_df.collect()) == [
        (20240101, 7, 4),
        (20240102, 2, 1),
        (20240103, 1, 1),
    ]
    files = Path(warehouse.streams_fct.path, "snapshot_date=20240101").glob("*.parquet")
    assert sorted(pq.read_metadata(path).num_rows for path in files) == [5, 10, 10, 10]
    assert_same_rows(warehouse.read("streams_fct").collect(), original_rows)
    assert warehouse.streams_fct.read([20240103]).inputFiles() == untouched_files

    compacted_files = warehouse.read("streams_fct").inputFiles()
    maintenance.compact_days(warehouse, rows_per_file=10)
    assert warehouse.read("streams_fct").inputFiles() == compacted_files


def test_stage_requires_input_and_writes_only_its_own_tables(spark, tmp_path):
    warehouse = landed(spark, tmp_path)
    for stage_name, day in (
        ("daily-streams", "20240109"),
        ("append-facts", "20240101"),
    ):
        with pytest.raises(BadDays, match=f"{day}: missing"):
            stages.run_stage(warehouse, stage_name, ["20240101", day])
    assert warehouse.daily_facts.days() == []

    for stage_name in (
        "daily-streams",
        "append-facts",
        *["daily-streams", "upsert-streamers"] * 2,
    ):
        assert stages.run_stage(warehouse, stage_name, ["20240101"]).accepted == [
            "20240101"
        ]
    row_counts = [
        warehouse.read(table_name).count()
        for table_name in ("streams_fct", "streamers_dim", "games_dim")
    ]
    assert row_counts == [4, 3, 0]


def test_unknown_columns_are_kept_only_on_request(spark, tmp_path):
    columns_by_stamp = {
        "20240101_T000000Z": {
            "id": ["a", "b"],
            "cover.size": pa.array([1, 1], pa.int32()),
        },
        "20240101_T040000Z": {"id": ["a"], "cover.size": [2**40], "untyped": [None]},
        "20240102_T000000Z": {"id": ["a"]},
    }
    for stamp, columns in columns_by_stamp.items():
        pq.write_table(pa.table(columns), tmp_path / f"games_{stamp}.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    landing.import_flat_files(warehouse, str(tmp_path), "games")
    assert "cover.size" not in warehouse.raw_games.whole().schema.names
    landing.import_flat_files(warehouse, str(tmp_path), "games", keep_unknown=True)
    imported_df = warehouse.raw_games.whole().read()
    assert dict(imported_df.dtypes)["cover.size"] == "bigint"
    assert sorted(unknown_column_coverage(imported_df).collect()) == [
        ("20240101", "cover.size", 2, 3, 3, 2),
        ("20240101", "untyped", 1, 3, 0, 0),
        ("20240102", "cover.size", 0, 1, 0, 0),
        ("20240102", "untyped", 0, 1, 0, 0),
    ]
