"""Tests for landing extractor output in the raw layer, with and without sampling."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from castmart.cli import main
from castmart.plans import queries
from castmart.plans.landing import land_runs, land_snapshot, sample_streamers
from castmart.schemas import TEXT
from castmart.sources.dataset import EXTRACT_TABLES, read_tables
from castmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_dataframe

EARLY = datetime(2024, 1, 1, 4, 0, 7, 900000)
LATE = datetime(2024, 1, 1, 8)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def listing(spark):
    return lambda *ids: make_dataframe(
        spark, "id string, unheard_of string", [(i, "kept") for i in ids]
    )


def test_both_entities_share_timestamp_and_preserve_columns_and_order(
    warehouse, listing
):
    land_snapshot(warehouse, listing("g"), listing("b", "a", None, "b"), EARLY)
    streams = (
        warehouse.raw_streams.with_columns(unheard_of=TEXT).read().orderBy("arrival")
    )
    assert streams.select("id", "unheard_of", "snapshot_datetime").collect() == [
        (stream_id, "kept", "20240101_T040007Z") for stream_id in ("b", "a", None, "b")
    ]
    assert warehouse.raw_games.holds("20240101", "20240101_T040007Z")


def test_landing_preserves_unknown_extract_columns(
    spark, warehouse, hostile_dir, tmp_path
):
    extract_dir = str(tmp_path / "extract")
    for name, df in zip(
        EXTRACT_TABLES, read_tables(spark, hostile_dir, *EXTRACT_TABLES)
    ):
        drifted_df = df.drop("tags").withColumn("run_id", col("run_id").cast("int"))
        drifted_df = drifted_df.withColumn("thumbnail_url", lit("t.jpg"))
        drifted_df.write.parquet(f"{extract_dir}/{name}.parquet")

    main(["land", "--root", warehouse.root, "--extract", extract_dir])
    cli_files = [
        warehouse.read(f"raw_{entity}").inputFiles() for entity in ("games", "streams")
    ]
    for files in (*cli_files, queries.land_snapshots(spark, extract_dir).inputFiles()):
        landed_df = spark.read.schema("thumbnail_url string, run_id long").parquet(
            *files
        )
        assert {row.thumbnail_url for row in landed_df.collect()} == {"t.jpg"}


def test_arrival_is_unique_and_increases_across_snapshots(warehouse, listing):
    for timestamp, ids in ((LATE, "xyz"), (EARLY, "abcdefghijkl")):
        land_snapshot(warehouse, listing("g"), listing(*ids), timestamp)
    id_by_arrival = dict(
        warehouse.read("raw_streams").select("arrival", "id").collect()
    )
    assert (
        "".join(id_by_arrival[arrival] for arrival in sorted(id_by_arrival))
        == "abcdefghijklxyz"
    )


def test_landing_same_timestamp_overwrites_only_that_snapshot(warehouse, listing):
    land_snapshot(warehouse, listing("g"), listing("first"), EARLY)
    land_snapshot(warehouse, listing("g"), listing("other"), LATE)
    land_snapshot(warehouse, listing("g"), listing("second"), EARLY)
    assert sorted(row.id for row in warehouse.read("raw_streams").collect()) == [
        "other",
        "second",
    ]
    assert warehouse.read("raw_games").count() == 2


def test_only_new_resumes_interrupted_landing(spark, warehouse, hostile_dir):
    runs, games, streams = read_tables(spark, hostile_dir, *EXTRACT_TABLES)
    land_runs(warehouse, runs, games, None)
    existing_files = warehouse.read("raw_games").inputFiles()
    land_runs(warehouse, runs, games, streams, only_new=True)
    assert warehouse.read("raw_games").inputFiles() == existing_files
    assert warehouse.raw_streams.days() == ["20240309", "20240310", "20240311"]


def test_snapshot_never_mixes_two_runs(warehouse, listing):
    land_snapshot(warehouse, listing("first"), listing("first"), EARLY)
    with pytest.raises(ValueError, match="20240101_T040007Z"):
        land_snapshot(warehouse, listing("second"), listing(), EARLY)
    assert [row.id for row in warehouse.read("raw_games").collect()] == ["first"]


def test_rejects_input_column_that_would_be_overwritten(warehouse, listing):
    with pytest.raises(ValueError, match="landed_at"):
        land_snapshot(
            warehouse, listing("g").withColumn("landed_at", lit(1)), listing("s")
        )


def test_sample_keeps_all_rows_for_about_ten_percent_of_streamers(spark, any_dir):
    statement = """
        SELECT arrival, run_id, id, user_id, game_id, viewer_count,
               strftime(finished_at, '%Y%m%d_T%H%M%SZ')
        FROM extract_streams JOIN (
            FROM extract_runs QUALIFY 1 = row_number() OVER (
                PARTITION BY date_trunc('second', finished_at)
                ORDER BY finished_at DESC, run_id DESC)
        ) USING (run_id)
        WHERE user_id IS NOT NULL AND finished_at IS NOT NULL
    """
    eligible = [tuple(row.values()) for row in run_sql(statement, any_dir).to_pylist()]
    sample = queries.sample_ingest(spark, any_dir).collect()
    sampled_ids = {row.user_id for row in sample}
    num_streamers = len({row[3] for row in eligible})
    assert_same_rows(sample, [row for row in eligible if row[3] in sampled_ids])
    assert abs(len(sampled_ids) - num_streamers / 10) <= 1 + 1.2 * math.sqrt(
        num_streamers
    )


def test_streamer_sampling_depends_only_on_user_id(spark):
    def sample_ids(start, end):
        ids = spark.range(start, end).select(col("id").cast("string").alias("user_id"))
        return {int(row.user_id) for row in sample_streamers(ids, 10).collect()}

    assert sample_ids(0, 1000) & set(range(500, 1000)) == sample_ids(500, 2000) & set(
        range(1000)
    )
