"""Test batch job rules, validation failures and recovery on handcrafted daily data."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from castmart.plans import requests, rollup
from castmart.plans.checks import check_games, check_streams
from castmart.quality.quarantine import quarantine_invalid_streams
from castmart.sources.dataset import read_table
from castmart.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_same_rows

MIDNIGHT = "20240101_T000005Z"
FOUR = "20240101_T040007Z"
NEXT_DAY = "20240102_T000004Z"
DAYS = ["20240101", "20240102"]

STREAM_ROWS = [
    dict(id="s1", user_id="u1", user_name="Ash", viewer_count=10, stamp=MIDNIGHT),
    dict(id="s1", user_id="u1", user_name="Ash", viewer_count=12, stamp=MIDNIGHT),
    dict(id="s2", user_id="u2", user_name="Bo", viewer_count=5, stamp=MIDNIGHT),
    dict(id="s1", user_id="u1", user_name="Ash2", viewer_count=20, stamp=FOUR),
    dict(id="s2", user_id="u2", viewer_count=6, stamp=FOUR, tags=[" A", None, " A"]),
    dict(id="s3", user_id="u1", viewer_count=7, stamp=NEXT_DAY),
    dict(id="s4", user_id="u3", user_name="Cy", viewer_count=0, stamp=NEXT_DAY),
]
GAMES = [
    dict(id="g1", name="Chess", box_art_url="a1.jpg", stamp=MIDNIGHT),
    dict(id="g1", name="Chess II", stamp=FOUR),
    dict(id="g4", name="Darts", box_art_url="d.jpg", stamp=FOUR),
    dict(id="g3", name="Pool", box_art_url="c.jpg", stamp=NEXT_DAY),
]
STORED_GAMES = [
    ("g1", "Chess", "a.jpg", "20231231"),
    ("g2", "Go", "b.jpg", "20231231"),
    ("g4", "Darts II", "d2.jpg", "20240105"),
]


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    def build_warehouse(games=GAMES, streams=STREAM_ROWS, database=None):
        root = str(tmp_path_factory.mktemp("warehouse"))
        raw_dfs = made_up.raw(spark, "games", *games), made_up.raw(
            spark, "streams", *streams
        )
        return Warehouse(spark, root, database, *raw_dfs)

    return build_warehouse


def viewers(warehouse):
    return sorted(row.viewer_count for row in warehouse.read("streams_fct").collect())


def problems(report):
    return [
        (problem.day, problem.entity, problem.reason) for problem in report.problems
    ]


@pytest.mark.parametrize(
    "entity, check", [("games", check_games), ("streams", check_streams)]
)
def test_retained_row_with_null_timestamp_fails_daily_validation(spark, entity, check):
    rows = [dict(id="a", stamp=FOUR), dict(id="b", stamp=FOUR, snapshot_datetime=None)]
    result = check(made_up.raw(spark, entity, *rows))
    assert (
        problems(result) == [("20240101", entity, "misaligned")] and not result.accepted
    )


def test_rollup_refresh_overwrites_only_requested_partitions(spark, warehouse_of):
    warehouse = warehouse_of()
    existing_facts = [
        made_up.fact("s", datetime(2024, 1, day), game_id="gone") for day in (2, 5)
    ]
    rollup.build_rollup(warehouse, made_up.table(spark, "streams_fct", existing_facts))
    for _ in range(2):
        rollup.refresh_rollup(warehouse, ["20240102"])
    expected = [(20240102, None, 2, 2, 7, True), (20240105, "gone", 1, 0, 0, False)]
    assert_same_rows(rollup.rollup_table(warehouse).read().collect(), expected)


def test_failed_requests_are_logged_with_reasons(spark, warehouse_of, caplog):
    warehouse = warehouse_of([*GAMES, dict(id="g9", stamp=FOUR, file=NEXT_DAY)])
    date_ranges = [DAYS[:1] * 2, DAYS, DAYS[::-1], ["", DAYS[0]], ["20231231", DAYS[0]]]
    request_log = [
        dict(
            request_id=n,
            requested_at=datetime(2024, 1, 9),
            start_date=start,
            end_date=end,
        )
        for n, (start, end) in enumerate(date_ranges)
    ]
    replayed_df = requests.replay_requests(
        warehouse, made_up.table(spark, "load_requests", request_log)
    )
    assert dict(replayed_df.select("game_id", "last_request_id").collect()) == {
        "g1": 0,
        "g4": 0,
    }
    assert warehouse.read("games_dim").count() == 2
    assert sorted(message.strip() for message in caplog.messages) == [
        "request 1 failed: misaligned 20240102",
        "request 2 failed: reversed",
        "request 3 failed: bad_bounds",
        "request 4 failed: missing 20231231",
    ]


def test_quarantine_routes_each_row_to_exactly_one_table(spark, hostile_dir, tmp_path):
    raw_df = read_table(spark, hostile_dir, "raw_streams")
    valid_df, quarantine_df = (
        table.read()
        for table in quarantine_invalid_streams(raw_df, str(tmp_path / "screened"))
    )
    assert_same_rows(
        valid_df.union(quarantine_df.drop("reasons")).collect(), raw_df.collect()
    )
    assert check_streams(raw_df).problems and not check_streams(valid_df).problems
