"""Tests for the streaming jobs: output timing, state eviction and checkpoint recovery."""

from __future__ import annotations

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from castmart.functions.times import extract_file_stamp
from castmart.sources.tables import DayPartitionedTable
from castmart.sources.warehouse import Warehouse
from castmart.streaming.backlog import BatchLimit, split_backlog
from castmart.streaming.incremental import IncrementalLoad
from castmart.streaming.live import GameWindows, SnapshotDedupe
from castmart.streaming.replay import replay
from castmart.streaming.sessions import StreamerSessions
from castmart.streaming.settled import BroadcastChanges, DailyGamesClose, MatchGames
from tests import made_up
from tests.compare import assert_same_rows
from tests.traffic import metered


def make_stamp(day: int, hour: int = 0, second: int = 0) -> str:
    return f"202401{day:02d}_T{hour:02d}00{second:02d}Z"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def land(spark, warehouse):
    def append_raw_rows(entity, *rows):
        raw_df = made_up.raw(spark, entity, *rows).withColumn(
            "snapshot", extract_file_stamp("file_name")
        )
        warehouse.table(f"raw_{entity}").append(raw_df)

    return append_raw_rows


@pytest.fixture
def job_of(warehouse):
    return lambda job_class: job_class(warehouse, partitions=2)


def collect_published_rows(job, *columns):
    return sorted(map(tuple, job.result().select(*columns).collect()), key=repr)


def run_with_commit_failure(job):
    """Fail the job after its first batch is written but before Spark commits it, then rerun."""
    original_publish = job.publish

    def publish_then_fail(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        raise ConnectionError

    job.publish = publish_then_fail
    with pytest.raises(StreamingQueryException):
        job.run_available()
    job.publish = original_publish
    return job.run_available()


def test_dedupe_publishes_first_row_immediately_and_exactly_once(job_of, land):
    job = job_of(SnapshotDedupe)
    land("streams", *[dict(id="s", stamp=make_stamp(1), arrival=n) for n in (9, 5, 7)])
    run_with_commit_failure(job)
    assert collect_published_rows(job, "stream_id", "arrival") == [("s", 5)]

    land("streams", dict(id="s", stamp=make_stamp(1), file=make_stamp(3), arrival=1))
    assert job.run_available().keys_in_state == 1
    assert collect_published_rows(job, "stream_id", "arrival") == [("s", 5)]


def test_job_started_on_empty_source_picks_up_new_files(job_of, land):
    job = job_of(SnapshotDedupe)
    land("streams")
    query = job.start(processingTime="200 milliseconds")
    try:
        land("streams", dict(id="s", stamp=make_stamp(1)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_published_rows(job, "stream_id") == [("s",)]


def test_dedupe_evicts_expired_keys_and_counts_dropped_late_rows(job_of, land):
    job = job_of(SnapshotDedupe)
    land("streams", *[dict(id=str(n), stamp=make_stamp(1)) for n in range(20)])
    assert job.run_available().keys_in_state == 20
    land(
        "streams",
        dict(id="new", stamp=make_stamp(4)),
        *[dict(id="0", stamp=make_stamp(1), file=make_stamp(4))] * 3,
    )
    report = job.run_available()
    assert (report.keys_in_state, report.too_late) == (1, 3)
    assert job.result().count() == 21


def test_backlog_runs_in_bounded_batches_regardless_of_file_order(job_of, land):
    """Write the later half first so that file modification order differs from event-time order."""
    for days in (range(16, 31), range(1, 16)):
        stamps = [make_stamp(day, hour) for day in days for hour in (0, 12)]
        land(
            "streams",
            *[dict(id=str(n % 10), stamp=stamp) for stamp in stamps for n in range(20)],
        )
    job = job_of(SnapshotDedupe)
    report = job.run_available()
    assert report.batches >= 30 and report.behind_the_clock == 0
    # State covers two days of allowed lateness, one day of watermark lag and the current batch.
    assert report.most_keys_in_state <= 4.5 * 20
    assert job.result().count() == job.result().distinct().count() == 30 * 20
    assert job.run_available().batches <= 1


def test_row_limit_does_not_split_landings_or_starve_sources(warehouse, land):
    land("games", dict(id="g", name="Chess", stamp=make_stamp(1), late_hours=8))
    land(
        "streams",
        *[
            dict(id=str(n), game_id="g", stamp=make_stamp(1, 4 * (n % 2)))
            for n in range(6)
        ],
    )
    job = MatchGames(warehouse, partitions=2, limit=BatchLimit(rows=2))
    job.advance_clock()
    report = job.run_available()
    assert report.batches >= 3 and report.behind_the_clock == 0
    assert collect_published_rows(job, "matched") == [(False,)] * 3 + [(True,)] * 3


def test_closing_session_reads_only_its_day_partitions(job_of, land):
    job = job_of(StreamerSessions)
    hot_key_rows = [
        dict(user_id="farm", id=str(n), stamp=make_stamp(2), file=make_stamp(2 + n % 2))
        for n in range(1000)
    ]
    land(
        "streams",
        dict(stamp=make_stamp(1)),
        *hot_key_rows,
        dict(user_id="live", stamp=make_stamp(9)),
    )
    with patch.object(
        DayPartitionedTable, "read", autospec=True, side_effect=DayPartitionedTable.read
    ) as read_spy:
        job.run_batch(flush=True)
    assert [sorted(call.args[1]) for call in read_spy.call_args_list] == [
        ["20240102", "20240103"]
    ]
    assert collect_published_rows(job, "user_id", "broadcasts") == [("farm", 1000)]


def test_out_of_order_deliveries_are_reported(job_of, land):
    job = job_of(SnapshotDedupe)
    for day, expected_count in ((9, 0), (1, 1)):
        land("streams", dict(id="s", stamp=make_stamp(day)))
        assert job.run_available().behind_the_clock == expected_count


def test_future_timestamp_does_not_drop_on_time_rows(job_of, land):
    job = job_of(SnapshotDedupe)
    future_row = dict(stamp=make_stamp(30), file=make_stamp(3))
    boundary_row = dict(stamp=make_stamp(1, 8), file=make_stamp(3, 8))
    for row in (future_row, dict(stamp=make_stamp(3, 4)), boundary_row):
        land("streams", row)
        job.run_available()
    assert job.result().count() == 3


def test_open_windows_are_updated_and_batch_replay_is_idempotent(job_of, land):
    job = job_of(GameWindows)
    land("streams", dict(id="a", game_id="g", viewer_count=1, stamp=make_stamp(2, 0)))
    job.run_available()
    assert collect_published_rows(job, "viewer_hours") == [(4,)] * 6

    land(
        "streams",
        dict(
            id="b", game_id="g", viewer_count=2, stamp=make_stamp(1, 23), late_hours=9
        ),
    )
    run_with_commit_failure(job)
    windows = job.result().orderBy("window_start").collect()
    assert windows[0].window_start == datetime(2024, 1, 1)
    assert [row.viewer_hours for row in windows] == [8, 12, 12, 12, 12, 12, 4]


def test_daily_games_are_published_on_day_close_and_never_updated(job_of, land, caplog):
    job = job_of(DailyGamesClose)
    land(
        "games",
        dict(id="g", name="early", stamp=make_stamp(1)),
        dict(id="x", stamp=make_stamp(9), file=make_stamp(2)),
    )
    land("games", dict(id="g", name="in time", stamp=make_stamp(1, 20), late_hours=27))
    job.run_available()
    assert collect_published_rows(job, "name") == []

    job.advance_clock(datetime(2024, 1, 3, 0, 1))
    run_with_commit_failure(job)
    assert collect_published_rows(job, "name") == [("in time",)]

    land("games", dict(id="g", name="too late", stamp=make_stamp(1, 22), late_hours=30))
    job.advance_clock()
    assert job.run_available().too_late == 1
    assert collect_published_rows(job, "name") == [("in time",)]
    assert "games of 20240102: misaligned" in caplog.text


def test_match_games_waits_for_lagging_games_source(job_of, land):
    job = job_of(MatchGames)
    land("games", dict(id="other", stamp=make_stamp(1)))
    land(
        "streams",
        *[dict(id=f"s{day}", game_id="g", stamp=make_stamp(day)) for day in (2, 9)],
    )
    job.run_available()
    land("games", dict(id="g", name="Chess", stamp=make_stamp(2), late_hours=48))
    job.advance_clock()
    run_with_commit_failure(job)
    expected = [("s2", True, "Chess"), ("s9", False, None)]
    assert collect_published_rows(job, "stream_id", "matched", "game_name") == expected


def test_match_games_uses_one_state_key_per_snapshot_and_keeps_first_rows(job_of, land):
    job = job_of(MatchGames)
    land("games", dict(id="g", name="first", stamp=make_stamp(1), arrival=9))
    land(
        "streams",
        *[dict(id=str(n), game_id="g", stamp=make_stamp(1)) for n in range(50)],
    )
    assert run_with_commit_failure(job).most_keys_in_state == 1

    land("games", dict(id="g", name="second", stamp=make_stamp(1), file=make_stamp(2)))
    land(
        "streams",
        dict(id="7", game_id="other", stamp=make_stamp(1), file=make_stamp(2)),
    )
    job.advance_clock()
    job.run_available()
    assert collect_published_rows(job, "game_name") == [("first",)] * 50

    land(
        "streams", dict(id="after the end", stamp=make_stamp(1), file=make_stamp(2, 4))
    )
    assert job.run_available().behind_the_clock == 1
    assert job.result().count() == 50


def test_late_row_merges_sessions_and_large_session_counts_are_exact(job_of, land):
    job = job_of(StreamerSessions)
    stamps = {
        "a": make_stamp(1, 0),
        "b": make_stamp(1, 12),
        "c": make_stamp(1, 18, second=1),
    }
    land(
        "streams",
        *[
            dict(user_id="u", id=stream_id, stamp=stamp)
            for stream_id, stamp in stamps.items()
        ],
    )
    land(
        "streams",
        *[
            dict(user_id="farm", id=str(n), stamp=make_stamp(1, n % 2))
            for n in range(1001)
        ],
    )
    job.run_available()
    land("streams", dict(user_id="u", id="", stamp=make_stamp(1, 6), late_hours=40))
    job.advance_clock()
    run_with_commit_failure(job)
    expected = [("farm", 2, 1001), ("u", 1, 1), ("u", 3, 3)]
    assert collect_published_rows(job, "user_id", "snapshots", "broadcasts") == expected


def test_changes_follow_event_time_not_arrival_order_across_batches(job_of, land):
    job = job_of(BroadcastChanges)
    land(
        "streams",
        dict(id="s", title="a", stamp=make_stamp(1)),
        dict(id="s", title="c", stamp=make_stamp(3)),
    )
    land("streams", dict(id="s", title="b", stamp=make_stamp(2), late_hours=40))
    job.run_available()
    row_beyond_max_gap = dict(id="s", title="e", stamp=make_stamp(7, second=1))
    land("streams", dict(id="s", title=None, stamp=make_stamp(5)), row_beyond_max_gap)
    job.advance_clock()
    run_with_commit_failure(job)
    assert collect_published_rows(job, "old_value", "new_value") == [
        ("a", "b"),
        ("b", "c"),
        ("c", None),
    ]


@pytest.mark.parametrize("open_days", [1, 7])
def test_rows_superseded_by_late_file_are_fully_retracted(
    spark, warehouse, job_of, land, open_days
):
    """The late file falls in the already merged history with one open day, but not with seven."""
    job = job_of(IncrementalLoad)
    job.open_days = open_days
    existing_streamer = dict(
        user_id="u", user_name="stored", last_updated_date="20240301"
    )
    warehouse.streamers_dim.replace(
        made_up.table(spark, "streamers_dim", [existing_streamer])
    )
    land(
        "games",
        dict(id="g", stamp=make_stamp(1)),
        dict(id="off", stamp=make_stamp(9), file=make_stamp(1)),
    )
    land(
        "streams",
        dict(id="s1", user_id="u", user_name="passing", stamp=make_stamp(1), arrival=5),
        dict(id="s2", user_id="ghost", stamp=make_stamp(1), arrival=6),
        *[
            dict(id="s3", user_id="v", user_name="v", stamp=make_stamp(day))
            for day in (2, 3)
        ],
    )
    job.run_available()
    assert {("u", "passing"), ("ghost", None)} <= set(
        collect_published_rows(job, "id", "label")
    )

    land(
        "streams",
        dict(id="s1", user_id="u", stamp=make_stamp(1, 20), late_hours=90),
        dict(
            id="s2",
            user_id="v",
            stamp=make_stamp(1),
            file=make_stamp(1, 20),
            late_hours=90,
        ),
        dict(
            id="s4",
            user_id="bad",
            stamp=make_stamp(1, 20),
            late_hours=90,
            started_at="unknown",
        ),
    )
    run_with_commit_failure(job)
    assert_same_rows(
        warehouse.read("streamers_dim").drop("user_login").collect(),
        [("u", "stored", "20240101"), ("v", "v", "20240103")],
    )
    assert warehouse.read("streams_fct").count() == 5
    for entity, expected in (
        ("games", ("off", "off_day")),
        ("streams", ("s4", "bad_start")),
    ):
        assert job.quarantine(entity).read().select("id", "reasons").collect() == [
            expected
        ]

    version = warehouse.streamers_dim.current_version()
    job.run_available()
    assert warehouse.streamers_dim.current_version() == version


def test_high_volume_days_do_not_trigger_extra_star_schema_rebuilds(spark, warehouse):
    landings_df = made_up.raw(
        spark, "streams", *[dict(stamp=make_stamp(1, hour)) for hour in (0, 4, 8)]
    )
    high_volume_backlog = {
        "raw_streams": spark.range(3_000_000).drop("id").crossJoin(landings_df)
    }
    jobs = [
        IncrementalLoad(warehouse),
        IncrementalLoad(warehouse, limit=BatchLimit(rows=6_000_000)),
        SnapshotDedupe(warehouse),
    ]
    assert [len(split_backlog(high_volume_backlog, job.limit)) for job in jobs] == [
        1,
        2,
        3,
    ]


def test_incremental_load_replay_shuffles_small_fraction_of_input(
    unbroadcast, tmp_path
):
    rows = made_up.make_long_title_streams(2, 300)
    made_up.write_tables(
        tmp_path, {"raw_streams": made_up.raw_rows("streams", *rows, rows[0])}
    )
    warehouse = Warehouse(unbroadcast, str(tmp_path / "warehouse"))
    with metered(unbroadcast) as metrics:
        replay(IncrementalLoad(warehouse, partitions=2), str(tmp_path))
    assert 0 < metrics.shuffled < sum(len(row["title"]) for row in rows) / 4
    titles = warehouse.read("streams_fct").select("title").collect()
    assert_same_rows(titles, [(row["title"],) for row in rows])
