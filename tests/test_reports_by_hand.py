"""Test each report on small synthetic inputs against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from castmart.analytics import queries
from tests.compare import assert_same_rows
from tests.made_up import fact

MONDAY, WEEK = date(2024, 1, 1), timedelta(days=7)


def make_datetime(day: int, hour: int = 0, second: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, 0, second)


def seen(stream_id, snapshot_time, viewers=None, game=None, user=None, **extra_columns):
    return fact(
        stream_id,
        snapshot_time,
        viewer_count=viewers,
        game_id=game,
        user_id=user,
        **extra_columns,
    )


def test_game_average_includes_snapshots_where_game_is_absent(answer):
    facts = [
        seen("a", make_datetime(1), 10, "g", "u"),
        seen("b", make_datetime(1), 5, "g", "u"),
        seen("a", make_datetime(1, 4), None, "g"),
    ]
    facts += [
        seen("c", make_datetime(1, 8), 3, ""),
        seen(None, make_datetime(1, 12), 99, "g"),
    ]
    games = [dict(game_id="g", name="Chess")]
    assert_same_rows(
        answer(queries.game_daily_audience, streams_fct=facts * 2, games_dim=games),
        [
            (20240101, "g", "Chess", 1, 2, 60, 15, 5.0),
            (20240101, "", None, 0, 1, 12, 3, 1.0),
        ],
    )


def test_previous_rank_can_be_outside_top_ten(answer):
    facts = [seen(f"s{n}", make_datetime(1), 5, f"g{n:02d}") for n in range(12)]
    facts += [
        seen("s11", make_datetime(9), 0, "g11"),
        seen("x", make_datetime(9), None, "new"),
    ]
    top_games = answer(queries.top_games_per_snapshot, streams_fct=facts)
    assert_same_rows(
        top_games,
        [
            *[
                (make_datetime(1), n + 1, f"g{n:02d}", None, 5, 1, 1 / 12, None)
                for n in range(10)
            ],
            (make_datetime(9), 1, "g11", None, 0, 1, None, 12),
            (make_datetime(9), 2, "new", None, 0, 1, None, None),
        ],
    )


def test_trends_adjust_for_missing_snapshots_and_skip_missing_weeks(answer):
    facts = [
        seen("a", make_datetime(1), 10, "g"),
        seen("a", make_datetime(7, 20), 10, "g"),
        seen("b", make_datetime(1), 4, "old"),
    ]
    facts += [
        seen("c", make_datetime(8), 15, "g"),
        seen("d", make_datetime(8), 1, "new"),
        seen("e", make_datetime(22), 7, "g"),
    ]
    assert_same_rows(
        answer(queries.game_weekly_trends, streams_fct=facts),
        [
            (MONDAY + WEEK, "g", 15.0, 10.0, 1.5, "both"),
            (MONDAY + WEEK, "old", 0.0, 2.0, 0.0, "gone"),
            (MONDAY + WEEK, "new", 1.0, 0.0, None, "new"),
        ],
    )


def test_percentiles_interpolate_and_retain_duplicate_values(answer):
    facts = [
        seen(str(n), make_datetime(1, 7), count, "g")
        for n, count in enumerate([0, 10, 10, 110, None])
    ]
    assert_same_rows(
        answer(
            queries.game_slot_percentiles,
            streams_fct=[*facts, seen("x", make_datetime(1, 8), 3, "g")],
        ),
        [("g", 4, 4, 32.5, 10.0, 80.0, 107.0), ("g", 8, 1, 3.0, 3.0, 3.0, 3.0)],
    )


def test_gini_is_exactly_zero_for_equal_weights(answer):
    weights_by_game = {"even": [7, 7, 7, 7], "steep": [0, 1, 9], "unwatched": [0, -5]}
    facts = [
        seen(f"{game}{n}", make_datetime(1), weight, game, f"u{n}")
        for game, weights in weights_by_game.items()
        for n, weight in enumerate(weights)
    ]
    result = sorted(answer(queries.game_audience_concentration, streams_fct=facts))
    assert_same_rows(
        result, [("even", 4, "u0", 0.25, 2, 0.0), ("steep", 3, "u2", 0.9, 1, 0.6)]
    )
    assert result[0].gini == 0


def test_rolling_average_excludes_snapshot_exactly_24_hours_old(answer):
    facts = [
        seen("a", make_datetime(1), 10),
        seen("b", make_datetime(1), 20),
        seen("a", make_datetime(1, 4), 2),
    ]
    facts += [seen("b", make_datetime(2), 6), seen("c", make_datetime(2))]
    assert_same_rows(
        answer(queries.audience_timeline, streams_fct=facts),
        [
            (make_datetime(1), 2, 30, None, None, 30.0),
            (make_datetime(1, 4), 1, 2, 0, 1, 16.0),
            (make_datetime(2), 2, 6, 2, 1, 4.0),
        ],
    )


def test_cube_distinguishes_subtotals_from_null_values(answer):
    facts = [
        seen("a", make_datetime(7, 5), 1, user="u", language="EN"),
        seen("b", make_datetime(7, 6), 2, user="u", language=""),
    ]
    cube = answer(queries.audience_cube, streams_fct=facts)
    assert len(cube) == 24
    assert_same_rows(
        [row for row in cube if row.totalled in (0, 15)],
        [
            (0, "en", None, 7, 4, 1, 1, 4),
            (0, None, None, 7, 4, 1, 1, 8),
            (15, *[None] * 4, 2, 1, 12),
        ],
    )


def test_broadcast_summary_uses_latest_values_including_nulls(answer):
    start = make_datetime(1, 19) + timedelta(milliseconds=900)
    facts = [
        seen("s", make_datetime(1, 20), 4, "9", "u", title="first", started_at=start),
        seen("s", make_datetime(2, 8), 1, "10", "u", title="second"),
        *[seen("s", make_datetime(2, hour), None, "") for hour in (12, 16)],
    ]
    assert answer(queries.broadcast_summary, streams_fct=facts) == [
        (
            "s",
            None,
            start,
            make_datetime(1, 20),
            make_datetime(2, 16),
            4,
            21 * 3600,
            4,
            2.5,
            "10",
            None,
        )
    ]


def test_returning_to_a_game_starts_a_new_segment(answer):
    games = ["a", "a", None, None, "", "a"]
    facts = [
        seen("s", make_datetime(1 + n), n or None, game) for n, game in enumerate(games)
    ]
    assert sorted(answer(queries.broadcast_game_segments, streams_fct=facts)) == [
        ("s", 1, "a", make_datetime(1), make_datetime(2), 2, None, 1),
        ("s", 2, None, make_datetime(3), make_datetime(4), 2, 2, 3),
        ("s", 3, "", make_datetime(5), make_datetime(5), 1, 4, 4),
        ("s", 4, "a", make_datetime(6), make_datetime(6), 1, 5, 5),
    ]


def test_null_game_does_not_count_as_switch(answer):
    snapshots = [("a", 10), ("b", 5), ("a", None), ("b", 7), (None, 1), ("c", 1)]
    facts = [
        seen("s", make_datetime(1 + n), viewers, game)
        for n, (game, viewers) in enumerate(snapshots)
    ]
    assert_same_rows(
        answer(queries.game_switch_flows, streams_fct=facts),
        [("a", "b", 2, 1, 10, 5, 0.5), ("b", "a", 1, 1, 0, 0, None)],
    )


def test_leaderboard_breaks_ties_lexicographically_and_keeps_top_100(answer):
    facts = [
        seen(str(n), make_datetime(7), 1, user=str(n), language="eN")
        for n in range(101)
    ]
    facts += [
        seen("x", make_datetime(8), user="7", language=""),
        seen("y", make_datetime(8), user="7"),
    ]
    streamers = [dict(user_id="7", user_name="Seven")]
    leaderboard = answer(
        queries.streamer_weekly_leaderboard, streams_fct=facts, streamers_dim=streamers
    )
    *first_week, second_week = sorted(
        leaderboard, key=lambda row: (row.week_start, row.place)
    )
    assert [row.user_id for row in first_week[:4]] == ["0", "1", "10", "100"]
    assert first_week[-1] == (MONDAY, "en", 100, "98", None, 4, 1, 1)
    assert second_week == (MONDAY + WEEK, None, 1, "7", "Seven", 0, None, 2)


def test_streamer_is_continuing_after_seven_days_and_returning_after_eight(answer):
    facts = [
        seen(user, make_datetime(day), user=user)
        for user, day in zip("aabb", (1, 8, 1, 9))
    ]
    daily_rows = sorted(answer(queries.active_streamers_daily, streams_fct=facts))
    inactive_days = [(0, 2, 0, 0, 0)] * 6
    assert [row[1:] for row in daily_rows] == [
        (2, 2, 2, 0, 0),
        *inactive_days,
        (1, 1, 0, 1, 0),
        (1, 2, 0, 0, 1),
    ]


def test_cohorts_include_empty_weeks_and_returning_streamers(answer):
    facts = [
        seen(user, make_datetime(day), user=user)
        for user, day in zip("aabc", (1, 15, 7, 21))
    ]
    assert sorted(answer(queries.streamer_retention_cohorts, streams_fct=facts)) == [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 1, 2, 0, 0.0),
        (MONDAY, 2, 2, 1, 0.5),
        (MONDAY + 2 * WEEK, 0, 1, 1, 1.0),
    ]


def test_streak_continues_across_day_with_no_loaded_data(answer):
    facts = [seen("a", make_datetime(day), user="a") for day in (1, 3, 5, 6)] + [
        seen("b", make_datetime(4), user="b")
    ]
    assert sorted(answer(queries.streamer_streaks, streams_fct=facts)) == [
        ("a", 4, 2, 2, 20240101, 20240103, 2),
        ("b", 1, 1, 1, 20240104, 20240104, 0),
    ]


def test_spike_lookback_window_is_exactly_168_hours(answer):
    users = {"edge": (0, 50), "a second late": (1, 50), "too small": (0, 49)}
    facts = [
        seen(user, make_datetime(day), 10, user=user)
        for user in users
        for day in range(1, 6)
    ]
    facts += [
        seen(user, make_datetime(8, 0, offset_seconds), count, user=user)
        for user, (offset_seconds, count) in users.items()
    ]
    assert answer(queries.audience_spikes, streams_fct=facts) == [
        ("edge", make_datetime(8), "edge", 50, 5, 10),
    ]


def test_tag_reach_deduplicates_tags_and_divides_by_total_audience(answer):
    facts = [
        seen("a", make_datetime(1), 1, user="u", tags=[" Go", "go ", "", None, "\tgo"]),
        seen("b", make_datetime(2), 3),
    ]
    facts.append(seen("c", make_datetime(8), 0, tags=["go"]))
    assert_same_rows(
        answer(queries.tag_weekly_reach, streams_fct=facts * 2),
        [
            (MONDAY, "go", 1, 1, 4, 0.25),
            (MONDAY, "\tgo", 1, 1, 4, 0.25),
            (MONDAY + WEEK, "go", 1, 0, 0, None),
        ],
    )


def test_keywords_are_counted_per_broadcast_not_per_title(answer):
    titles = [
        ("a", "g", "Boss run x"),
        ("a", "g", "BOSS once once"),
        ("b", "g", "boss-run x"),
        ("b", "h", "run"),
    ]
    facts = [
        seen(stream_id, make_datetime(1 + n), game=game, title=title)
        for n, (stream_id, game, title) in enumerate(titles)
    ]
    assert_same_rows(
        answer(queries.title_keywords_by_game, streams_fct=facts),
        [("g", 1, "boss", 2, 2, 2.0), ("g", 2, "run", 2, 3, 4 / 3)],
    )


def test_tag_sets_use_latest_non_null_tags_per_broadcast(answer):
    tags_by_stream = {
        "a": [["X", "y"], None],
        "b": [["z"], ["y ", "x"]],
        "c": [["x", "y"], ["x"]],
        "d": [None],
    }
    facts = [
        seen(stream_id, make_datetime(1 + n), tags=tags)
        for stream_id, history in tags_by_stream.items()
        for n, tags in enumerate(history)
    ]
    assert_same_rows(
        answer(queries.frequent_tag_sets, streams_fct=facts),
        [("x|y", 2, 2, 0.5, 4 / 3)],
    )


def test_shared_logins_link_accounts_transitively(answer):
    user_logins = [
        ("9", "Ash"),
        ("10", "ash"),
        ("10", "bo"),
        ("10", "own"),
        ("8", "ash "),
        ("7", ""),
        ("6", ""),
    ]
    raw_streams = [dict(user_id=user, user_login=login) for user, login in user_logins]
    streamers = [dict(user_id="5", user_login="BO")]
    assert_same_rows(
        answer(
            queries.login_handover_groups,
            raw_streams=raw_streams,
            streamers_dim=streamers,
        ),
        [("10", "10", 3, 3, 2), ("9", "10", 3, 1, 1), ("5", "10", 3, 1, 1)],
    )


def test_profiles_include_inactive_and_unknown_streamers(answer):
    facts = [
        seen("a", make_datetime(1), 1, "9", "u"),
        seen("a", make_datetime(2), 2, "10", "u"),
    ]
    facts += [seen("b", make_datetime(day), None, "", "u") for day in (3, 4)] + [
        seen(None, make_datetime(5), 9, "9", "v"),
    ]
    tables = dict(
        streams_fct=facts * 2,
        games_dim=[dict(game_id="10", name="Chess"), dict(name="no key")],
        streamers_dim=[dict(user_id="idle", user_login="i"), dict(user_login="no key")],
    )
    assert_same_rows(
        answer(queries.catalog_streamer_profiles, **tables),
        [
            ("u", None, None, 2, 12, make_datetime(4), "10", "Chess"),
            ("idle", "i", None, 0, 0, None, None, None),
        ],
    )
