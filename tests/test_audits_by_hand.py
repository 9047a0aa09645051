"""Test each audit and preview on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from datetime import datetime

from castmart.plans import queries as plans
from castmart.quality import queries
from tests.compare import assert_same_rows
from tests.made_up import fact, raw_rows


def make_stamp(day: int, hour: int = 0) -> str:
    return f"202401{day:02d}_T{hour:02d}0000Z"


def games(*rows):
    return {"raw_games": raw_rows("games", *rows)}


def streams(*rows):
    return {"raw_streams": raw_rows("streams", *rows)}


def test_day_mismatch_is_allowed_for_superseded_games_but_never_for_streams(answer):
    rows = [dict(id="a", stamp=make_stamp(1), file=make_stamp(2))] * 2 + [
        dict(id="a", stamp=make_stamp(2))
    ]
    assert sorted(
        answer(queries.check_day_alignment, **games(*rows), **streams(*rows))
    ) == [
        ("games", "20240102", "20240101", 2, 0, True),
        ("games", "20240102", "20240102", 1, 1, True),
        ("streams", "20240102", "20240101", 2, 1, False),
        ("streams", "20240102", "20240102", 1, 1, False),
    ]


def test_reports_missing_days_missing_slots_and_unpaired_snapshots(answer):
    tables = games(
        dict(stamp=make_stamp(1, 3)), dict(stamp=make_stamp(1, 8))
    ) | streams(
        dict(stamp=make_stamp(9), file=make_stamp(1, 3)),
        *[dict(stamp=make_stamp(3, 20))] * 2,
    )
    missing_day = (0, 0, 0, "00,04,08,12,16,20", True)
    assert sorted(answer(queries.find_missing_snapshots, **tables)) == [
        ("games", "20240101", 2, 2, 1, "04,12,16,20", False),
        ("games", "20240102", *missing_day),
        ("games", "20240103", *missing_day),
        ("streams", "20240101", 1, 1, 0, "04,08,12,16,20", False),
        ("streams", "20240102", *missing_day),
        ("streams", "20240103", 1, 2, 1, "00,04,08,12,16", False),
    ]


def test_detects_truncated_file_and_ignores_noise_in_small_counts(answer):
    def make_file_rows(*sizes):
        return [
            dict(id=str(n), stamp=make_stamp(day))
            for day, size in enumerate(sizes, 1)
            for n in range(size)
        ]

    tables = streams(*make_file_rows(100, 20, 110, 90, 40, 60)) | games(
        *make_file_rows(9, 8, 10, 9, 3, 9)
    )
    result = answer(queries.find_truncated_snapshots, **tables)
    assert [row[:5] for row in result if row.truncated] == [
        ("streams", "20240105", f"streams_{make_stamp(5)}.parquet", 40, 95.0)
    ]


def test_file_landing_exactly_at_load_time_is_late(answer):
    on_time = dict(stamp=make_stamp(1), late_hours=47)
    late = dict(stamp=make_stamp(1, 4), late_hours=44)
    tables = games(on_time | dict(id="a"), late | dict(id="a"), late | dict(id="b"))
    tables |= streams(on_time, late | dict(stamp=make_stamp(1), file=make_stamp(1, 4)))
    assert sorted(answer(queries.late_file_impact, **tables)) == [
        ("games", "20240101", 1, 2, 1, 1, True),
        ("streams", "20240101", 1, 1, 0, 0, False),
    ]


def test_profile_distinguishes_null_empty_and_blank_values(answer):
    values = zip(
        [None, "", " ", "a", "A"], [[], ["x", "y"], ["y", "x"], ["x", "y"], [None]]
    )
    tables = streams(
        *[dict(stamp=make_stamp(1), title=title, tags=tags) for title, tags in values]
    )
    profiles = {
        row.column_name: row[2:] for row in answer(queries.profile_raw_files, **tables)
    }
    assert len(profiles) == 11
    assert profiles["title"] == (5, 1, 1, 4, False) and profiles["tags"] == (
        5,
        0,
        1,
        4,
        False,
    )
    assert profiles["is_mature"] == (5, 5, 0, 0, True)


def test_duplicate_report_distinguishes_null_from_empty(answer):
    tables = streams(
        dict(stamp=make_stamp(1), title="", user_id="u"),
        *[
            dict(stamp=make_stamp(1), user_id="u", viewer_count=count)
            for count in (9, 4)
        ],
        *[dict(id="same", stamp=make_stamp(1))] * 2,
        dict(id="same", stamp=make_stamp(1), file=make_stamp(2)),
    )
    assert_same_rows(
        answer(queries.explain_raw_duplicates, **tables),
        [
            ("20240101", None, make_stamp(1), 3, 1, None, 4, 9, "title,viewer_count"),
            ("20240101", "same", make_stamp(1), 2, 4, None, None, None, ""),
        ],
    )


def test_rejected_day_has_no_stored_start_time_shifts(answer):
    offset_rows = [
        dict(id="s", stamp=make_stamp(day), started_at="2024-01-01T01:00:00+02:00")
        for day in (1, 2, 3)
    ]
    invalid_rows = [
        dict(stamp=make_stamp(2), started_at="soon"),
        dict(stamp=make_stamp(9), file=make_stamp(3)),
    ]
    result = answer(queries.audit_start_times, **streams(*offset_rows, *invalid_rows))
    assert sorted(row for row in result if row.form == "offset") == [
        ("20240101", "offset", 1, True, 1, 120, 1, 0),
        ("20240102", "offset", 1, False, 0, None, 0, 0),
        ("20240103", "offset", 1, False, 0, None, 0, 0),
    ]


def test_value_is_hidden_only_if_neither_stored_nor_loaded_later(answer):
    first_day_rows = [
        dict(id=game, name=name, stamp=make_stamp(1, hour))
        for game in ("lost", "stored", "loaded later", "refused later")
        for name, hour in (("Chess", 0), (None, 4))
    ]
    tables = games(
        *first_day_rows,
        dict(id="loaded later", name="Chess", stamp=make_stamp(2)),
        dict(id="refused later", name="Chess", stamp=make_stamp(3)),
        *[
            dict(id="refused", name="Go", stamp=make_stamp(3)),
            dict(id="refused", stamp=make_stamp(9), file=make_stamp(3)),
        ],
    )
    dim_rows = [
        dict(game_id="stored", name="Chess"),
        dict(game_id="lost", name="Draughts"),
    ]
    assert sorted(
        answer(queries.find_hidden_dimension_values, games_dim=dim_rows, **tables)
    ) == [
        ("games_dim", "lost", "20240101", "name", "Chess"),
        ("games_dim", "refused later", "20240101", "name", "Chess"),
    ]


def test_reconciliation_matches_null_ids_and_first_raw_row(answer):
    raw_values = [
        (None, 1),
        ("first", 1),
        ("first", 2),
        ("altered", 1),
        ("unloaded", 1),
    ]
    tables = streams(
        *[
            dict(id=key, viewer_count=count, stamp=make_stamp(1))
            for key, count in raw_values
        ]
    )
    fact_values = [
        (None, 1),
        (None, 1),
        ("first", 1),
        ("altered", None),
        ("unexplained", 1),
    ]
    facts = [
        fact(key, datetime(2024, 1, 1), viewer_count=count)
        for key, count in fact_values
    ]
    assert answer(queries.reconcile_raw_with_facts, streams_fct=facts, **tables) == [
        (datetime(2024, 1, 1), 2, 1, 1, 1, 1)
    ]


def test_null_and_empty_keys_are_not_orphans(answer):
    facts = [
        fact(None, datetime(2024, 1, 1), game_id="g ", user_id="", viewer_count=2),
        fact("s", datetime(2024, 1, 3), game_id="g "),
        fact("t", datetime(2024, 1, 3), game_id="g"),
    ]
    result = answer(
        queries.find_orphan_fact_keys,
        streams_fct=facts * 2,
        games_dim=[dict(game_id="g")],
    )
    assert result == [("games_dim", "g ", 2, 2, 20240101, 20240103)]


def test_dimension_preview_reports_each_action(answer):
    incoming_names = {None: "", "same": None, "new": "Go"}
    tables = games(
        *[
            dict(id=key, name=name, stamp=make_stamp(2))
            for key, name in incoming_names.items()
        ]
    )
    days = {None: "20240103", "same": "20240102", "absent": "20240109"}
    dim_rows = [
        dict(game_id=key, name="old", last_updated_date=day)
        for key, day in days.items()
    ]
    assert_same_rows(
        answer(plans.preview_dimension_changes, games_dim=dim_rows, **tables),
        [
            (None, "update", "old", "", None, None, True),
            ("same", "same", "old", "old", None, None, False),
            ("new", "insert", None, "Go", None, None, False),
            ("absent", "absent", "old", "old", None, None, False),
        ],
    )


def test_load_plan_includes_only_files_landed_before_request(answer):
    rows = [dict(stamp=make_stamp(1)), dict(stamp=make_stamp(2), late_hours=24)]
    bounds = [
        (None, "junk"),
        ("20240102", "20240102"),
        ("20240230", "20240301"),
        ("20240102", "20240101"),
    ]
    requests = [
        dict(
            request_id=n,
            requested_at=datetime(2024, 1, 3),
            start_date=start,
            end_date=end,
        )
        for n, (start, end) in enumerate(bounds)
    ]
    result = answer(
        plans.plan_load_requests,
        load_requests=requests,
        **games(*rows),
        **streams(*rows),
    )
    assert sorted(result) == [
        (0, "20240101", "ready", 1, 1),
        (1, "20240102", "missing", 0, 0),
        (2, None, "bad_bounds", None, None),
        (3, None, "reversed", None, None),
    ]
