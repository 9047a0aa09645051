"""Tests for the timestamp, date, start time and text cleaning column functions."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from castmart.functions import text, times
from tests.made_up import make_dataframe


def evaluate(spark, data_type, function, values):
    df = make_dataframe(spark, f"position int, value {data_type}", enumerate(values))
    return (
        df.orderBy("position").select(function("value")).toArrow().column(0).to_pylist()
    )


def assert_maps(spark, data_type, function, cases):
    assert evaluate(spark, data_type, function, list(cases)) == list(cases.values())


def test_stamps_truncate_to_seconds_even_in_dst_gap(spark):
    cases = {
        datetime(2024, 3, 20, 23, 59, 59, 999999): "20240320_T235959Z",
        datetime(2024, 3, 10, 2, 30): "20240310_T023000Z",
        None: None,
    }
    assert_maps(spark, "timestamp_ntz", times.to_stamp, cases)
    parse_cases = {"20240310_T023000Z": datetime(2024, 3, 10, 2, 30)}
    assert_maps(spark, "string", times.parse_stamp, parse_cases)


def test_stamp_day_returns_text_before_first_underscore(spark):
    cases = {
        "20240101_T040007Z": "20240101",
        "a_b_c": "a",
        "plain": "plain",
        None: None,
    }
    assert_maps(spark, "string", times.stamp_day, cases)


def test_parse_start_preserves_wall_clock_time(spark):
    three_am = datetime(2024, 1, 1, 3)
    cases = {
        "2024-01-01T03:00:00": three_am,
        "2024-01-01T03:00:00Z": three_am,
        "2024-01-01T03:00:00+02:00": three_am,
        "2024-01-01T03:00:00.999999999-05:00": three_am.replace(microsecond=999999),
        "": None,
        None: None,
    }
    assert_maps(spark, "string", times.parse_start, cases)
    assert not any(evaluate(spark, "string", times.is_malformed_start, list(cases)))


def test_detects_malformed_start_times(spark):
    # Synthetic start time strings, deliberately malformed.
    malformed = [
        *("unknown", " ", "1710262800000", "2024-01-01", "2024-01-01 03:00:00"),
        *("2023-02-29T03:00:00", "2024-01-01T24:00:00", "2024-01-01T03:00:60"),
        *("2024-01-01T03:00:00Z\n", " 2024-01-01T03:00:00", "2024-01-01T03:00:00+0200"),
        *(
            "2024-01-01T03:00:00.",
            "2024-01-01T03:00:00.1234567890",
            "0000-01-01T03:00:00",
        ),
    ]
    assert all(evaluate(spark, "string", times.is_malformed_start, malformed))


def test_parse_day_accepts_only_valid_eight_digit_dates(spark):
    invalid = dict.fromkeys(
        ["20230229", "2024-03-01", "2024031", " 20240301", "20240301\n", ""]
    )
    assert_maps(
        spark, "string", times.parse_day, {"20240229": date(2024, 2, 29), **invalid}
    )


def test_weeks_start_on_monday_and_slots_every_four_hours(spark):
    sunday = datetime(2024, 3, 10, 23, 59)
    monday = datetime(2024, 3, 11, 3, 59)
    weeks = {sunday: date(2024, 3, 4), monday: date(2024, 3, 11)}
    assert_maps(spark, "timestamp_ntz", times.week_start, weeks)
    assert_maps(spark, "timestamp_ntz", times.slot_hour, {sunday: 20, monday: 0})


def test_epoch_seconds_round_down_and_ignore_session_time_zone(spark):
    cases = {
        datetime(1970, 1, 1, 0, 0, 1, 900000): 1,
        datetime(1969, 12, 31, 23, 59, 59, 5): -1,
    }
    assert_maps(spark, "timestamp_ntz", times.epoch_seconds, cases)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    round_trip_cases = {dst_gap_time: dst_gap_time}
    assert_maps(
        spark,
        "timestamp_ntz",
        lambda t: times.from_zoned_timestamp(times.to_zoned_timestamp(t)),
        round_trip_cases,
    )


def test_tags_are_cleaned_or_concatenated(spark):
    tag_lists = [None, [], [None], [" Cozy ", "cozy", None, " ", "\tTab", ""]]
    cleaned = [None, [], [], ["cozy", "\ttab"]]
    assert evaluate(spark, "array<string>", text.clean_tags, tag_lists) == cleaned
    concatenated = [None, "", "", " Cozy |cozy| |\tTab|"]
    assert evaluate(spark, "array<string>", text.tags_text, tag_lists) == concatenated


def test_title_words_tokenizes_full_title_in_any_script(spark):
    cases = {
        "RUN run 100% ночь-ネラ 🔥 café": ["run", "100", "ночь", "ネラ", "café"],
        "a_b " * 5000 + "end": ["a", "b", "end"],
        "": [],
        None: None,
    }
    assert_maps(spark, "string", text.title_words, cases)
