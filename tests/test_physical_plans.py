"""Test the physical plan properties required for scalability."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from castmart.analytics import audience, broadcasts, games, labels, streamers
from castmart.plans import transform
from castmart.sources.dataset import read_facts, read_table
from castmart.sources.tables import ExternalDayTable


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def test_date_filter_is_pushed_down_to_scan(spark, hostile_dir):
    raw_table = ExternalDayTable(
        read_table(spark, hostile_dir, "raw_games"), "process_date"
    )
    plan = get_physical_plan(transform.daily_games(raw_table.read(["20240229"])))
    assert re.search(r"PushedFilters: .*EqualTo\(process_date,20240229\)", plan)


def test_deduplication_runs_before_each_shuffle_and_prunes_title_column(
    spark, hostile_dir
):
    deduplicated_df = transform.deduplicate_streams(
        read_table(spark, hostile_dir, "raw_streams")
    )
    plan = get_physical_plan(transform.daily_streamers(deduplicated_df))
    assert plan.count("row_number(), 1, Partial") == plan.count("hashpartitioning") == 2
    assert "title" not in plan


@pytest.mark.parametrize(
    "report",
    [
        *(
            audience.timeline,
            audience.cube,
            broadcasts.game_segments,
            broadcasts.switch_flows,
        ),
        *(games.weekly_trends, games.slot_percentiles, games.audience_concentration),
        *(streamers.active_daily, streamers.retention_cohorts, streamers.streaks),
        labels.tag_weekly_reach,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_title_column(
    unbroadcast, hostile_dir, report
):
    plan = get_physical_plan(report(read_facts(unbroadcast, hostile_dir)))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop|title", plan)
