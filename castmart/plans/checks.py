"""Validate which days can be loaded before anything is written.

Each check first scans two narrow columns without shuffling rows. Only the days flagged by that
scan are deduplicated, to confirm that an invalid row would survive deduplication. The driver
collects one row per day and finding, so the result scales with days rather than data volume.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from castmart.functions.times import is_malformed_start, stamp_day
from castmart.plans.transform import (
    deduplicate_games,
    deduplicate_streams,
    filter_by_days,
)

log = logging.getLogger(__name__)

MISSING = "missing"
MISALIGNED = "misaligned"
MALFORMED_START = "malformed_start"


@dataclass(frozen=True, order=True)
class DayProblem:
    """A validation failure that prevents one day of games or streams from loading."""

    day: str
    entity: str
    reason: str
    detail: str

    def __str__(self) -> str:
        return f"{self.entity} of {self.day}: {self.reason} ({self.detail})"


@dataclass(frozen=True)
class DayCheckResult:
    """The accepted days in ascending order, and the problems found in the rejected days."""

    accepted: list[str]
    problems: list[DayProblem]

    def without(self, problems: Sequence[DayProblem]) -> DayCheckResult:
        """Return a new result with ``problems`` added and their days no longer accepted."""
        rejected_days = {problem.day for problem in problems}
        return DayCheckResult(
            [d for d in self.accepted if d not in rejected_days],
            [*self.problems, *problems],
        )


class BadDays(ValueError):
    """Raised by all-or-nothing load jobs when any day fails validation."""

    def __init__(self, problems: Iterable[DayProblem]):
        self.problems = sorted(problems)
        super().__init__("; ".join(map(str, self.problems)))


def check_games(
    raw_games: DataFrame, expected: Sequence[str] | None = None
) -> DayCheckResult:
    """Reject missing expected days and days with a deduplicated game timestamped on another day.

    A misaligned row is harmless if a later row for the same game supersedes it.
    """
    stamp_days_by_date = collect_stamp_days(raw_games)
    if flagged_days := [
        day for day, stamp_days in stamp_days_by_date.items() if stamp_days != {day}
    ]:
        stamp_days_by_date |= collect_stamp_days(
            deduplicate_games(filter_by_days(raw_games, flagged_days))
        )
    return check_alignment("games", stamp_days_by_date, expected)


def check_streams(
    raw_streams: DataFrame, expected: Sequence[str] | None = None
) -> DayCheckResult:
    """Reject missing expected days and days with any stream row timestamped on another day."""
    return check_alignment("streams", collect_stamp_days(raw_streams), expected)


def find_malformed_starts(
    facts: DataFrame, day_col: str = "snapshot_date"
) -> list[DayProblem]:
    """Return a problem for each day whose deduplicated rows contain a malformed start time."""
    return _log_problems(
        DayProblem(
            day, "streams", MALFORMED_START, f"{row_count} rows, such as {example!r}"
        )
        for day, row_count, example in _count_malformed_per_day(
            facts, day_col
        ).collect()
    )


def find_malformed_raw_starts(raw_streams: DataFrame) -> list[DayProblem]:
    """Run ``find_malformed_starts`` on the rows of ``raw_streams`` that survive deduplication."""
    flagged_days = [
        row[0]
        for row in _count_malformed_per_day(raw_streams, "process_date").collect()
    ]
    if not flagged_days:
        return []
    return find_malformed_starts(
        deduplicate_streams(filter_by_days(raw_streams, flagged_days)), "process_date"
    )


def collect_stamp_days(df: DataFrame) -> dict[str, set[str | None]]:
    """Map each process date to the distinct days of its snapshot timestamps, including null."""
    stamp_days_by_date = defaultdict(set)
    day_pairs = df.select("process_date", stamp_day("snapshot_datetime")).distinct()
    for process_date, snapshot_day in day_pairs.collect():
        stamp_days_by_date[process_date].add(snapshot_day)
    return dict(stamp_days_by_date)


def check_alignment(
    entity: str,
    stamp_days_by_date: dict[str, set[str | None]],
    expected: Sequence[str] | None = None,
) -> DayCheckResult:
    """Accept each day in a ``collect_stamp_days`` result whose timestamps all fall on that day."""
    missing_days = set(expected or ()) - set(stamp_days_by_date)
    problems = [DayProblem(day, entity, MISSING, "no raw rows") for day in missing_days]
    for day, stamp_days in stamp_days_by_date.items():
        if stamp_days != {day}:
            detail = f"stamp days found: {', '.join(sorted(map(str, stamp_days)))}"
            problems.append(DayProblem(day, entity, MISALIGNED, detail))
    return DayCheckResult(sorted(stamp_days_by_date), []).without(
        _log_problems(problems)
    )


def _count_malformed_per_day(df: DataFrame, day_col: str) -> DataFrame:
    malformed = df.filter(is_malformed_start("started_at"))
    return malformed.groupBy(day_col).agg(count("*"), F.min("started_at"))


def _log_problems(problems: Iterable[DayProblem]) -> list[DayProblem]:
    sorted_problems = sorted(problems)
    for problem in sorted_problems:
        log.warning("refusing %s", problem)
    return sorted_problems
