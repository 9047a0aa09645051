"""The five stages of a load, each runnable independently from persisted inputs.

After a failure only the failed stage is rerun, so a failed dimension upsert does not cause facts
to be appended twice. Every stage except the append is also safe to rerun after it has succeeded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from castmart.plans import daily, load
from castmart.plans.checks import MISSING, BadDays, DayCheckResult, DayProblem
from castmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stage:
    """A job that processes days of the ``source`` table; a None result means no day was rejected."""

    source: str
    entity: str
    run: Callable[[Warehouse, Sequence[str]], DayCheckResult | None]


STAGES = {
    "daily-streams": Stage("raw_streams", "streams", daily.build_streams),
    "append-facts": Stage("daily_facts", "streams", load.load_facts),
    "daily-games": Stage("raw_games", "games", daily.build_games),
    "upsert-games": Stage("daily_games", "games", load.load_games),
    "upsert-streamers": Stage("daily_streamers", "streams", load.load_streamers),
}


def run_stage(
    warehouse: Warehouse, name: str, days: Sequence[str] | None = None
) -> DayCheckResult:
    """Run one stage for ``days``, defaulting to every day in its source table.

    If a requested day is missing from the source, raise ``BadDays`` for it before writing
    anything. Days that fail validation are skipped and reported.
    """
    stage = STAGES[name]
    available_days = warehouse.table(stage.source).days()
    days = available_days if days is None else sorted(map(str, days))
    if missing_days := set(days) - set(available_days):
        detail = f"not in {stage.source}"
        raise BadDays(
            DayProblem(day, stage.entity, MISSING, detail) for day in missing_days
        )
    return stage.run(warehouse, days) or DayCheckResult(days, [])
