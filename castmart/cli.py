"""Command line of the warehouse, one command per job that a scheduler or a person starts."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from castmart.plans import (
    catch_up,
    erasure,
    landing,
    load,
    maintenance,
    orphans,
    rollup,
    runs,
    stages,
)
from castmart.plans.checks import BadDays
from castmart.plans.days import day_range, to_date, to_day
from castmart.registry import discover_queries
from castmart.session import build_session
from castmart.sources import dataset
from castmart.sources.warehouse import Warehouse
from castmart.streaming.backlog import BatchLimit
from castmart.streaming.incremental import IncrementalLoad
from castmart.streaming.live import GameWindows, SnapshotDedupe
from castmart.streaming.replay import replay
from castmart.streaming.sessions import StreamerSessions
from castmart.streaming.settled import BroadcastChanges, DailyGamesClose, MatchGames

Args = argparse.Namespace

_STREAMING_JOBS = {
    job.name: job
    for job in (
        *(IncrementalLoad, SnapshotDedupe, GameWindows, StreamerSessions),
        *(DailyGamesClose, MatchGames, BroadcastChanges),
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a day was refused, so that a scheduler alerts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return args.run(args) or 0
    except BadDays as refusal:
        return _print_report(runs.RunReport({}, refusal.problems))


def create(args: Args) -> None:
    """Create the three star tables, empty, unless they exist."""
    _get_warehouse(args).create(args.format)


def land(args: Args) -> None:
    """Stamp the finished extractor runs and land their rows in the raw layer."""
    extract = dataset.read_extracts(_get_spark(), args.extract)
    now = datetime.now(UTC)
    landing.land_runs(
        _get_warehouse(args), *extract, args.sample_one_in, now, only_new=not args.again
    )


def import_flat(args: Args) -> None:
    """Copy a folder of <entity>_<stamp>.parquet files into the raw layer."""
    warehouse = _get_warehouse(args)
    landing.import_flat_files(
        warehouse, args.folder, args.entity, _days(args), args.keep_unknown
    )


def daily(args: Args) -> int:
    """The scheduled load: the UTC day two days back, or a range if both bounds are given."""
    return _print_report(
        runs.run_daily(_get_warehouse(args), args.run_time, args.start, args.end)
    )


def backfill(args: Args) -> int:
    """Load all days of a range or none, replacing their facts. Safe to repeat."""
    return _print_report(
        runs.backfill(_get_warehouse(args), args.start, args.end, args.keep_newer)
    )


def stage(args: Args) -> int:
    """Run one stage of the load alone, such as the one that failed."""
    outcome = stages.run_stage(_get_warehouse(args), args.name, _days(args))
    return _print_report(
        runs.RunReport({args.name: outcome.accepted}, outcome.problems)
    )


def resume(args: Args) -> int:
    """Load every due day that earlier runs of this command have not, picking up after any stop."""
    return _print_report(catch_up.catch_up(_get_warehouse(args), args.through))


def merge(args: Args) -> None:
    """Insert the raw observations that the fact table lacks."""
    _print_daily_stats(
        maintenance.merge_missing_facts(_get_warehouse(args), _days(args))
    )


def repair(args: Args) -> None:
    """Rewrite the fact days that were appended more than once."""
    _print_daily_stats(maintenance.repair_duplicated_days(_get_warehouse(args)))


def compact(args: Args) -> None:
    """Rewrite the fact days that are split into more files than their rows need."""
    _print_daily_stats(
        maintenance.compact_days(_get_warehouse(args), args.rows_per_file)
    )


def fill_keys(args: Args) -> None:
    """Add the games and streamers that facts use but the dimensions lack."""
    warehouse = _get_warehouse(args)
    dimensions = (load.GAMES, load.STREAMERS)
    added = {
        each.table: orphans.fill_missing_keys(warehouse, each).count()
        for each in dimensions
    }
    print(json.dumps(added))


def erase(args: Args) -> int:
    """Remove streamers from all layers. Exits with 1 if failed writes have left files behind."""
    warehouse = _get_warehouse(args)
    _print_daily_stats(
        erasure.erase_streamers(warehouse, _get_spark().read.parquet(args.requests))
    )
    return int(bool(erasure.find_leftover_folders(warehouse)))


def publish(args: Args) -> None:
    """Copy a star schema into a new catalog database."""
    dataset.publish(_get_spark(), args.data, args.database, args.location, args.format)


def summarize(args: Args) -> int:
    """Build the summary per game and day from the facts, or refresh --days of it from raw rows."""
    if args.days:
        return int(
            bool(rollup.refresh_rollup(_get_warehouse(args), _days(args)).problems)
        )
    rollup.build_rollup(_get_warehouse(args))
    return 0


def stream(args: Args) -> None:
    """Run a streaming job over the files that have landed since its last run, or keep it going."""
    job = _STREAMING_JOBS[args.job](
        _get_warehouse(args), limit=BatchLimit(args.batch_hours, args.batch_rows)
    )
    if args.replay:
        replay(job, args.replay, end_feed=False)
    if args.advance_clock:
        job.advance_clock(args.advance_clock)
    print(json.dumps(asdict(job.run_available())))
    if args.every:
        job.start(processingTime=args.every).awaitTermination()


def query(args: Args) -> None:
    """Run a named query on a folder of tables, a warehouse or a database. It changes none."""
    run = discover_queries()[args.name]
    result = run(
        _get_spark(),
        args.data or dataset.database_source(args.database),
        **dict(args.set),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=60)


def queries(args: Args) -> None:
    """List the named queries."""
    for name, run in discover_queries().items():
        print(f"{name}: {inspect.getdoc(run).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="castmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    time = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    days = {"type": _day, "nargs": 2, "metavar": ("START", "END")}

    def command(run: Callable, on_warehouse: bool = True) -> Callable:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        if on_warehouse:
            sub.add_argument("--root", required=True, help="folder of the warehouse")
            sub.add_argument(
                "--database", help="catalog database that holds the star tables"
            )
        return sub.add_argument

    option = command(create)
    option(
        "--format", default="parquet", help="format of catalog tables, such as iceberg"
    )
    option = command(land)
    option("--extract", required=True, help="folder with the three extract tables")
    option("--sample-one-in", type=int, help="land only one streamer in this many")
    option(
        "--again",
        action="store_true",
        help="also replace the snapshots that are stored",
    )
    option = command(import_flat)
    option("entity", choices=["games", "streams"])
    option("folder")
    option("--keep-unknown", action="store_true", help="also copy undeclared columns")
    option("--days", **days)
    option = command(daily)
    option("--run-time", **time)
    option("--start", type=_day)
    option("--end", type=_day)
    option = command(backfill)
    option("start", type=_day)
    option("end", type=_day)
    option(
        "--keep-newer",
        action="store_true",
        help="spare dimension records with a later day",
    )
    option = command(stage)
    option("name", choices=stages.STAGES)
    option("--days", **days)
    option = command(resume)
    option(
        "--through",
        type=_day,
        help="last day to load; by default the UTC day two days back",
    )
    option = command(merge)
    option("--days", **days)
    command(repair)
    option = command(compact)
    option("--rows-per-file", type=int, default=1_000_000)
    command(fill_keys)
    option = command(erase)
    option("--requests", required=True, help="Parquet table with the column user_id")
    option = command(publish, on_warehouse=False)
    option("database")
    option(
        "--data", required=True, help="folder of <table>.parquet, or a warehouse root"
    )
    option("--location", required=True, help="new folder for the database's files")
    option("--format", default="parquet", help="format of its tables, such as iceberg")
    option = command(summarize)
    option("--days", **days)
    option = command(stream)
    option("job", choices=_STREAMING_JOBS)
    option("--every", help='keep running with this trigger, such as "5 minutes"')
    option(
        "--replay",
        metavar="FOLDER",
        help="first fill the empty raw layer from these tables",
    )
    option(
        "--batch-hours",
        type=int,
        default=BatchLimit.hours,
        help="landing time per batch",
    )
    option(
        "--batch-rows",
        type=int,
        default=BatchLimit.rows,
        help="rows per batch of a backlog",
    )
    option(
        "--advance-clock",
        help="declare that nothing more will land before then",
        **time,
    )
    option = command(query, on_warehouse=False)
    option("name", choices=discover_queries(), metavar="name")
    source = (
        commands.choices["query"]
        .add_mutually_exclusive_group(required=True)
        .add_argument
    )
    source("--data", help="folder of <table>.parquet, or a warehouse root")
    source("--database", help="catalog database that holds the tables")
    option(
        "--output",
        help="new folder for the result as Parquet; without it a preview is shown",
    )
    option("--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE")
    command(queries, on_warehouse=False)
    return parser


def _day(text: str) -> str:
    return to_day(to_date(text))


def _parameter(text: str) -> tuple[str, int | datetime]:
    """A query's parameters are whole numbers, days among them, or times."""
    name, value = text.split("=", 1)
    return name, int(value) if value.isdigit() else datetime.fromisoformat(value)


def _days(args: Args) -> list[str] | None:
    return day_range(*args.days) if args.days else None


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(args: Args) -> Warehouse:
    return Warehouse(_get_spark(), args.root, args.database)


def _print_daily_stats(figures: DataFrame) -> None:
    """Print one line for every day; their number follows the calendar."""
    for row in figures.orderBy(*figures.columns[:2]).collect():
        print(json.dumps(row.asDict()))


def _print_report(report: runs.RunReport) -> int:
    print(json.dumps(asdict(report)))
    return int(bool(report.problems))
