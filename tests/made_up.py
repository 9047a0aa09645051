"""Synthetic test data. All ids, names and titles are fictional; invalid values are intentional."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from castmart import schemas

Rows = Iterable[Mapping[str, object]]

_STAMP_FORMAT = "%Y%m%d_T%H%M%SZ"


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.SCHEMAS_BY_TABLE[name])
    )


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Return the result of ``arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        arrow_table(name, rows), schemas.SCHEMAS_BY_TABLE[name]
    )


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame from tuples and a DDL schema like ``"id string, n long"``."""
    schema = spark.createDataFrame([], schema_ddl).schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw(spark: SparkSession, entity: str, *rows: Mapping[str, object]) -> DataFrame:
    """Return the result of ``raw_rows`` as a Spark DataFrame."""
    return table(spark, f"raw_{entity}", raw_rows(entity, *rows))


def raw_rows(entity: str, *rows: Mapping[str, object]) -> list[dict[str, object]]:
    """Build raw rows in arrival order, deriving default file metadata from each row's ``stamp``."""

    def add_metadata(arrival: int, row: Mapping[str, object]) -> dict[str, object]:
        stamp = row["stamp"]
        file_stamp = row.get("file", stamp)
        delay = timedelta(hours=row.get("late_hours", 0))
        return {
            "arrival": arrival,
            "snapshot_datetime": stamp,
            "file_name": f"{entity}_{file_stamp}.parquet",
            "process_date": file_stamp[:8],
            "landed_at": datetime.strptime(file_stamp, _STAMP_FORMAT) + delay,
            **row,
        }

    return list(itertools.starmap(add_metadata, enumerate(rows, 1)))


def make_long_title_streams(num_days: int, num_streams: int) -> list[dict[str, object]]:
    """Generate input for ``raw``: daily snapshots of streams with random 4,000-character titles."""
    rng = random.Random(1)
    stamps = [f"202401{day + 1:02d}_T000000Z" for day in range(num_days)]
    return [
        dict(id=f"s{n}", user_id=f"u{n}", title=rng.randbytes(2000).hex(), stamp=stamp)
        for stamp in stamps
        for n in range(num_streams)
    ]


def fact(stream_id: str | None, seen: datetime, **values: object) -> dict[str, object]:
    """Build a fact row with ``seen`` as its snapshot time."""
    day = int(seen.strftime("%Y%m%d"))
    return {
        "stream_id": stream_id,
        "snapshot_datetime": seen,
        "snapshot_date": day,
        **values,
    }


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> None:
    """Write every table as ``<name>.parquet``; any missing from ``tables`` is written empty."""
    for name in schemas.SCHEMAS_BY_TABLE:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with few keys, so duplicates, ties, nulls and boundary values are common."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "raw_games": _generate_raw_rows(rng, "games"),
        "raw_streams": _generate_raw_rows(rng, "streams"),
        "streams_fct": _generate_fact_rows(rng),
        "load_requests": _generate_requests(rng),
        **_generate_extracts(rng),
        **_generate_dimensions(rng),
        "erasure_requests": [
            {"user_id": user} for user in (None, "", "7", "7", " 4", "09", "16")
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    GOOD_STARTS = (
        *(
            None,
            "",
            "2024-02-18T03:00:00",
            "2024-02-18T03:00:00Z",
            "2024-03-10T02:30:00-05:00",
        ),
        *("2024-02-29T23:59:59.999999999+02:00", "2024-02-18T03:00:00.5"),
    )
    BAD_STARTS = (
        *(
            "unknown",
            "2024-02-30T03:00:00",
            "2024-02-18 03:00:00",
            "2024-02-18T24:00:00",
            " ",
        ),
        *("2024-02-18T03:00:00Z\n", "2024-02-18", "2024-02-18T03:00:00.1234567890"),
    )
    WORDS = (
        "run",
        "Run",
        "boss",
        "café",
        "café",
        "ночь",
        "ネラ",
        "𠀀𠀁",
        "a",
        "100%",
        "🔥",
    )
    TAGS = (
        "Chill",
        "chill ",
        " CHILL",
        "Ranked",
        "Löw",
        "retro",
        "\tretro",
        "7",
        "",
        " ",
        None,
    )

    def key(self, num_values: int) -> str | None:
        """Return a skewed random key; one hot key accounts for about a third of all rows."""
        return self.choices(
            [None, "", "7", str(self.randrange(num_values) ** 2)], [1, 1, 7, 12]
        )[0]

    def text(self, stem: str) -> str | None:
        return self.choice([None, "", stem, stem, stem.upper(), f"{stem} ", f"{stem}2"])

    def game(self) -> dict:
        return {
            "id": self.key(12),
            "name": self.text("name"),
            "box_art_url": self.text("art"),
        }

    def stream(self) -> dict:
        login = self.choice(
            [None, "", *[f"{s}{self.randrange(2000)}" for s in ("log", "LOG")]]
        )
        tags = self.choices(self.TAGS, k=self.randrange(5))
        title = self.choice([" ", "\n", "-"]).join(
            self.choices(self.WORDS, k=self.randrange(4))
        )
        return {
            "id": self.key(8),
            "user_id": self.key(40),
            "user_login": login,
            "user_name": self.text("name"),
            "game_id": self.key(30),
            "viewer_count": self.choice(
                [None, -3, 0, 0, 1, 5, 10, 10, 10, 12, 50, 60, 400]
            ),
            "title": self.choice([None, title, title, title]),
            "started_at": self.choice(self.GOOD_STARTS),
            "language": self.choice([None, "", "en", "en", "EN", "en ", "de"]),
            "tags": self.choice([None, tags, tags, tags]),
            "is_mature": self.choice([None, True, False]),
        }

    def moments(
        self, start: datetime, num_days: int, skipped: Iterable[int]
    ) -> list[datetime]:
        """Return snapshot times on a two-hour grid, so gaps often equal a threshold exactly."""
        return [
            start + timedelta(days=day, hours=hour, seconds=self.choice([0, 0, 0, 1]))
            for day in sorted(set(range(num_days)) - set(skipped))
            for hour in sorted(self.sample(range(0, 24, 2), self.randint(2, 5)))
        ]


def _generate_raw_rows(rng: _RandomDataGenerator, entity: str) -> list[dict]:
    """Generate raw rows for 20240219 to 20240314, except 20240312. Bad rows start on 20240308."""
    rows = []
    for file_time in rng.moments(datetime(2024, 2, 19), 25, skipped=[22]):
        delay = timedelta(hours=rng.choice([0, 0, 0, 0, 10, 30, 48, 48, 50, 240]))
        for _ in range(rng.randint(2, 9)):
            row = rng.game() if entity == "games" else rng.stream()
            row_time = file_time
            if file_time.day in (8, 11, 13) and rng.random() < 0.2:
                shift = timedelta(
                    hours=rng.choice([-48, -24, 96] if file_time.day == 8 else [-24])
                )
                row_time = rng.choice([file_time + shift, rows[-12]["stamped"]])
            if file_time.day in (9, 14) and rng.random() < 0.3:
                row["started_at"] = rng.choice(rng.BAD_STARTS)
            file_metadata = {
                "arrival": 3 * len(rows),
                "stamped": row_time,
                "snapshot_datetime": row_time.strftime(_STAMP_FORMAT),
                "file_name": f"{entity}_{file_time.strftime(_STAMP_FORMAT)}.parquet",
                "process_date": file_time.strftime("%Y%m%d"),
                "landed_at": file_time + delay,
            }
            rows.append(row | file_metadata)
    return rows


def _generate_fact_rows(rng: _RandomDataGenerator) -> list[dict]:
    """Generate facts for 20240108 to 20240219 with a missing week and day and two duplicated days."""
    rows = []
    for timestamp in rng.moments(datetime(2024, 1, 8), 43, skipped=[*range(7, 14), 25]):
        streams = [
            rng.stream() | {"id": rng.key(25)} for _ in range(rng.choice([1, 8, 8, 50]))
        ]
        for stream_id, row in {row["id"]: row for row in streams}.items():
            start = rng.choice(
                [None, timestamp - timedelta(seconds=rng.uniform(-10, 9000))]
            )
            copies = {30: 2, 14: 3}.get(timestamp.day, 1)
            rows += [fact(stream_id, timestamp, **row | {"started_at": start})] * copies
    return rows


def _generate_requests(rng: _RandomDataGenerator) -> list[dict]:
    bounds = [
        *[(None, None)] * 8,
        *[
            ("20240222", None),
            (None, "junk"),
            ("20240229", "20240227"),
            ("", "20240301"),
        ],
        *[
            ("20240230", "20240302"),
            (" 20240301", "20240302"),
            ("20240301", "20240302\n"),
        ],
        *[("20240228", "20240301"), ("20240219", "20240219"), ("20240220", "20240224")]
        * 3,
        *[("20240306", "20240309"), ("20240310", "20240314"), ("2024031", "20240314")],
    ]
    ids = rng.sample(range(100), len(bounds))
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2024, 2, 21)
            + timedelta(days=2 * rng.randrange(14)),
            "start_date": start,
            "end_date": end,
        }
        for request_id, (start, end) in zip(ids, bounds)
    ]


def _generate_extracts(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    """Generate the extract tables.

    Runs 2 to 4 share a snapshot timestamp, and the last of them to finish has no games.
    Run 9 has no entry in ``extract_runs``.
    """
    finish_times = {
        1: datetime(2024, 3, 9, 23, 59, 59, 999999),
        2: datetime(2024, 3, 10, 2, 30, 0, 900000),
        3: datetime(2024, 3, 10, 2, 30, 0, 900000),
        4: datetime(2024, 3, 10, 2, 30, 0, 100000),
        5: None,
        6: datetime(2024, 3, 10, 8),
        7: datetime(2024, 3, 11, 0, 0, 1),
    }
    runs = [
        {
            "run_id": run_id,
            "triggered_at": datetime(2024, 3, 9),
            "finished_at": finished_at,
        }
        for run_id, finished_at in finish_times.items()
    ]
    arrivals = list(enumerate([*finish_times, 9] * 15))
    games = [
        rng.game() | {"arrival": n, "run_id": run} for n, run in arrivals if run != 3
    ]
    streams = [rng.stream() | {"arrival": n, "run_id": run} for n, run in arrivals]
    streams[6]["started_at"] = "unknown"
    return {"extract_runs": runs, "extract_games": games, "extract_streams": streams}


def _generate_dimensions(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_rows(key: str, *columns: str) -> list[dict]:
        return [
            {
                key: value,
                **{name: rng.text("name") for name in columns},
                "last_updated_date": rng.choice(["20240101", "20240301", "20240401"]),
            }
            for value in [
                None,
                "",
                "7",
                "idle",
                *[str(number**2) for number in range(0, 20, 2)],
            ]
        ]

    return {
        "games_dim": generate_rows("game_id", "name", "box_art_url"),
        "streamers_dim": generate_rows("user_id", "user_login", "user_name"),
    }
