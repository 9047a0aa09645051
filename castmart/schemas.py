"""Schemas for every table, grouped by layer. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = LongType()
FLAG = BooleanType()
TIME = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)


def schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in order. Does not require an active SparkSession."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GAME_FIELDS = dict(id=TEXT, name=TEXT, box_art_url=TEXT, catalog_id=TEXT)
_STREAM_FIELDS = dict(
    id=TEXT,
    user_id=TEXT,
    user_login=TEXT,
    user_name=TEXT,
    game_id=TEXT,
    game_name=TEXT,
    viewer_count=NUMBER,
    title=TEXT,
    started_at=TEXT,
    language=TEXT,
    tags=TEXT_LIST,
    is_mature=FLAG,
)
_LANDING_FIELDS = dict(
    snapshot_datetime=TEXT, file_name=TEXT, landed_at=TIME, process_date=TEXT
)

# Extractor output, and the logs of load requests and streamer erasure requests.
EXTRACT_RUNS = schema(run_id=NUMBER, triggered_at=TIME, finished_at=TIME)
EXTRACT_GAMES = schema(arrival=NUMBER, run_id=NUMBER, **_GAME_FIELDS)
EXTRACT_STREAMS = schema(arrival=NUMBER, run_id=NUMBER, **_STREAM_FIELDS)
LOAD_REQUESTS = schema(
    request_id=NUMBER, requested_at=TIME, start_date=TEXT, end_date=TEXT
)
ERASURE_REQUESTS = schema(request_id=NUMBER, user_id=TEXT, requested_at=TIME)

# The raw layer: every row as received, including duplicates. `arrival` is the ingestion order.
RAW_GAMES = schema(arrival=NUMBER, **_GAME_FIELDS, **_LANDING_FIELDS)
RAW_STREAMS = schema(arrival=NUMBER, **_STREAM_FIELDS, **_LANDING_FIELDS)

# The daily layer: one validated, deduplicated set of rows per day.
DAILY_GAMES = schema(game_id=TEXT, name=TEXT, box_art_url=TEXT, snapshot_date=TEXT)
DAILY_STREAMERS = schema(
    user_id=TEXT, user_login=TEXT, user_name=TEXT, snapshot_date=TEXT
)
_FACT_FIELDS = dict(
    stream_id=TEXT,
    user_id=TEXT,
    game_id=TEXT,
    snapshot_date=TEXT,
    snapshot_datetime=TEXT,
    viewer_count=NUMBER,
    title=TEXT,
    started_at=TEXT,
    language=TEXT,
    tags=TEXT_LIST,
    is_mature=FLAG,
)
DAILY_FACTS = schema(**_FACT_FIELDS)

# The star schema.
GAMES_DIM = schema(game_id=TEXT, name=TEXT, box_art_url=TEXT, last_updated_date=TEXT)
STREAMERS_DIM = schema(
    user_id=TEXT, user_login=TEXT, user_name=TEXT, last_updated_date=TEXT
)
STREAMS_FCT = schema(
    **_FACT_FIELDS | dict(snapshot_date=NUMBER, snapshot_datetime=TIME, started_at=TIME)
)

SCHEMAS_BY_TABLE = {
    "extract_runs": EXTRACT_RUNS,
    "extract_games": EXTRACT_GAMES,
    "extract_streams": EXTRACT_STREAMS,
    "load_requests": LOAD_REQUESTS,
    "erasure_requests": ERASURE_REQUESTS,
    "raw_games": RAW_GAMES,
    "raw_streams": RAW_STREAMS,
    "games_dim": GAMES_DIM,
    "streamers_dim": STREAMERS_DIM,
    "streams_fct": STREAMS_FCT,
}
