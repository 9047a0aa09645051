"""Warehouse layout: the raw layer, daily layer and star schema under one root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castmart import schemas
from castmart.sources.tables import (
    CatalogTable,
    DayPartitionedTable,
    ExternalDayTable,
    VersionedTable,
    empty_dataframe,
)

STAR_TABLES = ("games_dim", "streamers_dim", "streams_fct")
DAILY_TABLES = ("daily_games", "daily_streamers", "daily_facts")
RAW_TABLES = ("raw_games", "raw_streams")


class Warehouse:
    """Provides access to the tables under ``root``. Creating an instance performs no I/O.

    ::

        raw/<entity>/process_date=<day>/snapshot=<stamp>/
        transformed/<table>/snapshot_date=<day>/
        star/<dimension>/version=<number>/
        star/streams_fct/snapshot_date=<day>/
        derived/<table>/    summaries and exports
        state/<job>/        state of resumable jobs

    If ``database`` is set, the three star tables are catalog tables in that database instead. If
    ``raw_games`` or ``raw_streams`` is given, loads read that DataFrame instead of the raw layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        raw_games: DataFrame | None = None,
        raw_streams: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database

        self.raw_games = self._raw("games", schemas.RAW_GAMES, raw_games)
        self.raw_streams = self._raw("streams", schemas.RAW_STREAMS, raw_streams)
        self.daily_games = self._daily("games_dim", schemas.DAILY_GAMES)
        self.daily_streamers = self._daily("streamers_dim", schemas.DAILY_STREAMERS)
        self.daily_facts = self._daily(
            "streams_fct", schemas.DAILY_FACTS, "snapshot_datetime"
        )
        self.games_dim = self._star("games_dim")
        self.streamers_dim = self._star("streamers_dim")
        self.streams_fct = self._star("streams_fct", day="snapshot_date")

    def create(self, table_format: str = "parquet") -> None:
        """Create any missing star tables as empty tables with their declared schemas.

        ``table_format`` applies to catalog tables only.
        """
        for table in (self.games_dim, self.streamers_dim, self.streams_fct):
            if isinstance(table, CatalogTable):
                table.create(table_format)
            elif isinstance(table, DayPartitionedTable):
                table.append(empty_dataframe(self.spark, table.schema), by_day=True)
            elif table.current_version() is None:
                table.replace(empty_dataframe(self.spark, table.schema))

    def table(
        self, name: str
    ) -> DayPartitionedTable | ExternalDayTable | VersionedTable | CatalogTable:
        """Look up a raw, daily or star table by name."""
        if name not in (*RAW_TABLES, *DAILY_TABLES, *STAR_TABLES):
            raise KeyError(f"a warehouse has no table named {name}")
        return getattr(self, name)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named table."""
        return self.table(name).read()

    def derived_path(self, name: str) -> str:
        """Return the output path for a summary or export."""
        return f"{self.root}/derived/{name}"

    def state_path(self, name: str) -> str:
        """Return the path where a job stores the state it needs to resume."""
        return f"{self.root}/state/{name}"

    def _raw(
        self, entity: str, schema: StructType, external_df: DataFrame | None
    ) -> DayPartitionedTable | ExternalDayTable:
        if external_df is not None:
            return ExternalDayTable(external_df, "process_date")
        path = f"{self.root}/raw/{entity}"
        return DayPartitionedTable(
            self.spark,
            path,
            schema,
            "process_date",
            ("snapshot",),
            keeps_extra_columns=True,
        )

    def _daily(
        self, name: str, schema: StructType, sort_col: str | None = None
    ) -> DayPartitionedTable:
        path = f"{self.root}/transformed/{name}"
        return DayPartitionedTable(
            self.spark, path, schema, "snapshot_date", newest_first=sort_col
        )

    def _star(
        self, name: str, day: str | None = None
    ) -> DayPartitionedTable | VersionedTable | CatalogTable:
        schema = schemas.SCHEMAS_BY_TABLE[name]
        if self.database:
            return CatalogTable(self.spark, f"{self.database}.{name}", schema, day)
        path = f"{self.root}/star/{name}"
        if day:
            return DayPartitionedTable(self.spark, path, schema, day)
        return VersionedTable(self.spark, path, schema)
