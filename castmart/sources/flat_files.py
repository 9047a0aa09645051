"""Read flat files from single-node extractors: one ``<entity>_<stamp>.parquet`` per snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

from castmart import schemas
from castmart.functions.times import (
    epoch_seconds,
    extract_file_stamp,
    parse_stamp,
    stamp_day,
    from_zoned_timestamp,
)
from castmart.sources.drifted import list_files, read_files_with_schema
from castmart.sources.tables import Days, empty_dataframe

log = logging.getLogger(__name__)

_STAMP_GLOB = "[0-9]" * 8 + "_T" + "[0-9]" * 6 + "Z"
_FILE_METADATA_COLUMNS = ("arrival", "file_name", "landed_at", "process_date")
# `arrival` packs the file's timestamp in seconds above this many bits of row position, so it
# orders rows by file name and position without a global sort and is deterministic across imports.
_POSITION_BITS = 31


def read_flat_files(
    spark: SparkSession,
    folder: str,
    entity: str,
    days: Days | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Read an entity's snapshot files as raw rows, adding each row's ``row_position`` in its file.

    Files are selected by the date in their name (all days by default); other files are ignored.
    Raises ``FileNotFoundError`` if a requested day has no file. ``process_date`` comes from the
    file name regardless of the row's timestamp, and ``landed_at`` is the file's modification time.
    See ``read_files_with_schema`` for ``keep_unknown``.
    """
    files = list_files(spark, folder, f"{entity}_{_STAMP_GLOB}.parquet")
    if days is not None:
        requested_days = {str(day) for day in days}
        files = [uri for uri in files if _parse_day_from_uri(uri) in requested_days]
        if missing_days := sorted(
            requested_days - set(map(_parse_day_from_uri, files))
        ):
            raise FileNotFoundError(
                f"{folder} has no {entity} file for {', '.join(missing_days)}"
            )

    raw_schema = schemas.SCHEMAS_BY_TABLE[f"raw_{entity}"]
    if not files:
        log.warning("%s has no %s files", folder, entity)
        return empty_dataframe(spark, raw_schema).withColumn(
            "row_position", col("arrival")
        )

    file_schema = StructType(
        [field for field in raw_schema if field.name not in _FILE_METADATA_COLUMNS]
    )
    metadata_columns = [
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.row_index").alias("row_position"),
        from_zoned_timestamp("_metadata.file_modification_time").alias("landed_at"),
    ]
    file_stamp = extract_file_stamp("file_name")
    arrival = arrival_number(parse_stamp(file_stamp), col("row_position"))
    return read_files_with_schema(
        spark, files, file_schema, metadata_columns, keep_unknown
    ).withColumns({"arrival": arrival, "process_date": stamp_day(file_stamp)})


def arrival_number(snapshot_time: Column, row_position: Column) -> Column:
    """Compute ``arrival``, unique across snapshots, from the snapshot time and row position."""
    return shiftleft(epoch_seconds(snapshot_time), _POSITION_BITS) + row_position


def _parse_day_from_uri(uri: str) -> str:
    return uri.rsplit("_", 2)[1]
