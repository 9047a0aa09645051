"""Table storage: day-partitioned Parquet, versioned Parquet, and catalog tables.

Each table assumes a single writer at a time. Rows are only replaced through Spark's commit
protocol. The only folders deleted here are superseded versions written by the same run.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DataType, StructType

from castmart import schemas
from castmart.functions import named
from castmart.operators.skew import fits_broadcast
from castmart.operators.upsert import conform_to_columns
from castmart.session import release_materialized, materialize, settings, short_scans
from castmart.sources import folders

Days = Iterable[str | int]

# Catalog tables take the partition overwrite mode from the session config. If another thread
# restored it mid-write, overwriting one day would overwrite the whole table.
_OVERWRITE_MODE_LOCK = threading.Lock()
# Shuffling this many rows costs more than opening one more file.
_SMALL_FILE_ROW_THRESHOLD = 5_000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance ``rows`` into evenly sized tasks that each write to only a few table partitions.

    This avoids both one task per day and one file per task per day. Splitting a large day requires
    adaptive query execution (AQE), so the input is returned unchanged when AQE is disabled.
    """
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return rows.hint("rebalance", *partition_cols) if aqe_enabled else rows


def is_clustered_by_partition(stored: DataFrame, *partition_cols: str) -> bool:
    """Return whether a file scan can skip ``repartition_for_write`` without many small files.

    This holds for rows written in time order or already partitioned by day. The check scans the
    partition columns, which is not worth the cost for small tables, so those return False.
    """
    if fits_broadcast(stored):
        return False
    output_file_key = [
        spark_partition_id().alias("task"),
        struct(*partition_cols).alias("folder"),
    ]
    min_files_expr = count_distinct("task") + count_distinct("folder")
    with short_scans(stored.sparkSession):
        counts_df = stored.select(*output_file_key).groupBy("task", "folder").count()
        file_count, row_count, min_files = counts_df.agg(
            count("*"), F.sum("count"), min_files_expr
        ).first()
    return (
        file_count <= max(2 * min_files, len(stored.inputFiles()))
        or row_count >= file_count * _SMALL_FILE_ROW_THRESHOLD
    )


def copy_into(table: DayPartitionedTable | CatalogTable, stored: DataFrame) -> None:
    """Append rows read from files, skipping the shuffle if they are clustered by partition."""
    table.append(stored, by_day=is_clustered_by_partition(stored, *table.partitions))


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns declared in ``schema`` to prevent type drift in written files."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    mismatched_fields = [
        field
        for field in schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    return rows.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in mismatched_fields}
    )


@dataclass(frozen=True)
class DayPartitionedTable:
    """A Parquet table partitioned by the ``day`` column and subpartitioned by ``parts``.

    If ``newest_first`` is set, each file is sorted by that column in descending order, which lets
    a filter on it skip most of the file.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str
    parts: tuple[str, ...] = ()
    keeps_extra_columns: bool = False
    newest_first: str | None = None

    @property
    def partitions(self) -> list[str]:
        """The partition columns, outermost first."""
        return [self.day, *self.parts]

    def days(self) -> list[str]:
        """List the day partitions from folder names, without reading any data."""
        return folders.list_partition_values(self.spark, self.path, self.day)

    def holds(self, *partition_values: str | int) -> bool:
        """Return whether a partition exists, given its day and any subpartition values."""
        return folders.exists(self.spark, self._folder(*partition_values))

    def with_columns(self, **extra: DataType) -> DayPartitionedTable:
        """Return a copy of this table that also reads the ``extra`` columns from its files."""
        return replace(
            self, schema=StructType([*schemas.schema(**extra), *self.schema])
        )

    def whole(self, days: Days | None = None) -> DayPartitionedTable:
        """Return a copy whose schema includes ``parts`` and every column stored for ``days``."""
        column_types = dict.fromkeys(self.parts, schemas.TEXT)
        if self.keeps_extra_columns and self.days() and (paths := self._paths(days)):
            reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
            column_types = {
                field.name: field.dataType for field in reader.parquet(*paths).schema
            } | column_types
        return self.with_columns(
            **{k: v for k, v in column_types.items() if k not in self.schema.names}
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only those for ``days`` without listing files in other partitions."""
        if not (paths := self._paths(days)):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*map(named, self.schema.names))

    def files_per_day(self) -> DataFrame:
        """Count the data ``files`` in each day partition, using only a file listing."""
        day_field = self.schema[self.day]
        if not self.days():
            return empty_dataframe(
                self.spark,
                StructType([day_field, *schemas.schema(files=schemas.NUMBER)]),
            )
        files_df = self.spark.read.format("binaryFile").load(self.path)
        files_by_day = files_df.groupBy(
            col(self.day).cast(day_field.dataType).alias(self.day)
        )
        return files_by_day.agg(count("*").alias("files"))

    def append(self, rows: DataFrame, by_day: bool = False) -> None:
        """Append rows without checking existing data. See ``replace_days`` for ``by_day``."""
        with short_scans(rows.sparkSession):
            self._writer(rows, by_day).mode("append").parquet(self.path)

    def replace_days(
        self, rows: DataFrame, by_day: bool = False, rows_per_file: int | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Spark stages the new files and commits them only after every task has succeeded. Set
        ``by_day`` to skip the shuffle in ``repartition_for_write`` when the rows cover a single
        day or come directly from a day-partitioned table.
        """
        writer = self._writer(rows, by_day).option("partitionOverwriteMode", "dynamic")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        with short_scans(rows.sparkSession):
            writer.mode("overwrite").parquet(self.path)

    def empty_partition(self, *partition_values: str | int) -> None:
        """Truncate an existing partition; ``replace_days`` cannot, as it needs at least one row."""
        for depth, (column, value) in enumerate(
            zip(self.partitions, partition_values, strict=True)
        ):
            existing_values = folders.list_partition_values(
                self.spark, self._folder(*partition_values[:depth]), column
            )
            if str(value) not in existing_values:
                raise ValueError(f"{self.path} has no partition {partition_values}")
        empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partitions)
        empty_df.write.mode("overwrite").parquet(self._folder(*partition_values))

    def _paths(self, days: Days | None) -> list[str]:
        if days is None:
            return [self.path] if folders.exists(self.spark, self.path) else []
        requested_days = {str(day) for day in days}
        return [self._folder(day) for day in self.days() if day in requested_days]

    def _folder(self, *partition_values: str | int) -> str:
        partition_spec = zip(self.partitions, partition_values)
        return "/".join(
            [self.path, *[f"{name}={value}" for name, value in partition_spec]]
        )

    def _writer(self, rows: DataFrame, by_day: bool) -> DataFrameWriter:
        partition_cols = self.partitions
        if not self.keeps_extra_columns:
            rows = conform_to_columns(rows, [*self.schema.names, *self.parts])
        rows = cast_to_schema(rows, self.schema)
        if not by_day:
            rows = repartition_for_write(rows, *partition_cols)
        if self.newest_first:
            rows = rows.sortWithinPartitions(
                *partition_cols, desc_nulls_last(self.newest_first)
            )
        return rows.write.partitionBy(*partition_cols)


@dataclass(frozen=True, eq=False)
class ExternalDayTable:
    """A read-only adapter that exposes an external DataFrame like a ``DayPartitionedTable``."""

    rows: DataFrame
    day: str

    def days(self) -> list[str]:
        """Return the sorted distinct days in the data."""
        return sorted(day for (day,) in self.rows.select(self.day).distinct().collect())

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``; the filter is pushed down to the scan."""
        if days is None:
            return self.rows
        return self.rows.filter(col(self.day).isin([str(day) for day in days]))


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully replaced by writing a new numbered version folder.

    Readers use the latest folder with Spark's ``_SUCCESS`` marker. They never see an in-progress
    or failed write, retries need no cleanup, and a new version can be computed from the previous
    one. Earlier versions stay readable until the storage retention policy removes them.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def current_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return next(
            (version for version in self._started() if self._is_finished(version)), None
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, or by default the current one (empty before the first write)."""
        if version is None:
            version = self.current_version()
            if version is None:
                return empty_dataframe(self.spark, self.schema)
        elif not self._is_finished(version):
            raise ValueError(f"{self.path} has no finished version {version}")
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table contents with ``rows``."""
        folders.write_new_folder(
            self._writer(rows), self._folder(max(self._started(), default=0) + 1)
        )

    def retire_own_versions(self, keep: int) -> None:
        """Delete versions written by this run, except the current one and ``keep`` previous ones."""
        for folder in map(self._folder, self.earlier_versions()[keep:]):
            if folders.is_own(folder):
                folders.remove_owned_folder(self.spark, folder)

    def earlier_versions(self) -> list[int]:
        """List the committed versions that have been superseded, newest first."""
        return list(filter(self._is_finished, self._started()))[1:]

    def unfinished_folders(self) -> list[str]:
        """List the non-empty folders left by failed writes."""
        uncommitted_folders = [
            self._folder(v) for v in self._started() if not self._is_finished(v)
        ]
        return [
            folder
            for folder in uncommitted_folders
            if folders.list_children(self.spark, folder)
        ]

    def amend(self, version: int, rows: DataFrame) -> None:
        """Overwrite an earlier version with ``rows``; intended for erasing personal data.

        The rows are staged first so that ``finish_amendment`` can resume after an interruption.
        """
        if version not in self.earlier_versions():
            raise ValueError(f"{self.path} has no earlier version {version}")
        self._writer(rows).mode("overwrite").parquet(
            f"{self._amendment}/version={version}"
        )
        self.finish_amendment()

    def finish_amendment(self) -> None:
        """Apply any fully staged amendment and clear the staging folder."""
        for version in folders.list_partition_values(
            self.spark, self._amendment, "version"
        ):
            staging_path = f"{self._amendment}/version={version}"
            if folders.exists(self.spark, f"{staging_path}/_SUCCESS"):
                staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
                self._writer(staged_df).mode("overwrite").parquet(
                    self._folder(int(version))
                )
            empty_df = empty_dataframe(self.spark, self.schema)
            self._writer(empty_df).mode("overwrite").parquet(self._amendment)

    @property
    def _amendment(self) -> str:
        return f"{self.path}/amendment"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = cast_to_schema(conform_to_columns(rows, self.schema.names), self.schema)
        return rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )

    def _started(self) -> list[int]:
        versions = folders.list_partition_values(self.spark, self.path, "version")
        return sorted(map(int, versions), reverse=True)

    def _is_finished(self, version: int) -> bool:
        return folders.exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version:08d}"


@dataclass(frozen=True)
class CatalogTable:
    """A table named ``[catalog.]database.table``, with the same interface as path-based tables.

    Write atomicity depends on the table format: Iceberg commits each write as a transaction,
    while Spark's built-in Parquet tables do not.
    """

    spark: SparkSession
    name: str
    schema: StructType
    day: str | None = None

    @property
    def partitions(self) -> list[str]:
        """The partition columns."""
        return [self.day] if self.day else []

    def whole(self, days: Days | None = None) -> CatalogTable:
        """Return this table unchanged, since it has no columns beyond its declared schema."""
        return self

    def create(self, table_format: str) -> None:
        """Create the table with its declared schema if it does not exist."""
        partition_clause = f"PARTITIONED BY ({self.day})" if self.day else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            f"USING {table_format} {partition_clause}",
            args={"name": self.name},
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``."""
        df = self.spark.table(self.name).select(*self.schema.names)
        if days is None:
            return df
        day_type = self.schema[self.day].dataType
        return df.filter(col(self.day).isin([lit(day).cast(day_type) for day in days]))

    def append(self, rows: DataFrame, by_day: bool = False) -> None:
        """Append rows without checking existing data."""
        self._writer(rows, by_day).insertInto(self.name)

    def replace_days(self, rows: DataFrame, by_day: bool = False) -> None:
        """Overwrite only the day partitions present in ``rows`` (dynamic partition overwrite)."""
        overwrite_conf = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        with _OVERWRITE_MODE_LOCK, settings(rows.sparkSession, overwrite_conf):
            self._writer(rows, by_day).insertInto(self.name, overwrite=True)

    def empty_partition(self, day: str | int) -> None:
        """Truncate one day partition."""
        empty_df = empty_dataframe(
            self.spark, self.spark.table(self.name).drop(self.day).schema
        )
        self.spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({self.day} = {int(day)}) "
            "SELECT * FROM {nothing}",
            args={"name": self.name},
            nothing=empty_df,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, fully materializing them before the write starts."""
        materialized_df = materialize(rows)
        self._writer(materialized_df, by_day=True).insertInto(self.name, overwrite=True)
        release_materialized(materialized_df)

    def _writer(self, rows: DataFrame, by_day: bool) -> DataFrameWriter:
        rows = cast_to_schema(
            conform_to_columns(rows, self.spark.table(self.name).columns), self.schema
        )
        return (rows if by_day else repartition_for_write(rows, self.day)).write
