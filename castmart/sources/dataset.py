"""Input data for the named queries: a read-only directory of tables, or a catalog database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from castmart import schemas
from castmart.session import new_scratch_path, run_concurrently
from castmart.sources import folders
from castmart.sources.tables import cast_to_schema, copy_into
from castmart.sources.warehouse import RAW_TABLES, STAR_TABLES, Warehouse

EXTRACT_TABLES = ("extract_runs", "extract_games", "extract_streams")
_DATABASE_PREFIX = "database:"


def database_source(database: str) -> str:
    """Return the ``data_dir`` value for reading tables from a catalog database."""
    return _DATABASE_PREFIX + database


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    ``data_dir`` is a directory containing ``<name>.parquet`` (a file or directory), a warehouse
    root, or a value returned by ``database_source``.
    """
    if data_dir.startswith(_DATABASE_PREFIX):
        qualified_name = f"{data_dir.removeprefix(_DATABASE_PREFIX)}.{name}"
        if not spark.catalog.tableExists(qualified_name):
            raise LookupError(f"the catalog has no table named {qualified_name}")
        return spark.table(qualified_name).to(schemas.SCHEMAS_BY_TABLE[name])
    path = f"{data_dir}/{name}.parquet"
    if folders.exists(spark, path):
        return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(path)
    if name in (*RAW_TABLES, *STAR_TABLES):
        warehouse_table = Warehouse(spark, data_dir).table(name)
        if folders.exists(spark, warehouse_table.path):
            return warehouse_table.read()
    raise FileNotFoundError(f"{data_dir} holds no table named {name}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract with schema merging; cast declared columns and add missing ones as null."""
    declared_schema = schemas.SCHEMAS_BY_TABLE[name]
    df = spark.read.option("mergeSchema", True).parquet(f"{folder}/{name}.parquet")
    missing_columns = {
        column: lit(None)
        for column in declared_schema.names
        if column not in df.columns
    }
    return cast_to_schema(df.withColumns(missing_columns), declared_schema)


def read_extracts(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the runs, games and streams extracts from ``folder``."""
    read_jobs = [partial(read_extract, spark, folder, name) for name in EXTRACT_TABLES]
    return run_concurrently(spark, *read_jobs)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from ``data_dir``."""
    return read_table(spark, data_dir, "streams_fct")


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a warehouse in scratch storage from the named tables of ``data_dir``.

    Star schema tables are copied and raw tables are read in place. Jobs that modify tables can
    run against it to preview their results without changing the source data.
    """
    raw_tables = {
        name: read_table(spark, data_dir, name) for name in names if name in RAW_TABLES
    }
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), **raw_tables)
    copy_star_tables(
        data_dir, warehouse, *[name for name in names if name not in raw_tables]
    )
    return warehouse


def publish(
    spark: SparkSession,
    data_dir: str,
    database: str,
    location: str,
    table_format: str = "parquet",
) -> None:
    """Copy the star schema of ``data_dir``, including duplicates, into a new catalog database."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IDENTIFIER(:name) LOCATION '{escaped_location}'",
        args={"name": database},
    )
    warehouse = Warehouse(spark, location, database)
    warehouse.create(table_format)
    copy_star_tables(data_dir, warehouse, *STAR_TABLES)


def copy_star_tables(data_dir: str, warehouse: Warehouse, *names: str) -> None:
    """Copy the named tables from ``data_dir`` into a warehouse. The target tables must be empty."""

    def copy_table(name: str) -> None:
        table = warehouse.table(name)
        write = partial(copy_into, table) if name == "streams_fct" else table.replace
        write(read_table(warehouse.spark, data_dir, name))

    run_concurrently(warehouse.spark, *[partial(copy_table, name) for name in names])
