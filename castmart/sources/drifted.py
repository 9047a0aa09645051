"""Read Parquet files with schema drift (missing, reordered or retyped columns) as one DataFrame.

Writers that infer types from the data leave all-null columns untyped, or convert integers to
floats when a value is missing. Spark can neither read such a file with the declared schema nor
merge it with the others, so files are grouped by schema and each group is scanned separately.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from castmart.functions import named
from castmart.sources.tables import empty_dataframe


def list_files(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet"
) -> list[str]:
    """Recursively list the URIs of files under ``folder`` whose names match ``name_glob``."""
    reader = spark.read.options(pathGlobFilter=name_glob, recursiveFileLookup=True)
    return sorted(reader.format("binaryFile").load(folder).inputFiles())


def read_folder_with_schema(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read all Parquet files under ``folder`` with ``schema``; see ``read_files_with_schema``."""
    files = list_files(spark, folder)
    return (
        read_files_with_schema(spark, files, schema)
        if files
        else empty_dataframe(spark, schema)
    )


def read_files_with_schema(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    metadata_columns: Sequence[Column] = (),
    keep_unknown: bool = False,
) -> DataFrame:
    """Read ``files`` into one DataFrame with ``schema``, plus the file ``metadata_columns``.

    Columns are matched by name; missing and untyped columns become null. Values that cannot be
    cast to the declared type fail the read instead of being silently lost. Unknown columns are
    dropped unless ``keep_unknown`` is set, in which case they are widened to a common type and
    ``unknown_columns`` lists the ones found in each row's source file.
    """
    group_dfs = []
    for schema_key, group_files in _group_files_by_schema(
        spark, files, schema.names, keep_unknown
    ).items():
        schema_json, unknown_cols = json.loads(schema_key)
        file_schema = StructType.fromJson(schema_json)
        columns = [_align_column(field, file_schema) for field in schema]
        if keep_unknown:
            columns += [
                (named(c) if c in file_schema.names else lit(None)).alias(c)
                for c in unknown_cols
            ]
            columns.append(
                lit(unknown_cols).cast("array<string>").alias("unknown_columns")
            )
        group_df = (
            spark.read.schema(file_schema)
            .parquet(*map(_uri_to_spark_path, group_files))
            .select(*columns, *metadata_columns)
        )
        if len({name.lower() for name in group_df.columns}) < len(group_df.columns):
            raise ValueError(
                f"{group_files[0]} has a column whose name is taken, among {unknown_cols}"
            )
        group_dfs.append(group_df)
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), group_dfs)
    void_cols = [name for name, dtype in df.dtypes if dtype == "void"]
    return df.withColumns({name: named(name).cast("string") for name in void_cols})


def _group_files_by_schema(
    spark: SparkSession,
    files: Sequence[str],
    expected_cols: Sequence[str],
    keep_unknown: bool,
) -> dict[str, list[str]]:
    """Group files by their types for the expected columns and by any retained unknown columns.

    Executors read the footers in parallel with pyarrow, which must have access to the files.
    """

    def read_schema_key(uri: str) -> str:
        arrow_types = {
            field.name: field.type
            for field in pq.read_schema(uri.replace("s3a:", "s3:", 1))
        }
        file_schema = StructType()
        unknown_cols = sorted(
            name for name in arrow_types if keep_unknown and name not in expected_cols
        )
        for name in (*expected_cols, *unknown_cols):
            arrow_type = arrow_types.get(name, pa.null())
            if arrow_type == pa.list_(pa.null()):
                # Every list is empty. Parquet stores the untyped elements as integers.
                arrow_type = pa.list_(pa.int32())
            if arrow_type != pa.null():
                file_schema.add(
                    name, from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
                )
        return json.dumps([file_schema.jsonValue(), unknown_cols])

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch["uri"].to_pylist()
            yield pa.record_batch(
                {"uri": uris, "shape": [read_schema_key(uri) for uri in uris]}
            )

    files_df = spark.createDataFrame(pa.table({"uri": list(files)}))
    files_by_schema = defaultdict(list)
    for uri, schema_key in files_df.mapInArrow(
        read_footers, "uri string, shape string"
    ).collect():
        files_by_schema[schema_key].append(uri)
    return files_by_schema


def _uri_to_spark_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters for Spark's readers."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _align_column(field: StructField, file_schema: StructType) -> Column:
    expects_array = isinstance(field.dataType, ArrayType)
    if field.name not in file_schema.names:
        value = lit(None)
    elif expects_array == isinstance(file_schema[field.name].dataType, ArrayType):
        value = col(field.name)
    else:
        error_message = f"column {field.name} holds values that are not {field.dataType.simpleString()}"
        value = when(col(field.name).isNotNull(), raise_error(lit(error_message)))
    return value.cast(field.dataType).alias(field.name)
