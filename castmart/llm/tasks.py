"""Apply per-document functions inside Spark tasks, over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Approximate number of bytes of a batch converted to Python objects at a time.
SLICE_BYTES = 4 << 20


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over ``df``, passing each row's values as positional arguments."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                input_rows = zip(*[column.to_pylist() for column in chunk.columns])
                if output_rows := [row for args in input_rows for row in func(*args)]:
                    yield pa.record_batch(
                        list(map(list, zip(*output_rows))), schema=arrow_schema
                    )

    return df.mapInArrow(map_batches, spark_schema)


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it once per row. Struct results are tuples."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            pa.array(
                map(func, *[column.to_pylist() for column in chunk.columns]), arrow_type
            )
            for chunk in slice_batch(batch)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_to_batch, spark_type)


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices of about ``SLICE_BYTES`` each."""
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))


class MemoCache(dict):
    """A memoization cache that is cleared when full and does not store long keys.

    Unlike ``lru_cache`` it can be pickled, and ``map(memo.__getitem__, keys)`` runs at C speed.
    """

    def __init__(
        self, compute: Callable, capacity: int = 500_000, max_key_len: int = 64
    ) -> None:
        self.compute = compute
        self.capacity = capacity
        self.longest = max_key_len

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value
