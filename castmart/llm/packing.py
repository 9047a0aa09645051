"""Pack tokenized documents into training sequences using best-fit decreasing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than the context window are split, into full windows and a remainder. Chunks are hash-partitioned
into shards, Spark sorts each shard by descending length, and a task assigns each chunk to the open
window with the tightest fit. The task streams chunks and only tracks each window's free capacity.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    repeat,
    sequence,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from castmart.llm.frames import decodable_text
from castmart.llm.tasks import map_rows
from castmart.llm.tokenizing import Encoder, cache_per_worker

ID_BYTES = 4
# Large enough for best fit to leave almost no padding, small enough to keep each task cheap.
DOCUMENTS_PER_SHARD = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int,
    end_id: int,
    payload: Callable[[Column], Column] | None = None,
    spread_repeats: bool = False,
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a sequence.

    Each document is encoded as its token ids followed by ``end_id``. Returns ``doc_id``, ``copy``,
    ``start`` (within the document), ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and
    ``offset``. ``ids`` holds little-endian uint32 values; ``payload``, if given, transforms it before
    the shuffle. The result does not depend on partitioning; ties on length are broken by a hash.

    Null or empty text encodes to just ``end_id``. Duplicate rows are all packed. With
    ``spread_repeats`` they are tokenized once, numbered in ``copy`` and sharded independently, at
    the cost of shuffling the texts. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    texts = docs.select(col("doc_id").cast("long"), decodable_text().alias("text"))
    if spread_repeats:
        texts = texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    else:
        texts = texts.withColumn("copies", lit(1))
    chunks = _tokenize_and_chunk(texts, tokenizer_path, window, end_id)
    if payload:
        chunks = chunks.withColumn("ids", payload(col("ids")))
    return place(chunks, window, shards=docs.count() // DOCUMENTS_PER_SHARD + 1)


def place(chunks: DataFrame, window: int, shards: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``. ``length`` must be from 1 to ``window``."""
    row_hash = xxhash64(*chunks.columns)
    sharded = chunks.select(pmod(row_hash, shards).cast("int").alias("_shard"), "*")
    n_partitions = min(
        shards, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = sharded.repartitionById(n_partitions, "_shard")
    ordered = partitioned.sortWithinPartitions("_shard", desc("length"), row_hash)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["_shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    windows = BestFitWindows(window)
                window_index, offset = windows.put(length)
                sequence_ids.append(window_index * shards + shard)
                offsets.append(offset)
            output = batch.drop_columns("_shard")
            output = output.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield output.append_column("offset", pa.array(offsets, pa.int64()))

    new_columns = {name: lit(None).cast("long") for name in ("sequence_id", "offset")}
    return ordered.mapInArrow(pack_partition, chunks.withColumns(new_columns).schema)


def assemble_sequences(
    packed_chunks: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``ids``, ``n_tokens`` and ``boundaries``.

    ``ids`` is padded to ``window`` unless ``n_tokens`` is a power of two, which can be batched
    without padding. ``boundaries`` holds each chunk's start offset, for attention masks.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padding = unhex(
        repeat(lit(struct.pack("<I", pad_id).hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
    )


class BestFitWindows:
    """Best-fit bin packer that indexes windows by free capacity in a segment tree.

    Leaf ``r`` represents the windows with ``r`` tokens of free capacity. Each node stores the
    maximum free capacity of any window in its subtree, or 0 if there is none.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def put(self, length: int) -> tuple[int, int]:
        """Allocate space for a chunk and return its window index and offset."""
        if capacity := self._tightest(length):
            window_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            window_index = self._opened
            capacity = self._window
            self._opened += 1
        if remaining := capacity - length:
            self._with_room[remaining].append(window_index)
            self._refresh(remaining)
        return window_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        """Return the smallest free capacity that fits ``length``, or 0 if no window fits."""
        if self._most_room[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _tokenize_and_chunk(
    texts: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    get_encoder = cache_per_worker(texts.sparkSession, tokenizer_path, Encoder)
    end_bytes = struct.pack("<I", end_id)

    def chunk_document(doc_id: int | None, text: str, copies: int) -> Iterator[tuple]:
        ids = get_encoder().encode(text) + end_bytes
        n_tokens = len(ids) // ID_BYTES
        for start in range(0, n_tokens, window):
            chunk = ids[start * ID_BYTES : (start + window) * ID_BYTES]
            yield doc_id, copies, start, len(chunk) // ID_BYTES, n_tokens, chunk

    schema = (
        "doc_id long, copy long, start long, length long, doc_tokens long, ids binary"
    )
    copy_index = explode(sequence(lit(0).cast("long"), col("copy") - 1))
    return map_rows(texts, chunk_document, schema).withColumn("copy", copy_index)
