"""Count tokens once, then run truncation and token budget lookups without re-encoding.

``count_tokens`` stores the exact token count of every prefix of each document, using one byte per
code point. Both counting and lookups run in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from castmart.llm.frames import decodable_text
from castmart.llm.prefix_bpe import PrefixCounter
from castmart.llm.tasks import make_row_udf, map_rows
from castmart.llm.tokenizing import cache_per_worker


def count_tokens(
    docs: DataFrame, tokenizer_path: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``prefix_steps`` and ``fitting_chars`` per row.

    Counts match the ``tokenizers`` library with no special tokens added; a special token string in
    the text counts as one token. ``fitting_chars`` holds the ``longest_prefix`` for each budget.

    Null text is treated as empty and has no tokens. Long texts are not truncated, and duplicate
    rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    get_counter = cache_per_worker(docs.sparkSession, tokenizer_path, PrefixCounter)

    def count_doc_tokens(
        doc_id: int | None, n_bytes: int, text: str
    ) -> Iterator[tuple]:
        deltas = get_counter().steps(text)
        counts = prefix_counts(deltas)
        yield doc_id, n_bytes, int(counts[-1]), deltas, [
            _longest_prefix_length(counts, b) for b in budgets
        ]

    text = decodable_text()
    texts = docs.select(col("doc_id").cast("long"), octet_length(text), text)
    schema = "doc_id long, n_bytes long, n_tokens long, prefix_steps binary"
    return map_rows(texts, count_doc_tokens, f"{schema}, fitting_chars array<long>")


def tokens_in_prefix(prefix_steps: Column, n_chars: Column) -> Column:
    """Count the tokens in the first ``n_chars`` code points, or in the whole text if shorter."""

    def get_token_count(deltas: bytes | None, length: int | None) -> int | None:
        if deltas is None or length is None:
            return None
        return int(prefix_counts(deltas[: max(length, 0)])[-1])

    return make_row_udf(get_token_count, "long")(prefix_steps, n_chars)


def longest_prefix(prefix_steps: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""

    def get_prefix_length(deltas: bytes | None, max_tokens: int | None) -> int | None:
        if deltas is None or max_tokens is None:
            return None
        return _longest_prefix_length(prefix_counts(deltas), max_tokens)

    return make_row_udf(get_prefix_length, "long")(prefix_steps, budget)


def prefix_counts(deltas: bytes) -> np.ndarray:
    """Decode ``deltas`` so that ``counts[n]`` is the token count of the first ``n`` code points."""
    return np.frombuffer(b"\0" + deltas, dtype=np.int8).cumsum(dtype=np.int64)


def _longest_prefix_length(counts: np.ndarray, budget: int) -> int:
    """Find the length of the longest prefix within ``budget`` using a linear scan.

    Binary search does not work because counts can decrease when a word is completed.
    """
    return int(np.flatnonzero(counts <= max(budget, 0))[-1])
