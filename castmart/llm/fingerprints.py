"""Similarity digests based on statistically improbable features (Roussev, "Data Fingerprinting with
Similarity Digests", 2010), with windows short enough for web pages.

Each 32-byte window is ranked by the rarity of its entropy. A window becomes a feature if it is the
rarest in enough sliding neighbourhoods. Selection depends only on nearby bytes, so an edit does not
affect features elsewhere. Features are inserted into a chain of Bloom filters in text order, and
two chains are compared by how far their filters' bit overlap exceeds that expected by chance.
"""

from __future__ import annotations

import base64

import numpy as np
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh3_64_intdigest

from castmart.llm.tasks import make_row_udf

WINDOW_SIZE = 32
# A feature is the rarest of NEIGHBOURHOOD_SIZE consecutive windows at least MIN_VOTES times.
NEIGHBOURHOOD_SIZE = 32
MIN_VOTES = 8
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# Overlap must exceed that expected of unrelated filters by this many standard deviations.
NOISE_DEVIATIONS = 4
ENTROPY_LEVELS = 1000
_BLOCK_BYTES = 1 << 15
_FIXED_POINT_SCALE = 1 << 20

# Frequency rank of each entropy level, where 0 is the rarest. Prose windows cluster around
# 3.6 of the 5 possible bits. The table is fixed so that digests are comparable across runs.
_PROSE_ENTROPY = 720
_ENTROPY_PRECEDENCE = np.argsort(
    np.argsort(-abs(np.arange(ENTROPY_LEVELS + 1) - _PROSE_ENTROPY - 0.25))
)
# Runs of one or two byte values are rare in prose but uninformative, so rank them last.
_ENTROPY_PRECEDENCE[: ENTROPY_LEVELS // 5] = ENTROPY_LEVELS + 1

_counts = np.arange(WINDOW_SIZE + 1)
# Increase in the sum of n * log2(n) over a window's byte counts when one count is incremented.
_ENTROPY_DELTAS = np.diff(
    np.rint(_counts * np.log2(np.maximum(_counts, 1)) * _FIXED_POINT_SCALE)
).astype(int)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, in one pass without a shuffle.

    Null text is treated as empty and has an empty fingerprint. Text shorter than a window is a
    single feature. Fingerprints are base64-encoded and grow with the text, to about a tenth of its
    size. Repeated rows are each returned, other columns are ignored, and empty input produces
    empty output.
    """
    return docs.select("doc_id", fingerprint(col("text")).alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """Compute a deterministic similarity digest that depends only on the text."""
    content = coalesce(text.cast("string"), lit("")).cast("binary")
    return make_row_udf(digest, "string")(content)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Estimate the content overlap of two texts from their fingerprints, from 0 to 1."""
    return make_row_udf(compare, "double")(one, other)


def digest(content: bytes) -> str:
    """Hash the distinct features of ``content`` into a base64-encoded Bloom filter chain."""
    features = (
        content[start : start + WINDOW_SIZE]
        for start in select_features(content).tolist()
    )
    hashes = np.fromiter(
        dict.fromkeys(map(xxh3_64_intdigest, features)), dtype=np.uint64
    )
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
        FILTER_BITS.bit_length() - 1
    )
    bit_indices = (hashes[:, None] >> shifts) % np.uint64(FILTER_BITS)
    filters = np.zeros(
        (-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), dtype=bool
    )
    filters[np.arange(len(hashes))[:, None] // FEATURES_PER_FILTER, bit_indices] = True
    return base64.b64encode(np.packbits(filters).tobytes()).decode("ascii")


def compare(one: str | None, other: str | None) -> float | None:
    """Return the chance-adjusted bit overlap of two chains, divided by their mean set bit count.

    Each filter in the smaller chain is scored against its two best matches, since an insertion
    can shift features across a filter boundary. Identical digests score 1.
    """
    if one is None or other is None:
        return None
    if one == other or not one or not other:
        return float(one == other)
    small_chain, large_chain = sorted(
        map(_decode_filters, sorted([one, other])),
        key=lambda c: _count_set_bits(c).sum(),
    )
    small_bits = _count_set_bits(small_chain)
    large_bits = _count_set_bits(large_chain)
    matched_bits = 0.0
    for bloom_filter, set_bits in zip(small_chain, small_bits):
        expected_overlap = set_bits * large_bits / FILTER_BITS
        stddev = np.sqrt(
            expected_overlap
            * (1 - set_bits / FILTER_BITS)
            * (1 - large_bits / FILTER_BITS)
        )
        excess = _count_set_bits(bloom_filter & large_chain) - expected_overlap
        is_significant = excess > np.maximum(
            NOISE_DEVIATIONS * stddev, BITS_PER_FEATURE / 2
        )
        shared_bits = (
            is_significant
            * excess
            / (1 - np.maximum(set_bits, large_bits) / FILTER_BITS)
        )
        matched_bits += min(np.sort(shared_bits)[-2:].sum(), set_bits)
    return float(2 * matched_bits / (small_bits.sum() + large_bits.sum()))


def select_features(content: bytes) -> np.ndarray:
    """Return the start offsets of the feature windows, breaking rarity ties by lowest offset."""
    if len(content) <= WINDOW_SIZE:
        return np.zeros(min(len(content), 1), dtype=np.int64)
    block_starts = range(0, len(content) - WINDOW_SIZE + 1, _BLOCK_BYTES)
    entropies = [
        window_entropies(content[start : start + _BLOCK_BYTES + WINDOW_SIZE - 1])
        for start in block_starts
    ]
    rank_keys = _ENTROPY_PRECEDENCE[np.concatenate(entropies)] << 32 | np.arange(
        len(content) - WINDOW_SIZE + 1
    )
    padding = np.full(NEIGHBOURHOOD_SIZE - 1, np.iinfo(np.int64).max)
    rolling_min = np.concatenate([padding, rank_keys, padding])
    width = 1
    while width < NEIGHBOURHOOD_SIZE:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    run_boundaries = np.flatnonzero(
        np.concatenate([[True], rolling_min[1:] != rolling_min[:-1], [True]])
    )
    return (
        rolling_min[run_boundaries[:-1][np.diff(run_boundaries) >= MIN_VOTES]]
        & 0xFFFFFFFF
    )


def window_entropies(content: bytes) -> np.ndarray:
    """Compute the Shannon entropy of each window, scaled from 0 to ``ENTROPY_LEVELS``.

    The rolling update uses integer arithmetic, so identical windows get exactly the same score.
    """
    size = len(content)
    padded = np.full(size + 2 * WINDOW_SIZE, -1, dtype=np.int16)
    padded[WINDOW_SIZE:-WINDOW_SIZE] = np.frombuffer(content, dtype=np.uint8)

    def count_equal_neighbours(offset: int) -> np.ndarray:
        shifted = as_strided(
            padded[offset:], (WINDOW_SIZE - 1, size), 2 * padded.strides
        )
        return (
            (shifted == padded[WINDOW_SIZE:-WINDOW_SIZE])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )

    deltas = _ENTROPY_DELTAS.take(count_equal_neighbours(1))
    deltas[WINDOW_SIZE:] -= _ENTROPY_DELTAS.take(
        count_equal_neighbours(WINDOW_SIZE + 1)[:-WINDOW_SIZE]
    )
    return (
        ENTROPY_LEVELS
        - deltas.cumsum()[WINDOW_SIZE - 1 :] * ENTROPY_LEVELS // _ENTROPY_DELTAS.sum()
    )


def _decode_filters(chain: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(chain), dtype=np.uint64).reshape(
        -1, FILTER_BITS // 64
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
