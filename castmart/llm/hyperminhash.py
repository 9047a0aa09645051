"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of a hash select a bucket. Each bucket's minimum hash is encoded in a 16-bit
register like a floating-point number: the leading-zero count, then the bits after the first set
bit. An empty bucket's register is 0.
"""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of bits after the bucket index that a double can represent exactly.
_VALUE_BITS = 53

_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _densification_ranks() -> np.ndarray:
    """Build ``ranks[donor, bucket]``, a fixed random donor order with the bucket itself first."""
    keys = splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    np.fill_diagonal(keys, 0)
    return keys.argsort(axis=0).argsort(axis=0).astype(np.uint8)


_DENSIFICATION_RANKS = _densification_ranks()


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a set's sketch registers from its sorted 64-bit hashes."""
    bucket_offsets = np.searchsorted(hashes, _BUCKET_STARTS)
    non_empty = np.diff(bucket_offsets, append=len(hashes)) > 0
    min_hashes = (
        hashes[bucket_offsets[non_empty]] << np.uint64(BUCKET_BITS)
    ) >> np.uint64(64 - _VALUE_BITS)
    fraction, exponent = np.frexp(np.maximum(min_hashes, 1).astype(np.float64))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(BUCKETS, dtype="<u2")
    registers[non_empty] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers


def rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size that satisfies ``max_miss_rate`` at ``threshold``, or 1."""
    valid_sizes = [
        r
        for r in range(1, BUCKETS + 1)
        if (1 - threshold**r) ** (BUCKETS // r) <= max_miss_rate
    ]
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return a signed 64-bit key per band of ``band_size`` registers, or no keys for an empty set.

    Empty buckets are filled from non-empty ones (Shrivastava, "Optimal Densification", 2017), so
    small sets collide according to their similarity rather than their shared empty buckets.
    """
    non_empty = np.flatnonzero(registers)
    if not len(non_empty):
        return np.empty(0, dtype=np.int64)
    donors = np.arange(BUCKETS)
    empty = np.flatnonzero(registers == 0)
    donors[empty] = non_empty[_DENSIFICATION_RANKS[non_empty][:, empty].argmin(axis=0)]
    packed = np.arange(BUCKETS) << 32 | donors << 16 | registers[donors]
    bands = splitmix64(packed.astype(np.uint64))[
        : BUCKETS // band_size * band_size
    ].reshape(-1, band_size)
    return bands.sum(axis=1, dtype=np.uint64).view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the register collisions caused by rounding for disjoint sets of the given sizes."""
    n, m = (
        np.asarray(size, dtype=np.float64)[:, None] for size in (sizes, other_sizes)
    )
    lower = 2.0 ** -(BUCKET_BITS + np.arange(1, _VALUE_BITS + 1))
    power = np.maximum(n + m - 1, 1)
    interval_prob = np.exp(power * np.log1p(-lower)) - np.exp(
        power * np.log1p(-2 * lower)
    )
    cell_width = lower / (1 << MANTISSA_BITS)
    return BUCKETS * (cell_width * n * m / power * interval_prob).sum(axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and non-empty bucket count per row pair."""
    n_buckets = np.maximum(((registers | other_registers) != 0).sum(axis=1), 1)
    n_matches = ((registers == other_registers) & (registers != 0)).sum(axis=1)
    return (
        np.clip(
            (n_matches - expected_collisions(sizes, other_sizes)) / n_buckets, 0, 1
        ),
        n_buckets,
    )


def may_reach_threshold(
    estimate: np.ndarray, n_buckets: np.ndarray, threshold: float, max_miss_rate: float
) -> np.ndarray:
    """Return a mask of the pairs whose true similarity may reach ``threshold``.

    A pair is rejected if the probability of such a low estimate at the threshold is below
    ``max_miss_rate``, using the Chernoff bound for ``n_buckets`` draws from the union of the sets.
    """
    observed = np.clip(estimate, 1e-9, 1 - 1e-9)
    target = min(threshold, 0.99)
    kl_divergence = observed * np.log(observed / target) + (1 - observed) * np.log(
        (1 - observed) / (1 - target)
    )
    return (observed >= target) | (n_buckets * kl_divergence <= -np.log(max_miss_rate))
