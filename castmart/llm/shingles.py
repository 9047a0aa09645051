"""Word shingling for UTF-8 text, and similarity settings for near-duplicate detection.

Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than the
shingle size yields a single shingle of all its words; a text with no words yields no shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from castmart.llm.hyperminhash import splitmix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for matching documents as near duplicates.

    ``miss`` bounds the false negative rate for a pair exactly at the threshold. It applies to
    banding and to the similarity estimate separately. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct word shingles of ``text``."""
    words = text.lower().split()
    return set(
        zip(*[words[offset:] for offset in range(min(shingle_size, len(words)))])
    )


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)
    )
    hashes = word_hashes
    for offset in range(1, min(shingle_size, len(words))):
        hashes = splitmix64(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(splitmix64(hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
