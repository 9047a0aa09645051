"""Feature extraction for the two co-training views: word content, and page metadata and layout.

Co-training requires each view to detect every kind of low-quality document on its own. A view that
missed one kind would pass confident false positives to the other as pseudo-labels.
"""

from __future__ import annotations

import math
import string
from zlib import compress, crc32

import numpy as np

WORD_BUCKETS = 128
MAX_WORD_LENGTH = 14
FIELD_BUCKETS = 48

_PROSE_PUNCTUATION = b".,;:'\"-"
_SYMBOLS_AS_HASH = bytes.maketrans(
    string.punctuation.encode(), b"#" * len(string.punctuation)
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    _PROSE_PUNCTUATION,
    b"!?",
    b"|\\/_=~^`",
    b"<>[]{}()",
    b"#$%&*+@",
    bytes(range(128, 256)),
]
_IS_IN_CLASS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES]
)


def content_features(text: bytes) -> np.ndarray:
    """Extract hashed word frequencies, word lengths, repetition and unusual-word ratios."""
    cleaned = text.translate(_SYMBOLS_AS_HASH, _PROSE_PUNCTUATION)
    words = cleaned.split()
    n_words = max(len(words), 1)
    hashes = np.fromiter(map(crc32, words), dtype=np.int64, count=len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    trigrams = hashes[:-2] * 1_000_003 ^ hashes[1:-1] * 1009 ^ hashes[2:]
    word_counts = _value_counts(hashes)
    trigram_counts = _value_counts(trigrams)
    return np.concatenate(
        [
            np.sqrt(
                np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS) / n_words
            ),
            np.bincount(
                np.minimum(lengths, MAX_WORD_LENGTH), minlength=MAX_WORD_LENGTH + 1
            )[1:]
            / n_words,
            [
                math.log1p(len(word_counts)) / math.log1p(n_words),
                (word_counts == 1).sum() / n_words,
                word_counts.max(initial=0) / n_words,
                (len(trigrams) - len(trigram_counts)) / n_words,
                (hashes[1:] == hashes[:-1]).sum() / n_words,
                (lengths <= 3).sum() / n_words,
                math.sqrt(cleaned.count(b"# ") / n_words),
                sum(map(bytes.isupper, words)) / n_words,
            ],
        ]
    )


def page_features(text: bytes, fields: list[str | None]) -> np.ndarray:
    """Extract hashed metadata (e.g. source) plus size, layout and character-class features."""
    hashed_fields = np.zeros(FIELD_BUCKETS)
    for index, value in enumerate(fields):
        hashed_fields[crc32(f"{index}={value}".encode()) % FIELD_BUCKETS] = 1
    size = max(len(text), 1)
    lines = text.splitlines() or [b""]
    histogram = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    class_ratios = _IS_IN_CLASS @ histogram / size
    layout = [
        math.log(size),
        size**-0.5,
        min(len(compress(text, 1)) / size, 1.0),
        math.log(size / len(lines)),
        len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
    return np.concatenate([hashed_fields, class_ratios, np.sqrt(class_ratios), layout])


def _value_counts(values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct value."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return np.diff(run_starts, append=len(sorted_values))
