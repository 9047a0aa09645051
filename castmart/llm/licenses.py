"""Detect licence statements using prioritised signature rules.

Text is tokenised into words, so case, punctuation, line breaks and comment markers are ignored.
The rules in ``license_rules.txt`` are regular expressions over those words. Each rule has a keyword
prefilter, so most documents skip regex matching entirely. When detections overlap, the higher
priority wins; at equal priority, a detection contained in another is suppressed.
The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    create_map,
    lit,
    transform,
)

from castmart.llm.frames import text_or_empty
from castmart.llm.tasks import map_rows

# Match confidence for each rule kind, ordered from highest to lowest priority.
CONFIDENCE = {
    "denial": 0.0,
    "tag": 0.99,
    "text": 0.95,
    "notice": 0.9,
    "link": 0.8,
    "name": 0.6,
    "phrase": 0.5,
}
# Macros used in rule patterns. In a text with an SPDX tag, each term of its expression is a match.
PATTERN_MACROS = {
    "<v>": "(?:v ?|ver |version )?",
    "<licence>": "licen[cs]e",
    "<under>": "(?:licen[cs]ed|released|distributed|available|provided|published) under"
    " (?:the terms of )?(?:the |an? )?",
    "<later>": "(?:or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?)",
    "<...>": "(?:[^ ]+ ){0,12}?",
    "<spdx>": "(?:spdx license identifier|or|and) ",
    "<cc>": "creative commons (?:licen[cs]e )?",
}
DETECTION_SCHEMA = "struct<label string, kind string, first_word long, end_word long, suppressed boolean>"

_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


class Rule(NamedTuple):
    """A licence signature whose ``pattern`` runs only on texts with a word in ``keywords``."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


def builtin_rules() -> list[Rule]:
    """Load the rules bundled with the library, in file order."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules from ``label keywords pattern`` lines grouped under ``[kind]`` headers."""
    rules, kind = [], ""
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(label, kind, tuple(keywords.split(",")), pattern))
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan each document for licence statements.

    Returns ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``. ``detections`` lists
    every match in text order, with its word span and whether another match suppressed it.
    ``labels`` holds the sorted, distinct licences of the unsuppressed matches other than denials,
    and ``score`` (0 to 1) is the highest confidence among those matches.

    Null text is treated as empty: it has no words or labels and scores 0. Long texts are not
    truncated, and ties go to the earlier rule. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    scanner = LicenseScanner(builtin_rules() if rules is None else rules)

    def scan_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        words = split_words(text)
        yield doc_id, len(words), scanner.detect(words)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
    scanned = map_rows(
        texts,
        scan_document,
        f"doc_id long, n_words long, detections array<{DETECTION_SCHEMA}>",
    )
    valid_detections = F.filter(
        "detections", lambda d: ~d["suppressed"] & (d["kind"] != "denial")
    )
    confidence = create_map(
        *[lit(part) for entry in CONFIDENCE.items() for part in entry]
    )
    max_confidence = array_max(
        transform(valid_detections, lambda detection: confidence[detection["kind"]])
    )
    labels = array_sort(array_distinct(valid_detections["label"]))
    return scanned.withColumns(
        {"labels": labels, "score": coalesce(max_confidence, lit(0.0))}
    )


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


class LicenseScanner:
    """Matches compiled rules, using an inverted keyword index to select candidates."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = list(rules)
        self._priorities = [list(CONFIDENCE).index(rule.kind) for rule in rules]
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_index)
        self._keywords = frozenset(self._gated)

    def detect(self, words: list[bytes]) -> list[tuple[str, str, int, int, bool]]:
        """Return all matches in text order, as tuples conforming to ``DETECTION_SCHEMA``."""
        spans_by_word: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        detections = []
        for priority, _, rule_index, start, end in sorted(self._matches(words)):
            overlaps = {
                span
                for word_index in range(start, end)
                for span in spans_by_word[word_index]
            }
            suppressed = any(
                other_priority < priority or (other_start <= start and end <= other_end)
                for other_priority, other_start, other_end in overlaps
            )
            if not suppressed:
                for word_index in range(start, end):
                    spans_by_word[word_index].append((priority, start, end))
            rule = self._rules[rule_index]
            detections.append((rule.label, rule.kind, start, end, suppressed))
        return sorted(detections, key=lambda detection: detection[2])

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(priority, -length, rule_index, start, end)`` tuples that sort by precedence."""
        candidate_rules = {
            i
            for keyword in self._keywords.intersection(words)
            for i in self._gated[keyword]
        }
        line = b" %s " % b" ".join(words) if candidate_rules else b""
        for rule_index in candidate_rules:
            start = prev_offset = 0
            for match in self._patterns[rule_index].finditer(line):
                start += line.count(b" ", prev_offset, match.start())
                prev_offset = match.start()
                length = match[0].count(b" ")
                yield self._priorities[
                    rule_index
                ], -length, rule_index, start, start + length
