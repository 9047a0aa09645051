"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Truncating a text can change its last tokens, so prefix counts cannot be read from token offsets.
However, every contiguous run of tokens in a BPE encoding is itself a valid encoding (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). A prefix therefore encodes as a shorter prefix
plus the unique compatible last token, giving ``count[i] = count[i - len(token)] + 1``.

Counts are delta-encoded as *steps*: one signed byte per code point, holding the change in token
count. The cumulative sum of the steps gives the count for every prefix.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate, compress
from operator import sub

from tokenizers.pre_tokenizers import ByteLevel

from castmart.llm.tasks import MemoCache
from castmart.llm.tokenizing import load_tokenizer

# The characters with Unicode's White_Space property.
WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
# A word and its leading whitespace. Tokens never cross segment boundaries.
SEGMENT = re.compile(
    f"[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+"
)
# Fast path: most segments are one piece of Latin letters plus an optional piece of punctuation.
_PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")

# Number of leading bytes whose table is read from the cache, indexed by piece length.
_HEAD_BYTES = (0, 0, 0, 0, 0, 4, 4, 4, 7)
# Maximum context, in characters, that the pre-tokenizer needs to determine a piece boundary.
_SPLIT_CONTEXT = 16
# A tokenizer is accepted only if our count matches the library's for every prefix of this text.
_PROBE_TEXT = "We're oNe  two.\n\n\t3 456,\r\n e\u0301 -\xa0ok? \n"

# DP table. For each prefix of a piece: last token, mid-word token count and whole-word token count.
Table = tuple[list[int], list[int], list[int]]


class MergeTable:
    """A byte-level BPE model, applied to one pre-tokenized piece at a time."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left], vocabulary[right]] = rank
            self._made_by[vocabulary[left + right]] = (
                rank,
                vocabulary[left],
                vocabulary[right],
            )
        if len(self._made_by) < len(self._ranks):
            raise ValueError(
                "prefix counts need a model in which one merge makes each token"
            )

        def filter_reachable(tokens: dict[str, int]) -> dict[str, int]:
            return {
                t: id_
                for t, id_ in tokens.items()
                if len(t) == 1 or id_ in self._made_by
            }

        self._inner = self._final = filter_reachable(vocabulary)
        if word_suffix:
            final = {t: id_ for t, id_ in vocabulary.items() if t.endswith(word_suffix)}
            self._inner = filter_reachable(
                {t: id_ for t, id_ in vocabulary.items() if t not in final}
            )
            self._final = filter_reachable(
                {t.removesuffix(word_suffix): id_ for t, id_ in final.items()}
            )
        self._longest_token = max(map(len, vocabulary))
        self._may_follow = MemoCache(self._stay_apart)
        self._of_head = MemoCache(self.table, capacity=250_000)
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._continuations = {
            to_byte_level(chr(code))[0][0][1] for code in range(0x80, 0xC0)
        }

    def steps(self, piece: str) -> bytes:
        """Return the steps for a piece in byte-level encoding (one character per byte)."""
        _, _, counts = self.table(piece)
        if not piece.isascii():
            is_char_boundary = [byte not in self._continuations for byte in piece]
            counts = list(compress(counts, [*is_char_boundary, True]))
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def table(self, piece: str) -> Table:
        """Build a piece's DP table. Many words share a prefix, so start from a cached one."""
        prefix_len = _HEAD_BYTES[min(len(piece), len(_HEAD_BYTES) - 1)]
        return self._extended(
            self._of_head[piece[:prefix_len]] if prefix_len else ([-1], [0], [0]), piece
        )

    def count_with_ending(
        self, piece: str, table: Table, prefix_len: int, suffix: str
    ) -> int:
        """Count tokens in ``piece[:prefix_len] + suffix``, looking back one maximum token length."""
        start = max(prefix_len - self._longest_token, 0)
        table_slice = tuple(column[start : prefix_len + 1] for column in table)
        _, _, counts = self._extended(table_slice, piece[start:prefix_len] + suffix)
        return counts[-1]

    def _extended(self, table: Table, piece: str) -> Table:
        """Extend a prefix's DP table to cover the whole piece."""
        last_tokens, inner_counts, final_counts = map(list, table)
        for end in range(len(last_tokens), len(piece) + 1):
            start, token = self._last_token(self._inner, piece, end, last_tokens)
            last_tokens.append(token)
            inner_counts.append(inner_counts[start] + 1)
            if self._final is not self._inner:
                start, _ = self._last_token(self._final, piece, end, last_tokens)
            final_counts.append(inner_counts[start] + 1)
        return last_tokens, inner_counts, final_counts

    def _last_token(
        self, tokens: dict[str, int], piece: str, end: int, last_tokens: list[int]
    ) -> tuple[int, int]:
        """Return the start and id of the only token ending at ``end`` that can follow its prefix."""
        for start in range(end - 1, 0, -1):
            token = tokens.get(piece[start:end])
            if token is not None and self._may_follow[last_tokens[start], token]:
                return start, token
        return 0, tokens[piece[:end]]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check whether encoding two tokens' concatenated bytes yields the same two tokens.

        Undoes their merges in reverse order, checking at each step that no merge across the boundary
        takes priority over the one just undone. On equal rank, the leftmost merge applies first.
        """
        (left, right), rank_limit, no_merge = pair, math.inf, (-1, 0, 0)
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._made_by.get(left, no_merge)
            right_rank, right_start, _ = self._made_by.get(right, no_merge)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False


class PrefixCounter:
    """Steps of whole texts, for a byte-level BPE tokenizer of the ``tokenizers`` library.

    Each distinct word is worked out once, with the library's normaliser and splitter. Time is
    linear in the text, except that accents stacked on one letter are recounted as each is added.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = load_tokenizer(definition)
        config = json.loads(definition)
        is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
        if config["model"]["type"] != "BPE" or not is_byte_level:
            raise ValueError("prefix counts need a byte-level BPE tokenizer")
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._ignored = "" if self._split(" ") else WHITESPACE_CHARS
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._of_char = MemoCache(self._normalise)
        self._as_piece = [
            "".join(piece for piece, _ in self._split(self._normalise(chr(code))))
            for code in range(256)
        ]
        self._merges = MergeTable(config["model"])
        self._of_piece = MemoCache(self._merges.steps, capacity=690_000)
        self._of_segment = MemoCache(self._segment_steps, capacity=690_000)

        for end, count in enumerate(
            accumulate(array("b", self.steps(_PROBE_TEXT))), start=1
        ):
            if count != len(
                tokenizer.encode(_PROBE_TEXT[:end], add_special_tokens=False)
            ):
                raise ValueError(
                    "prefix counts do not support how this tokenizer splits words"
                )

    def steps(self, text: str) -> bytes:
        """Return the change in token count at each code point."""
        return b"".join(map(self._of_segment.__getitem__, SEGMENT.findall(text)))

    def _segment_steps(self, segment: str) -> bytes:
        """Return a segment's steps, treating a special token as ordinary text until it is complete."""
        if not self._added.search(segment):
            match = _PLAIN_WORD.fullmatch(segment)
            return (
                self._plain_steps(*match.groups())
                if match
                else self._ordinary_steps(segment)
            )
        steps = array("b")
        for special in self._added.finditer(segment):
            steps.frombytes(
                self._ordinary_steps(segment[len(steps) : special.end() - 1])
            )
            steps.append(1 - sum(steps[special.start() :]))
        return steps.tobytes() + self._ordinary_steps(segment[len(steps) :])

    def _plain_steps(self, word: str, punctuation: str) -> bytes:
        if punctuation:
            return self._of_segment[word] + self._of_segment[punctuation]
        return self._of_piece[word.translate(self._as_piece)].rjust(len(word), b"\0")

    def _ordinary_steps(self, text: str) -> bytes:
        word = text.lstrip(self._ignored)
        normalised = "".join(map(self._of_char.__getitem__, word))
        if len(normalised) == len(word) and (
            word.isascii() or normalised == self._normalise(word)
        ):
            return self._normal_steps(normalised).rjust(len(text), b"\0")
        return self._recomposed_steps(word).rjust(len(text), b"\0")

    def _normal_steps(self, normalised: str) -> bytes:
        """Return the steps for a normalised segment.

        A prefix pre-tokenizes into the same pieces, truncated, except in two cases that are recounted:
        inside a contraction, and at the last character of a whitespace run, which would otherwise
        attach to the next word.
        """
        pieces = self._split(normalised)
        steps = bytearray(len(normalised))
        for piece, (start, end) in pieces:
            steps[start:end] = self._of_piece[piece]
        if "'" in normalised or normalised[1:2].isspace():
            signed = memoryview(steps).cast("b")
            for _, (start, _) in reversed(pieces):
                begin, stop = (
                    (start, start + 2) if normalised[start] == "'" else (0, start + 1)
                )
                if stop < len(normalised) and (
                    normalised[start] == "'" or normalised[start] in WHITESPACE_CHARS
                ):
                    correction = self._count(normalised[begin:stop]) - sum(
                        signed[begin:stop]
                    )
                    signed[stop - 1] += correction
                    signed[stop] -= correction
        return bytes(steps)

    def _recomposed_steps(self, word: str) -> bytes:
        """Return the steps for a word that normalisation composes, decomposes or reorders."""
        normalised = self._normalise(word)
        totals = [0, *accumulate(array("b", self._normal_steps(normalised)))]
        count_with_tail = self._tail_counter(normalised)
        counts, stable_len, cluster = [0], 0, ""
        for char in word:
            if self._begins_cluster(cluster, char):
                stable_len = stable_len + len(self._normalise(cluster))
                cluster = ""
            cluster += char
            tail = self._normalise(cluster)
            if normalised.startswith(tail, stable_len):
                counts.append(totals[stable_len + len(tail)])
            else:
                counts.append(count_with_tail(stable_len, tail))
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _tail_counter(self, normalised: str) -> Callable[[int, str], int]:
        """Build a token counter for ``normalised[:stable_len] + tail`` that re-splits only the end."""
        pieces, spans = zip(("", (0, 0)), *self._split(normalised))
        starts = [start for start, _ in spans]
        tables = list(map(self._merges.table, pieces))
        token_offsets = [0, *accumulate(counts[-1] for _, _, counts in tables)]
        byte_offsets = [0, *accumulate(len(char.encode()) for char in normalised)]

        def count_with_tail(stable_len: int, tail: str) -> int:
            context_start = max(stable_len - _SPLIT_CONTEXT, 0)
            index = bisect_right(starts, context_start) - 1
            start, end = spans[index]
            restart = max(start, min(context_start, end - _SPLIT_CONTEXT))
            new_pieces = [
                piece for piece, _ in self._split(normalised[restart:stable_len] + tail)
            ]
            suffix, *remaining = new_pieces or [""]
            prefix_len = byte_offsets[restart] - byte_offsets[start]
            n_tokens = self._merges.count_with_ending(
                pieces[index], tables[index], prefix_len, suffix
            )
            return (
                token_offsets[index] + n_tokens + sum(map(self._count_piece, remaining))
            )

        return count_with_tail

    def _begins_cluster(self, cluster: str, char: str) -> bool:
        """Check that no text from ``char`` onward can affect how ``cluster`` is normalised."""
        if unicodedata.combining(unicodedata.normalize("NFD", char)[0]):
            return False
        return (
            self._normalise(cluster + char)
            == self._normalise(cluster) + self._of_char[char]
        )

    def _count(self, normalised: str) -> int:
        return sum(self._count_piece(piece) for piece, _ in self._split(normalised))

    def _count_piece(self, piece: str) -> int:
        return sum(array("b", self._of_piece[piece]))
