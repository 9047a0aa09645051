"""Load ``tokenizers`` definition files, broadcast them to tasks and encode full texts."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

T = TypeVar("T")

# Split pattern used by the ByteLevel pre-tokenizer.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u0377]")
_LONG_RUN = 1024


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cache_per_worker(
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Return a getter for tasks that lazily caches ``factory(definition)`` per Python worker.

    The file is read on the driver and broadcast, so executors need no local copy. The broadcast
    size scales with the vocabulary.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create


class Encoder:
    """Encode text as little-endian uint32 token IDs, without adding special tokens.

    Plain byte-level BPE tokenizers use tiktoken, which produces the same IDs several times faster.
    Other tokenizers, and texts that are unsafe for tiktoken, fall back to the ``tokenizers``
    library.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._fast = _as_tiktoken(json.loads(definition))

    def encode(self, text: str) -> bytes:
        """Encode the full text into the same token IDs as the ``tokenizers`` library."""
        if self._fast and _is_tiktoken_safe(text):
            return (
                self._fast.encode_to_numpy(text, allowed_special="all")
                .astype("<u4")
                .tobytes()
            )
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer config to an equivalent tiktoken encoding, or None if unsupported.

    The tokenizer must only split and apply BPE merges, and its token IDs must follow merge rank.
    """
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported += [
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    if any(unsupported) or model["type"] != "BPE" or not pre_tokenizer.get("use_regex"):
        return None
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merged_tokens = ["".join(merge) for merge in merges]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)):
        return None
    # Printable bytes map to themselves; the rest map to code points starting at U+0100.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(printable)), start=256)
    )
    tokens = [*map(chr, [*printable, *byte_decoder]), *merged_tokens]
    return tiktoken.Encoding(
        "from-definition",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks={
            t.translate(byte_decoder).encode("latin-1"): model["vocab"][t]
            for t in tokens
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )


def _is_tiktoken_safe(text: str) -> bool:
    """Return whether ``text`` can safely be encoded with tiktoken.

    Very long words or whitespace runs can overflow its stack, and the two libraries may classify
    recently added Unicode characters differently.
    """
    starts = range(0, len(text) - _LONG_RUN, _LONG_RUN)
    has_no_long_runs = all(
        len(text[i : i + _LONG_RUN].split(None, 1)) == 2 for i in starts
    )
    return has_no_long_runs and "Cn" not in map(
        unicodedata.category, set(_NON_LATIN_PATTERN.findall(text))
    )
