from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from castmart.llm import packing, queries
from castmart.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import corpus


def encode_documents(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def best_fit_decreasing(lengths: list[int], window_size: int) -> list[int]:
    """Return the sorted window fill levels from brute-force best-fit-decreasing bin packing."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        if best_fit := max(
            (used for used in fill_levels if used + length <= window_size), default=0
        ):
            fill_levels.remove(best_fit)
        fill_levels.append(best_fit + length)
    return sorted(fill_levels)


@given(
    st.integers(1, 40).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
def test_put_selects_best_fit_window(case):
    window_size, lengths = case
    windows = packing.BestFitWindows(window_size)
    free_space = []
    for length in lengths:
        best_fit = min((free for free in free_space if free >= length), default=None)
        window_index, offset = windows.put(length)
        if best_fit is None:
            assert window_index == len(free_space)
            free_space.append(best_fit := window_size)
        assert free_space[window_index] == best_fit == window_size - offset
        free_space[window_index] -= length


def test_encoder_matches_reference_tokenizer_on_characters_and_tokens():
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x32400)])
    texts = [f"a{c}'s1{c}1.{c}. {c}{c} b" for c in characters]
    tokens = tokenizer.decode_batch([[token_id] for token_id in range(50_257)], False)
    texts += [*tokens, *map("".join, zip(tokens, map(str.strip, tokens[::-1])))]
    texts += ["a" * 300_000, " " * 1_100_000 + "x"]
    encoded = [[*memoryview(encoder.encode(text)).cast("I"), 0] for text in texts]
    assert [
        t
        for t, ids, expected in zip(texts, encoded, encode_documents(texts))
        if ids != expected
    ] == []


def test_each_token_belongs_to_exactly_one_piece(spark, any_corpus):
    texts = corpus.read_texts_by_id(any_corpus)
    expected = []
    for doc_id, ids in zip(texts, encode_documents(texts.values())):
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, start, len(piece), checksum, len(ids)))
    pieces = queries.packed_pieces(spark, any_corpus).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert sorted(lengths) == best_fit_decreasing(
        [piece.length for piece in pieces], 1024
    )


def test_sequences_contain_all_document_copies_and_are_padded(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 20)
    texts = [*corpus.EDGE_CASE_TEXTS, *(corpus.generate_prose(n, n) for n in range(60))]
    docs_df = corpus.documents(spark, texts)
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_documents(
        docs_df.union(docs_df), path, window=48, end_id=0, spread_repeats=True
    )
    pieces = packed_df.collect()
    sequences = {}
    for sequence in packing.assemble_sequences(packed_df, 48, pad_id=70_000).collect():
        ids = sequences[sequence.sequence_id] = list(memoryview(sequence.ids).cast("I"))
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [70_000] * padding
    unpacked = defaultdict(list)
    for p in sorted(pieces, key=lambda piece: piece.start):
        unpacked[p.doc_id, p.copy] += sequences[p.sequence_id][
            p.offset : p.offset + p.length
        ]
    expected = enumerate(encode_documents(texts))
    assert unpacked == {
        (doc_id, copy): ids for doc_id, ids in expected for copy in (0, 1)
    }
    assert len(sequence_lengths(pieces)) == len(sequences)


def test_packing_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 30)
    docs_df = corpus.documents(
        spark, ["same length"] * 100, ids=[None, None, 1, 1, *range(2, 98)]
    )
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    runs = [
        packing.pack_documents(docs_df.repartition(n), path, 16, 0).collect()
        for n in (1, 7)
    ]
    assert len(runs[0]) == 100
    assert_same_rows(*runs)
