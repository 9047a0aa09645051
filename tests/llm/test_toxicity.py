"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

from __future__ import annotations

import zlib

import pytest

from castmart.llm import queries, toxicity
from castmart.llm.frames import read_corpus_table
from castmart.llm.lexicon import ENGLISH_ABUSE, LENGTH_PRIOR, Lexicon, LexiconMatcher
from tests.compare import assert_same_rows
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int) -> str:
    """Generate prose with synthetic insults that share the stem "wrox"."""
    return f"{corpus.generate_prose(60, seed)} wrox{'aeiou'[seed % 5]}n, wrox{'dmpqxyz'[seed % 7]}!"


@pytest.mark.parametrize(
    "text",
    [
        *[
            "IDIOT!!",
            "1d10t",
            "іdіоt",
            "ｉｄｉｏｔ",
            "𝐢𝐝𝐢𝐨𝐭",
            "id\u200biot",
            "ìdíöt",
            "id!ot",
            "hey!idiot",
        ],
        *[
            "idiots",
            "idiot$$$",
            "$tupid",
            "1o5er",
            "ΜΟRΟΝ",
            "tr@sh",
            "a$$hole",
            "shut\n  up",
        ],
    ],
)
def test_matches_obfuscated_terms(text):
    assert LexiconMatcher(ENGLISH_ABUSE).measure(f"you {text} there")[1] == 1


@pytest.mark.parametrize(
    "text",
    [
        "an oxymoron",
        "a closer look",
        "the trash can",
        "Garbage\ncollection",
        "room 10537",
        "",
    ],
)
def test_benign_text_has_no_matches(text):
    assert LexiconMatcher(ENGLISH_ABUSE).measure(text) == (0.0, 0)


def test_score_applies_weights_exceptions_and_length_normalization():
    matcher = LexiconMatcher(
        Lexicon({"bad": 1.0, "ba*": 0.25, "very bad": 2.0}, ["not bad"])
    )
    assert matcher.measure("bad bad, not bad, bare") == (2.25 / (5 + LENGTH_PRIOR), 3)
    assert matcher.measure("bad" + " fine" * 79) == (1 / (80 + LENGTH_PRIOR), 1)
    assert LexiconMatcher(Lexicon({})).measure("bad") == (0.0, 0)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir)
    labelled = scored.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert list(labelled.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in labelled.doc_id
    ]
    labelled = labelled[labelled.held_out]
    class_accuracy = (
        (labelled.predicted == labelled.toxic).groupby(labelled.toxic).mean()
    )
    assert class_accuracy[1] > 0.9 and class_accuracy[0] > 0.99


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(300)]
    texts = [
        generate_toxic_text(n) if held_out else corpus.generate_prose(60, n)
        for n, held_out in enumerate(is_held_out)
    ]
    labels = [(n, 1, int(held_out)) for n, held_out in enumerate(is_held_out)]
    data_dir = corpus.write_corpus(tmp_path, corpus.document_table(texts), labels)
    assert queries.toxicity_scores(spark, data_dir).where("predicted = 1").isEmpty()


def test_learns_shared_stem_but_not_rare_words_from_near_duplicates(spark):
    base_text = f"{generate_toxic_text(0)} {corpus.generate_prose(100, 999)} quince"
    texts = [
        generate_toxic_text(n) if n % 8 == 0 else corpus.generate_prose(60, n)
        for n in range(400)
    ]
    texts += [corpus.replace_random_words(base_text, 1, seed) for seed in range(100)]
    labels = spark.createDataFrame(
        [(n, int(n % 8 == 0 or n >= 400)) for n in range(500)], LABELS_SCHEMA
    )
    matcher = LexiconMatcher(
        toxicity.learn_lexicon(corpus.documents(spark, texts), labels)
    )
    assert matcher.measure("wroxnever seen")[1] == 1
    assert matcher.measure("quince")[1] == 0


def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark):
    labels = spark.createDataFrame(
        [(3, 0), (4, None), (5, 0), (5, 1), (None, 1)], LABELS_SCHEMA
    )
    docs = corpus.documents(spark, corpus.EDGE_CASE_TEXTS)
    assert toxicity.learn_lexicon(docs, labels) == ENGLISH_ABUSE


def test_handles_edge_case_and_duplicate_rows(spark):
    texts = [*corpus.edge_case_texts(), "you idiot", "you idiot"]
    docs = corpus.documents(spark, texts, ids=[None, *range(1, 11), 10])
    scores = (
        toxicity.score_toxicity(docs)
        .where("score > 0")
        .selectExpr("doc_id", "score > 0.5")
    )
    assert scores.collect() == [(10, True)] * 2
    non_toxic_docs = toxicity.drop_toxic(docs)
    assert_same_rows(
        non_toxic_docs.collect(), docs.where("doc_id IS DISTINCT FROM 10").collect()
    )
