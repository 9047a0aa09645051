"""Score toxicity with a weighted lexicon, and extend the lexicon from labelled documents.

Scoring is a single pass with no shuffle. Training reads a bounded sample, adds the words and stems
that occur almost exclusively in toxic documents, in any language, and then tunes the threshold.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    when,
)

from castmart.llm.frames import decodable_text
from castmart.llm.labels import sample_labels
from castmart.llm.lexicon import (
    ENGLISH_ABUSE,
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
    normalise_words,
)
from castmart.llm.shingles import shingle_hashes
from castmart.llm.tasks import make_row_udf, map_rows
from castmart.session import release_materialized, materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_VOTES = 8
# Assumed share of an abusive term's occurrences that are in toxic documents, and the prior odds
# that a term is abusive.
TERM_PRECISION = 0.9
TERM_PRIOR_ODDS = 1e-3
# Documents that share any of their k smallest shingle hashes are treated as duplicates.
DUPLICATE_KEYS = 4


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1; toxic if >= 0.5), ``density`` and ``hits`` per row.

    ``density`` is the total match weight divided by the word count. If several terms start at the
    same word, only the highest-weighted counts. Matches inside an exception phrase are ignored.

    Null or empty text scores 0. Long texts are not truncated, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select(
        "doc_id", _make_score_udf(lexicon)(decodable_text()).alias("toxicity")
    )
    return scored.select("doc_id", "toxicity.*")


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, preserving all columns."""
    return docs.filter(_make_score_udf(lexicon)(decodable_text())["score"] < 0.5)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_ABUSE,
    max_labelled: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with terms learned from ``labels`` (``doc_id``, ``toxic``).

    Reads at most ``max_labelled`` labelled documents and adds up to ``max_terms`` terms, ranked by
    log-odds. Returns the seed lexicon unchanged unless both classes are present.
    """
    sampled_labels = broadcast(sample_labels(labels, "toxic", max_labelled))
    texts = docs.select("doc_id", decodable_text().alias("text"))
    sample = materialize(texts.join(sampled_labels, "doc_id"))
    doc_weights = materialize(_duplicate_weights(sample))
    class_totals = dict(doc_weights.groupBy("label").sum("voice").collect())
    lexicon = seed_lexicon
    if len(class_totals) == 2:
        weighted = sample.drop("label").join(broadcast(doc_weights), "doc_id")
        terms = _find_toxic_terms(
            weighted, class_totals[1] / sum(class_totals.values()), max_terms
        )
        learned = {term.term: term.weight for term in _drop_redundant_stems(terms)}
        seed_overrides = {
            t: w for t, w in seed_lexicon.weights.items() if w > learned.get(t, 0)
        }
        lexicon = replace(seed_lexicon, weights=learned | seed_overrides)
        lexicon = replace(lexicon, limit=_tune_threshold(weighted, lexicon))
    release_materialized(sample)
    release_materialized(doc_weights)
    return lexicon


def _make_score_udf(lexicon: Lexicon):
    matcher = LexiconMatcher(lexicon)

    def score(text: str) -> tuple[float, float, int]:
        density, hits = matcher.measure(text)
        return lexicon.score(density), density, hits

    return make_row_udf(score, "score double, density double, hits long")


def _duplicate_weights(sample: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``voice``, a sample weight of 1 / duplicate group size.

    Without this weighting, every rare word in a heavily duplicated toxic document would look
    abusive.
    """

    def emit_min_hashes(doc_id: int, label: int, text: bytes) -> Iterator[tuple]:
        for key in shingle_hashes(text, 3)[:DUPLICATE_KEYS].view(np.int64).tolist() or [
            0
        ]:
            yield doc_id, label, key

    texts = sample.select("doc_id", "label", col("text").cast("binary"))
    keys = map_rows(texts, emit_min_hashes, "doc_id long, label int, key long")
    with_counts = keys.join(
        broadcast(keys.groupBy("key").count().filter("count > 1")), "key", "left"
    )
    doc_weight = 1 / coalesce(F.max("count"), lit(1))
    return with_counts.groupBy("doc_id", "label").agg(doc_weight.alias("voice"))


def _find_toxic_terms(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> list[Row]:
    """Return likely and borderline abusive terms, with their per-class votes and weight.

    Each document contributes one vote per distinct word. A stem gets one vote per word form, up to
    ``MAX_VOTES``. Benign terms may have 1.5x the average toxic rate, since languages and topics
    differ.
    """

    def extract_terms(label: int, doc_weight: float, text: str) -> Iterator[tuple]:
        words = set(normalise_words(text))
        stem_counts = Counter(
            w[:n] + STEM_WILDCARD for n in STEM_LENGTHS for w in words if len(w) > n
        )
        terms_by_votes = defaultdict(list, {1: list(words)})
        for stem, count in stem_counts.items():
            terms_by_votes[min(count, MAX_VOTES)].append(stem)
        return (
            (label, doc_weight, votes, terms) for votes, terms in terms_by_votes.items()
        )

    schema = "label int, voice double, votes int, terms array<string>"
    doc_terms = map_rows(sample.select("label", "voice", "text"), extract_terms, schema)
    weighted_votes = col("votes") * col("voice")
    counts = doc_terms.withColumn("term", explode("terms")).groupBy("term")
    counts = counts.agg(
        F.round(F.sum(weighted_votes * col("label")), 6).alias("toxic"),
        F.round(F.sum(weighted_votes * (1 - col("label"))), 6).alias("clean"),
        count_if((col("votes") > 1) & (col("label") == 1)).alias("varied"),
    )
    baseline_rate = min(1.5 * toxic_rate, 0.9 * TERM_PRECISION)
    toxic, clean = col("toxic"), col("clean")
    log_odds = (
        math.log(TERM_PRIOR_ODDS)
        + toxic * math.log(TERM_PRECISION / baseline_rate)
        + clean * math.log((1 - TERM_PRECISION) / (1 - baseline_rate))
    )
    weight = toxic / (toxic + clean) / (1 + exp(-log_odds))
    is_word = ~col("term").endswith(STEM_WILDCARD)
    candidates = counts.filter(
        (log_odds > -2) & (toxic > clean) & (is_word | (col("varied") > 1))
    )
    top_terms = candidates.orderBy(desc(log_odds), "term").limit(max_terms)
    return top_terms.select("term", "toxic", "clean", weight.alias("weight")).collect()


def _drop_redundant_stems(terms: list[Row]) -> list[Row]:
    """Drop stems dominated by one longer term, or adding too many clean votes over longer stems."""
    stems_by_prefix = defaultdict(list)
    words_by_prefix = defaultdict(list)
    for term in terms:
        if term.term.endswith(STEM_WILDCARD):
            stems_by_prefix[term.term[:-2] + STEM_WILDCARD].append(term)
        else:
            for length in STEM_LENGTHS:
                words_by_prefix[term.term[:length] + STEM_WILDCARD].append(term)

    def should_keep(term: Row) -> bool:
        children = stems_by_prefix[term.term]
        if any(
            other.toxic >= 0.8 * term.toxic
            for other in [*children, *words_by_prefix[term.term]]
        ):
            return False
        residual_toxic = max(term.toxic - sum(child.toxic for child in children), 0)
        residual_clean = term.clean - sum(child.clean for child in children)
        return (
            not children or residual_clean <= 0.1 * residual_toxic + 0.01 * term.toxic
        )

    return list(filter(should_keep, terms))


def _tune_threshold(sample: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold that minimizes the weighted classification error.

    Ties go to the candidate closest to the current threshold.
    """
    steps = sorted(range(-8, 17), key=abs)
    thresholds = [lexicon.limit * 2 ** (step / 4) for step in steps]
    scored = sample.withColumn("density", _make_score_udf(lexicon)("text")["density"])
    is_toxic = col("label") == 1
    doc_weight = col("voice")
    errors = [
        when((col("density") >= t) != is_toxic, doc_weight).otherwise(0)
        for t in thresholds
    ]
    error_totals = list(
        scored.agg(*[F.round(F.sum(error), 6) for error in errors]).first()
    )
    return thresholds[error_totals.index(min(error_totals))]
