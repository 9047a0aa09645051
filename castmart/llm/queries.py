"""Corpus operators with production settings, exposed as queries taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    greatest,
    size,
    when,
)

from castmart.llm import (
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality,
    token_counts,
    toxicity,
)
from castmart.llm.frames import read_corpus_table
from castmart.llm.labels import held_out
from castmart.llm.lexicon import Lexicon
from castmart.llm.tokenizing import resolve_tokenizer_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and pick a canonical document per group."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return duplicates.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    config = near_dedup.SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), config
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the characters that fit within a 2,048-token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER), [TOKEN_LIMIT]
    )
    return counts.select(
        *["doc_id", "n_bytes", "n_tokens"],
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("fitting_chars")[0].alias("chars_within_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_prediction(
        quality.score_quality(docs, _training_labels(spark, data_dir))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on labels outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_prediction(
        toxicity.score_toxicity(docs, train_toxicity_lexicon(spark, data_dir))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, with a checksum of each chunk's token IDs."""
    packed = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        payload=crc32,
    )
    return packed.withColumnRenamed("ids", "ids_crc32").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    plan = plan_training_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with positions for the three most common."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    phrases = F.filter("detections", lambda detection: detection["kind"] == "phrase")
    min_score = when(size("base") > 0, licenses.CONFIDENCE["phrase"])
    return scanned.withColumn("base", phrases).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(concat("base.label", "labels")).alias("labels"),
        greatest("score", min_score).alias("score"),
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a 1.5x mix with round-robin source weights 3, 1, 2 and at most 2 copies per document."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights([3, 1, 2]), scale=1.5, max_copies=2
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labels in ``data_dir``, excluding the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.learn_lexicon(docs, _training_labels(spark, data_dir))


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def _with_prediction(scores: DataFrame) -> DataFrame:
    """Add the held-out flag and the predicted label to ``scores``."""
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    detail_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *detail_cols
    )


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
