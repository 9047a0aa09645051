"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
CONVERSATIONS = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "identity",
        "place",
        "digest",
        "content",
        "chars",
        "salt",
        "size",
        "node",
    ),
    *(
        "component",
        "bucket",
        "score",
        "label",
        "copies",
        "repeat",
        "length",
        "ids",
        "part",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "no\xa0break \x1cand\x85 other blanks",
    "nul\0inside 😀 é İstanbul ΟΔΟΣ 中文没有空格",
    "it's <|endoftext|> they're  here\n\n",
]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences and lines of random pseudo-words, where short words recur most often."""
    rng = random.Random(seed)
    syllables = "ba ke mi no ru sa te vo zu ga hé fü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(word + separator for word, separator in zip(words, separators))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return ``EDGE_CASE_TEXTS`` plus a very long text and a single very long word."""
    return [*EDGE_CASE_TEXTS, generate_prose(60_000, seed=0), "ab" * 20_000]


def document_table(texts: Sequence[str | None], ids=None, sources=None) -> pa.Table:
    """Build an Arrow documents table with some null languages and, by default, null sources."""
    ids = list(range(len(texts)) if ids is None else ids)
    sources = sources or [[None, "web", "books"][n % 3] for n in range(len(texts))]
    languages = [["en", None][n % 2] for n in range(len(texts))]
    char_counts = [None if text is None else len(text) for text in texts]
    return pa.table(
        [ids, list(texts), languages, list(sources), char_counts], schema=DOCUMENTS
    )


def documents(spark: SparkSession, texts: Sequence[str | None], **columns) -> DataFrame:
    """Return ``document_table`` as a 3-partition DataFrame, adding columns that may collide."""
    df = spark.createDataFrame(document_table(texts, **columns)).repartition(3)
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def write_corpus(data_dir: Path, docs: pa.Table, labels=(), conversations=()) -> str:
    """Write the three corpus tables as Parquet; labels and conversations are lists of tuples."""
    pq.write_table(docs, data_dir / "documents.parquet")
    for name, schema, rows in [
        ("labels", LABELS, labels),
        ("conversations", CONVERSATIONS, conversations),
    ]:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read document texts keyed by ``doc_id``, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def assert_columns_match_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns a DuckDB query returns match ``result_df`` in types and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    actual = result_df.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *[[row.values() for row in table.to_pylist()] for table in (actual, expected)]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
