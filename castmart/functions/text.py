"""Text normalisation for keys, languages, tags and titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    transform,
    trim,
)

from castmart.functions import as_column

# A word is a maximal sequence of Unicode letters, marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def is_non_empty(text: Column | str) -> Column:
    """Return true if the string is neither null nor empty. The result is never null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def language_code(language: Column | str) -> Column:
    """Lowercase a language code, returning null if it is unknown (empty or null)."""
    return empty_as_null(lower(language))


def clean_tags(tags: Column | str) -> Column:
    """Trim spaces from tags, lowercase and deduplicate them, and drop blank ones."""
    normalised = transform(tags, lambda tag: lower(trim(tag)))
    return array_distinct(F.filter(normalised, lambda tag: tag != ""))


def tags_text(tags: Column | str) -> Column:
    """Join the non-null tags in order with ``|``. Return null for a null array."""
    return array_join(tags, "|")


def with_tags_as_text(facts: DataFrame) -> DataFrame:
    """Replace the ``tags`` array column with a delimited ``tags_text`` column."""
    return facts.withColumn("tags", tags_text("tags")).withColumnRenamed(
        "tags", "tags_text"
    )


def title_words(title: Column | str) -> Column:
    """Extract all distinct lowercase words from a title. Return null for a null title."""
    return array_distinct(regexp_extract_all(lower(title), lit(WORD_PATTERN), 0))
