"""Helpers for generating synthetic test documents."""

import random
import re

from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(seed, count):
    """Generate ``count`` synthetic words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def replace_words(words, interval, seed=0):
    """Return a copy of ``words`` with one in every ``interval`` words replaced."""
    replacements = generate_words(f"edit {seed}", len(words))
    return [
        replacements[i] if (i + seed) % interval == interval - 1 else word
        for i, word in enumerate(words)
    ]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a DataFrame from strings, word lists or ``(doc_id, text)`` pairs. IDs default to the zero-based index."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns.

    Also add two edge cases: a column name containing a dot and a space, and a map column.
    """
    return df.withColumns(
        {name: F.lit("mine") for name in [*names, "a.b c"]}
    ).withColumn("tags", F.expr("map(1, 2)"))
