"""Predefined jobs over a directory of Parquet tables, each stored at ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, and a nullable ``lang``.
- ``labels``: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
- ``benchmark``: ``item_id`` and ``text`` of test items that must be excluded from training.
- ``pages``: ``page_id``, ``url`` and ``html`` of raw web pages.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
They are only required on the driver.
"""

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.llm import (
    decontamination,
    language,
    licenses,
    main_text,
    near_duplicates,
    packing,
    quality,
    substrings,
    tokens,
    toxicity,
    urls,
)
from featurequery.llm.words import WHITE_SPACE, WORD

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_TOKEN_ID = 1

HOST_RULES = {
    "net/": urls.BLOCK,
    "example.net/en/": urls.ALLOW,
    "example.com/de/": urls.BLOCK,
    "org/fr/": urls.ALLOW,
}
# Hostname keywords that blocklists commonly categorize as pornography, gambling, pharmacy spam or advertising.
BLOCKED_HOST_KEYWORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def identify_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% excluded from training to evaluate accuracy."""
    predictions = with_languages(read(spark, data_dir, "documents"), tokenizer_dir)
    return predictions.select(
        "doc_id", _is_in_fold(2, 4).alias("held_out"), "lang_pred", "score", "accepted"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the layout, replacing each chunk's token IDs with a checksum."""
    chunks = token_pieces(read(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, least_words: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents. Return per-document word counts and a hash of the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text"), least_words
    )
    irregular_whitespace = rf"[\x09-\x0D][{WHITE_SPACE}]*| [{WHITE_SPACE}]+"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), irregular_whitespace, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = quality.measure_and_judge(read(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < quality.MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return metrics.select(
        "doc_id", *metric_columns, base_failed.alias("base_failed"), "kept"
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.find_duplicate_classes(
        read(spark, data_dir, "documents"), threshold
    ).drop("n_rows")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. ``held_out`` flags the 20% excluded from training to evaluate accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    model = toxicity.fit(docs, read(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return main_text.extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and notices that match all or part of each document."""
    return licenses.detect_licenses(read(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, highest similarity score and matching benchmark item IDs."""
    contamination = decontamination.find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    max_similarity = F.expr("coalesce(array_max(leaks.similarity), 0) AS similarity")
    return contamination.select(
        "doc_id",
        "contaminated",
        max_similarity,
        F.col("leaks.item_id").alias("item_ids"),
    )


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    host_list: Mapping[str, str] = HOST_RULES,
    unwanted_host_words: Sequence[str] = BLOCKED_HOST_KEYWORDS,
) -> DataFrame:
    """Allow or block each page's URL using the host and path rules, falling back to mined rules.

    The URLs have no manual labels, so rules are mined from weak labels derived from the lists: a URL takes the
    verdict of its matching list rule, or, if none matches, is labeled blocked when its host has a blocked keyword.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    list_verdicts = urls.apply_host_list(pages, urls.build_host_list(spark, host_list))
    has_keyword = F.arrays_overlap(
        urls.tokens(F.col("url")),
        F.lit([f"host:{word}" for word in unwanted_host_words]),
    )
    labeled = list_verdicts.select(
        "url", F.coalesce(F.col("verdict") == urls.BLOCK, has_keyword).alias("blocked")
    )
    classified = urls.apply_rules(list_verdicts, urls.mine_rules(labeled))
    verdict = F.coalesce(
        "verdict", F.when(F.isnull("mined_rule"), urls.ALLOW).otherwise(urls.BLOCK)
    )
    return classified.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "mined_rule"
    )


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Train a language identifier on 75% of the documents and add predictions for all of them."""
    vocabulary = language.Vocabulary.from_sentencepiece(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return language.identify_language(
        docs, language.fit(docs.filter(~_is_in_fold(2, 4)), vocabulary)
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents into chunks of token IDs that each fit in one sequence."""
    return tokens.tokenize(
        docs,
        _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT_TOKEN_ID,
        SEQUENCE_TOKENS,
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _get_tokenizer_path(name: str, directory: str | None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


# DuckDB reference queries that the tests use to compute the expected output of some jobs.

KEPT_WORDS_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words FROM documents),
word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
run AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS width FROM word
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
repeated AS (SELECT doc_id, place FROM run WHERE width = 13 QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM word ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BASE_MEASURES_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '{WORD}') AS words,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{WORD}')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
run AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS run FROM word
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM run WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
