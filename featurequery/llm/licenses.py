"""Detect licenses by the digest of their normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, comment markers, list
numbering, copyright lines, the holder's name where a license has a placeholder for it, and spelling variants.
Any other change in wording prevents a match.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.llm import known_licenses
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage

# Equivalent spellings in license text, as they appear after whitespace and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

# The text before and after each placeholder for the copyright holder's name.
HOLDER_DELIMITERS = {
    "neitherthenameof": "northenamesof",
    "thissoftwareisprovidedby": "asisandany",
    "innoeventshall": "beliablefor",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\n(©]*"
# A copyright line must have a symbol or a year, or stand alone. This distinguishes it from license text that happens
# to wrap before the word "copyright".
_MARKED_COPYRIGHT = r"copyright[ :]*(?:\(c\)|©|[0-9]{4}|[<\[{]y)|©|\(c\) *[0-9]{4}"
_STANDALONE_COPYRIGHT = r"(?<=\A|\n\r?\n)copyright [^\n]{1,120}(?=\n\r?\n)"
COPYRIGHT_LINE = rf"{_LINE_START}(?:{_MARKED_COPYRIGHT}|{_STANDALONE_COPYRIGHT})[^\n]*"
RIGHTS_RESERVED_PHRASE = r"all rights reserved"
LIST_NUMBER = _LINE_START + r"(?:[0-9]{1,2}[.)]|\(?[a-z0-9]\)) "
# Treat "Version 2.0", "v. 2.0" and "2" as the same version.
VERSION_NOISE = r"\b(?:version|v\.?)\s*([0-9]+)(?:\.0\b)?|([0-9])\.0\b"
NOT_ALPHANUMERIC = r"[^\p{L}\p{N}\n]+"


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return a ``(license, text)`` DataFrame of the built-in license variants."""
    json_str = json.dumps(
        [
            {"license": name, "text": text}
            for name, text in known_licenses.iter_license_variants()
        ]
    )
    return spark.range(1).select(
        F.inline(
            F.from_json(F.lit(json_str), "ARRAY<STRUCT<license: STRING, text: STRING>>")
        )
    )


def normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters and digits with standardized spelling, preserving line breaks."""
    lowercased = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(" & "), F.lit(" and ")
    )
    # Move a trailing "all rights reserved" to its own line so it is not stripped with the copyright line.
    separated = F.regexp_replace(
        lowercased, f"({COPYRIGHT_LINE})({RIGHTS_RESERVED_PHRASE})", "$1\n$2"
    )
    stripped = F.regexp_replace(separated, f"{COPYRIGHT_LINE}|{LIST_NUMBER}", "")
    alphanumeric = F.regexp_replace(
        F.regexp_replace(stripped, VERSION_NOISE, "$1$2"), NOT_ALPHANUMERIC, ""
    )
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        alphanumeric,
    )


def detect_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match documents against a ``catalog`` of ``(license, text)`` rows and return one row per ``doc_id``.

    ``license`` is set if the full text matches. ``licenses`` is a sorted list of that match and every license that
    matches a whole paragraph or line, which covers notices in longer documents. ``digest`` is the SHA-256 of the
    normalized text. Mentions within a sentence do not match.

    Null or empty texts have no license. Rows with the same ``doc_id``, including null, are aggregated into one row with
    the union of their licenses and the minimum digest. If a text maps to several licenses, all are listed and
    ``license`` is the first by name. Other columns are ignored. Only digests are joined or shuffled, never texts.
    """
    catalog = build_license_catalog(docs.sparkSession) if catalog is None else catalog
    variants = catalog.select(
        "license", _normalize_full_text(normalize_lines(F.col("text"))).alias("unit")
    ).filter("unit != ''")
    license_digests = stage(
        variants.select("license", F.sha2("unit", 256).alias("digest"))
        .dropna()
        .distinct()
    )

    normalized_docs = docs.select(
        "doc_id", F.explode(F.array(normalize_lines(F.col("text")))).alias("lines")
    )
    paragraphs = F.transform(F.split("lines", "\n\n+"), _normalize_full_text)
    units = F.array_distinct(
        F.concat(
            F.array(_normalize_full_text(F.col("lines"))),
            paragraphs,
            F.split("lines", "\n"),
        )
    )
    doc_digests = normalized_docs.select(
        "doc_id", F.posexplode(units).alias("at", "unit")
    ).select(
        "doc_id",
        (F.col("at") == 0).alias("entire"),
        F.sha2("unit", 256).alias("digest"),
    )
    return (
        lookup_join(doc_digests, license_digests, ["digest"], "left")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.min(F.when(F.col("entire"), F.col("license"))).alias("license"),
            F.min(F.when(F.col("entire"), F.col("digest"))).alias("digest"),
        )
    )


def _normalize_full_text(lines: Column) -> Column:
    """Concatenate lines, strip holder names, and remove "all rights reserved" unless it is the entire text."""
    text = F.replace(lines, F.lit("\n"))
    for prefix, suffix in HOLDER_DELIMITERS.items():
        text = F.regexp_replace(text, f"{prefix}.{{1,80}}?{suffix}", prefix + suffix)
    # Starting the pattern with a literal lets the regex engine skip ahead.
    return F.regexp_replace(
        text, "allrightsreserved(?:(?<=.allrightsreserved)|(?=.))", ""
    )
