"""Parse paginated results: GeoJSON FeatureCollections that link to the next page.

Each page is validated and decoded independently, without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import geojson, jsontext
from featurequery.functions.jsontext import is_object, is_string, string_value
from featurequery.functions.sqltext import all_of, let
from featurequery.plans.columns import first_per_key, with_columns_once
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage

PAGE_KEY = ("scan_id", "href")
_PRECEDENCE_COLUMNS = ("fetched_at", "response_id")

_FEATURES_DDL = "ARRAY<STRUCT<properties: STRING, geometry: STRING>>"
_LINKS_DDL = "ARRAY<STRUCT<href: STRING, rel: STRING, title: STRING>>"


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode single-page files, such as saved responses, with the file name in the ``file`` column."""
    return decode(
        spark.read.text(path, wholetext=True).selectExpr(
            "_metadata.file_name AS file", "value AS body"
        )
    )


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the logged responses with HTTP status 200."""
    return responses.filter("status = 200").drop("status")


def earliest(pages: DataFrame) -> DataFrame:
    """Return the earliest fetched response per scan and URL, breaking ties by lowest response ID."""
    return first_per_key(pages, PAGE_KEY, _PRECEDENCE_COLUMNS)


def drop_superseded_responses(responses: DataFrame) -> DataFrame:
    """Keep only the :func:`earliest` responses, identifying them without reading or shuffling response bodies."""
    has_conflict = F.min("response_id") < F.max("response_id")
    earliest_df = first_per_key(
        responses.select(*PAGE_KEY, *_PRECEDENCE_COLUMNS),
        PAGE_KEY,
        _PRECEDENCE_COLUMNS,
        contested=has_conflict,
    )
    conflicts = stage(
        earliest_df.filter("contested").select(
            *PAGE_KEY, F.col("response_id").alias("_winner")
        )
    )
    joined_df = lookup_join(responses, conflicts, PAGE_KEY, "left")
    return joined_df.filter("_winner IS NULL OR _winner = response_id").drop("_winner")


def decode(documents: DataFrame) -> DataFrame:
    """Parse each page's ``body`` into ``features`` and ``next_href``, or set a rejection ``reason`` if malformed.

    Any validation error rejects the entire page. Each feature contains its tagged ``properties`` and ``geometry``.
    """
    parsed_df = with_columns_once(
        documents,
        _page=let("marked", jsontext.tag_scalars("body"), _parse_page_sql("marked")),
    )
    feature_expr = f"struct(feature.properties, {geojson.read('feature.geometry', marked=True)} AS geometry)"
    decoded_df = with_columns_once(
        parsed_df, _features=f"transform(_page.features, feature -> {feature_expr})"
    )
    is_complete_link = all_of(
        is_string("link.href"), is_string("link.rel"), is_string("link.title")
    )
    validated_df = with_columns_once(
        decoded_df,
        reason=f"""CASE
            WHEN _page.features IS NULL THEN 'not a feature collection'
            WHEN NOT forall(_page.features, feature -> {is_object("feature.properties")})
                THEN 'feature without properties'
            WHEN exists(zip_with(_page.features, _features, (text, read) ->
                text.geometry IS NOT NULL AND read.geometry IS NULL), lost -> lost) THEN 'unreadable geometry'
            WHEN NOT forall(_page.links, link -> {is_complete_link}) THEN 'incomplete link' END""",
        _next=f"get(filter(_page.links, link -> {string_value('link.rel')} = 'next'), 0).href",
    )
    return validated_df.selectExpr(
        *documents.columns,
        "reason",
        "IF(reason IS NULL, _features, NULL) AS features",
        f"IF(reason IS NULL, {string_value('_next')}, NULL) AS next_href",
    )


def explode_features(pages: DataFrame, *keep: str) -> DataFrame:
    """Explode decoded pages to one row per feature: ``keep``, in-page ``position``, ``properties`` and ``geometry``."""
    return pages.selectExpr(
        *keep, "posexplode(features) AS (position, feature)"
    ).select(*keep, "position", "feature.*")


def _parse_page_sql(tagged_json: str) -> str:
    """Build SQL that parses features and links in one pass, falling back to the last value of duplicate JSON keys."""
    single_pass_expr = jsontext.parse(
        tagged_json, f"STRUCT<features: {_FEATURES_DDL}, links: {_LINKS_DDL}>"
    )
    features = jsontext.parse("texts.features", _FEATURES_DDL)
    links = jsontext.parse("texts.links", _LINKS_DDL)
    fallback_expr = let(
        "texts",
        jsontext.extract_fields(tagged_json, ["features", "links"]),
        f"IF(texts.links IS NOT NULL AND {links} IS NULL, NULL, struct({features} AS features, {links} AS links))",
    )
    return f"coalesce({single_pass_expr}, {fallback_expr})"
