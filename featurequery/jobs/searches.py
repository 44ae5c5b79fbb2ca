"""Validate and run stored search requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.jobs import tables
from featurequery.operators.search import validate_requests, count_outcomes, search
from featurequery.plans.columns import union_all
from featurequery.plans.staging import checkpoint, new_staging_path
from featurequery.sources.features import with_position
from featurequery.sources.quarantine import write_quarantine

SEARCHABLE_COLLECTIONS = ("boundaries", "roads", "places", "observations")
ADMIN_LEVEL_3_FILTER = '{"op": "=", "args": [{"property": "admin_level"}, 3]}'


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored request so that invalid ones can be fixed instead of silently returning no results.

    ``status`` reports the first error. If that error is an unknown operator, ``op`` holds its name.
    """
    return _read_validated_requests(spark, data_dir).select(
        "request_id", "status", "op"
    )


def run_search_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the features matching each valid request on boundaries, roads or places.

    Returns one row per request and feature. A request's limit is its page size and does not truncate the results.
    Invalid requests are quarantined.
    """
    requests = well_formed_requests(
        spark, data_dir, out_dir or new_staging_path(spark, "searches")
    )
    results = []
    for collection in ("boundaries", "roads", "places"):
        features = tables.read_repartitioned(spark, data_dir, collection)
        parse_geometry = (
            with_position
            if collection == "places"
            else partial(tables.with_geometry, name=collection)
        )
        matches = search(
            features,
            requests.filter(F.col("collection") == collection),
            features.columns[0],
            locate=parse_geometry,
        )
        results.append(
            matches.toDF("request_id", "feature_id").withColumn(
                "collection", F.lit(collection)
            )
        )
    return union_all(results)


def count_cql2_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for which each stored filter evaluates to true, false or unknown (due to nulls).

    A high unknown count suggests that the filter is missing a null check. Search shapes are ignored.
    """
    requests = checkpoint(_read_validated_requests(spark, data_dir))
    counts = []
    for collection in SEARCHABLE_COLLECTIONS:
        features = tables.read(spark, data_dir, collection).drop("geometry")
        outcomes = count_outcomes(
            features.distinct() if collection == "observations" else features,
            requests.filter(F.col("collection") == collection),
        )
        counts.append(
            outcomes.select(
                "request_id",
                F.lit(collection).alias("collection"),
                "n_true",
                "n_false",
                "n_unknown",
            )
        )
    return union_all(counts)


def well_formed_requests(
    spark: SparkSession, data_dir: str, out_dir: str, **columns: dict[str, str]
) -> DataFrame:
    """Return the requests that pass validation and quarantine the rest under ``out_dir``.

    ``columns`` overrides the column types of any collection that is searched in a table other than its own.
    """
    requests = checkpoint(_read_validated_requests(spark, data_dir, **columns))
    write_quarantine(
        requests.filter("status != 'ok'").select("request_id", "status", "op"),
        out_dir,
        "search requests are faulty",
    )
    return requests.filter("status = 'ok'")


def _read_validated_requests(
    spark: SparkSession, data_dir: str, **columns: dict[str, str]
) -> DataFrame:
    schemas = {
        collection: tables.column_types(collection)
        for collection in SEARCHABLE_COLLECTIONS
    } | columns
    return validate_requests(
        tables.read_repartitioned(spark, data_dir, "search_requests"), schemas
    )
