"""Audits of the data source: request reliability, pagination consistency and feature metadata accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import geometry, jsontext
from featurequery.jobs import tables
from featurequery.operators.copies import fingerprint
from featurequery.plans.columns import first_per_key
from featurequery.sources.catalog import DATASET_KEY, with_defaults
from featurequery.sources.pages import PAGE_KEY
from featurequery.sources.scans import ScanResult

_RESPONSE_COUNT_CONDITIONS = {
    "n_responses": "true",
    "n_timeouts": "status IS NULL",
    "n_throttled": "status = 429",
    "n_server_errors": "status >= 500",
}


def request_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dataset, count failed page requests by cause, and pages that were recovered or never succeeded."""
    responses = (
        tables.read(spark, data_dir, "feature_pages")
        .select("response_id", *PAGE_KEY, "status")
        .distinct()
    )
    page_counts = responses.groupBy(*PAGE_KEY).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _RESPONSE_COUNT_CONDITIONS.items()
        ),
        F.expr(
            "int(any(status <=> 200) AND NOT every(status <=> 200)) AS n_pages_recovered"
        ),
        F.expr("int(NOT any(status <=> 200)) AS n_pages_lost"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in page_counts.columns if name not in PAGE_KEY
    ]
    scan_counts = page_counts.groupBy("scan_id").agg(*sum_exprs)
    return (
        scan_counts.join(
            with_defaults(tables.read(spark, data_dir, "scans")), "scan_id"
        )
        .groupBy(*DATASET_KEY)
        .agg(*sum_exprs)
    )


def find_repeated_scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first occurrence of each feature duplicated within a scan, for example due to pagination drift."""
    scans = tables.read(spark, data_dir, "scans")
    responses = tables.read_repartitioned(spark, data_dir, "feature_pages")
    content_fingerprint = fingerprint(f"sort_array({jsontext.members('properties')})")
    features = ScanResult(scans, responses, keep_features=True).features()
    fingerprinted = features.selectExpr(
        "scan_id", "page_no", "position", f"{content_fingerprint} AS content"
    )
    first_occurrences = first_per_key(
        fingerprinted,
        ["scan_id", "content"],
        ["page_no", "position"],
        n_deliveries=F.count("*"),
    )
    return first_occurrences.filter("n_deliveries > 1").drop("content")


def find_stale_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual extent of each boundary whose published extent is missing, does not cover it or is too large.

    Filtering on the published extent would incorrectly drop boundaries in the first two cases.
    """
    published_fields = ", ".join(
        f"geometry_bbox_{field} AS {field}" for field in geometry.EXTENT_FIELDS
    )
    boundaries = tables.shapes(
        spark,
        data_dir,
        "boundaries",
        "boundary_id",
        f"struct({published_fields}) AS published",
    )
    error_type = f"""CASE WHEN {" OR ".join(f"published.{field} IS NULL" for field in geometry.EXTENT_FIELDS)} THEN 'missing'
                     WHEN NOT {geometry.extent_covers("published", "geometry")} THEN 'cuts_off'
                     WHEN NOT {geometry.extent_covers("geometry", "published")} THEN 'too_wide' END"""
    actual_extent = (f"geometry.{field}" for field in geometry.EXTENT_FIELDS)
    return boundaries.selectExpr(
        "boundary_id", f"{error_type} AS fault", *actual_extent
    ).dropna()


REQUEST_FAILURE_REPORT_SQL = """
    SELECT coalesce(project_id, 'global') AS project_id, dataset_id,
           count(*) AS n_responses,
           count(*) FILTER (status IS NULL) AS n_timeouts,
           count(*) FILTER (status = 429) AS n_throttled,
           count(*) FILTER (status >= 500) AS n_server_errors,
           count(DISTINCT (scan_id, href)) FILTER (answered AND status IS DISTINCT FROM 200) AS n_pages_recovered,
           count(DISTINCT (scan_id, href)) FILTER (NOT answered) AS n_pages_lost
    FROM (SELECT *, bool_or(status IS NOT DISTINCT FROM 200) OVER (PARTITION BY scan_id, href) AS answered
          FROM (SELECT DISTINCT * FROM feature_pages))
    JOIN scans USING (scan_id)
    GROUP BY 1, 2"""
