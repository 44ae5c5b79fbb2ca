"""Streaming jobs over file sources. Each job processes the available files and returns its stored result.

Rerun a job with the same ``out_dir`` to incrementally process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from featurequery.jobs import tables
from featurequery.jobs.searches import well_formed_requests
from featurequery.plans.staging import new_staging_path
from featurequery.sources.features import with_position
from featurequery.streaming import observations
from featurequery.streaming.pages import ingest_pages


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest logged pages into a feature table and return the stored features.

    The earliest response for each URL is kept, even if it arrives late. Malformed pages are quarantined.
    """
    features = ingest_pages(
        tables.read_stream(spark, data_dir, "feature_pages"),
        out_dir or new_staging_path(spark, "ingest"),
    ).catch_up()
    return features.selectExpr(
        "scan_id", "href", "position", "response_id", "geometry.type AS geometry_type"
    )


def stream_geofence_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record one geofence hit per incoming observation and intersecting zone."""
    zones = tables.shapes(spark, data_dir, "zones", "zone_id")
    return observations.geofence_hits(
        _read_observation_stream(spark, data_dir),
        zones,
        out_dir or new_staging_path(spark, "geofence"),
    ).catch_up()


def stream_hourly_boundary_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the observation count and maximum noise reading per level-2 boundary and UTC hour.

    Late observations update the stored hourly aggregate, regardless of its age.
    """
    boundaries = tables.shapes(
        spark, data_dir, "boundaries", "boundary_id", where="admin_level = 2"
    )
    return observations.stream_hourly_counts(
        _read_observation_stream(spark, data_dir),
        boundaries,
        out_dir or new_staging_path(spark, "hourly"),
    ).catch_up()


def stream_latest_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest position of each sensor. Late observations older than the stored one are ignored."""
    return observations.stream_latest_positions(
        _read_observation_stream(spark, data_dir),
        out_dir or new_staging_path(spark, "positions"),
    ).catch_up()


def stream_standing_searches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the count of observations matching each stored search request, per UTC arrival date.

    Requests are validated, and invalid ones quarantined, before the stream starts.
    """
    path = out_dir or new_staging_path(spark, "standing")
    requests = well_formed_requests(spark, data_dir, path).filter(
        "collection = 'observations'"
    )
    return observations.stream_search_counts(
        _read_observation_stream(spark, data_dir), requests, path
    ).catch_up()


def _read_observation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_position(tables.read_stream(spark, data_dir, "observations"))


LATEST_POSITION_SQL = f"""
    SELECT sensor_id, obs_id, observed_at, x, y FROM {tables.positions_sql("observations")}
    WHERE sensor_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY observed_at DESC, obs_id DESC) = 1"""
